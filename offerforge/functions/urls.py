"""URL expressions: resolution, host, canonical form, fingerprint, page number, visit id.

All of it is JVM-side string work.  Built links can hold spaces and accents, which
``parse_url`` rejects under ANSI mode, so URL parts are taken by regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority path ?query #fragment
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def host(url: Column) -> Column:
    """Text between '://' and the next '/', '?', '#' or ':', lower-cased; '' if none."""
    return F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))


def origin(url: Column) -> Column:
    """Lower-cased scheme + '://' + host (with port, if any)."""
    m = F.regexp_extract(url, _URL, 2)
    return F.when(url.rlike(_URL), F.concat(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("://"), F.lower(m)))


def _sorted_query(query: Column) -> Column:
    parts = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.array_join(F.array_sort(parts), "&")


def canonical_url(url: Column, keep_query: bool = True) -> Column:
    """Canonical request form: scheme and host lower-cased, fragment removed, query parts
    sorted in code-point order with empty parts dropped ('?' dropped when none remain);
    the path and everything else unchanged."""
    no_frag = F.regexp_extract(url, r"^([^#]*)", 1)
    base = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(no_frag, r"^[^?]*\?(.*)$", 1)
    head = F.when(
        base.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"),
        F.concat(
            F.lower(F.regexp_extract(base, r"^([^:]*://[^/]*)", 1)),
            F.regexp_extract(base, r"^[^:]*://[^/]*(.*)$", 1),
        ),
    ).otherwise(base)
    if not keep_query:
        return F.when(url.isNotNull(), head)
    q = _sorted_query(query)
    return F.when(url.isNotNull(), F.when(q == "", head).otherwise(F.concat(head, F.lit("?"), q)))


def fingerprint(url_canonical: Column) -> Column:
    """Hex SHA-1 of a canonical URL: equal exactly when the canonical forms are equal."""
    return F.sha1(F.encode(url_canonical, "UTF-8"))


def query_param(url: Column, name: str) -> Column:
    """Value of the first ``name=`` parameter of the query, null if absent."""
    q = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    v = F.regexp_extract(q, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(q.rlike(rf"(?:^|&){name}="), v)


def page_number(url: Column) -> Column:
    """Whole number of the first page, trang or p parameter, else null."""
    q = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return F.regexp_extract(q, r"(?:^|&)(?:page|trang|p)=([0-9]+)(?:&|$)", 1).try_cast("int")


def set_query_param(url: Column, name: str, value: Column) -> Column:
    """``url`` with parameter ``name`` set to ``value``: replaced where present, else appended."""
    value = value.cast("string")
    present = url.rlike(rf"[?&]{name}=[^&#]*")
    replaced = F.regexp_replace(url, rf"([?&]{name}=)[^&#]*", "$1" + "\u0000")
    replaced = F.replace(replaced, F.lit("\u0000"), value)
    appended = F.concat(
        F.regexp_extract(url, r"^([^#]*)", 1),
        F.when(url.rlike(r"^[^#]*\?"), F.lit("&")).otherwise(F.lit("?")),
        F.lit(name + "="), value,
        F.regexp_extract(url, r"^[^#]*(#.*)?$", 1),
    )
    return F.when(present, replaced).otherwise(appended)


def visit_id(url: Column) -> Column:
    """Id under which a request is remembered as visited: 'i.{shopid}.{itemid}' for item API
    requests, the URL itself otherwise."""
    is_item = url.contains("/api/v2/item/get")
    return F.when(
        is_item,
        F.concat(F.lit("i."), query_param(url, "shopid"), F.lit("."), query_param(url, "itemid")),
    ).otherwise(url)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on an absolute path ('/a/b/../c' -> '/a/c')."""
    segs = F.split(path, "/", -1)
    tail = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    empty = F.array().cast("array<string>")
    kept = F.aggregate(
        tail, empty,
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    out = F.concat(F.lit("/"), F.array_join(kept, "/"),
                   F.when(last.isin(".", "..") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit("")))
    return F.when(~path.rlike(r"(^|/)\.\.?(/|$)"), path).otherwise(out)


def resolve_url(base: Column, href: Column) -> Column:
    """RFC 3986 reference resolution of ``href`` against an absolute ``base``.

    Pure column expressions (usable inside ``transform``): scheme-relative, root-relative,
    relative-path, query-only and fragment-only references; dot segments are removed from
    merged and root-relative paths, while a reference with its own authority is taken as it
    is.  Nothing else changes: case, spaces and accents stay.
    """
    b_scheme = F.regexp_extract(base, _SCHEME, 1)
    b_auth = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    b_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    b_query = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)", 1)
    r_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    # an empty query or fragment ('g?', '#') adds nothing, as in urllib's urljoin
    r_query = F.regexp_extract(href, r"^[^?#]*(\?[^#]+)", 1)
    r_frag = F.regexp_extract(href, r"^[^#]*(#.+)$", 1)
    trimmed = F.regexp_replace(F.regexp_replace(href, r"#$", ""), r"\?(#|$)", "$1")
    origin_ = F.concat(b_scheme, F.lit("://"), b_auth)
    has_scheme = href.rlike(_SCHEME)
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_extract(b_path, r"^(.*/)", 1), r_path))
    return (
        F.when(href.isNull() | base.isNull(), F.lit(None).cast("string"))
        .when(has_scheme, href)
        .when(href.startswith("//"), F.concat(b_scheme, F.lit(":"), trimmed))
        .when(r_path == "", F.concat(origin_, b_path, F.when(r_query != "", r_query).otherwise(b_query), r_frag))
        .when(r_path.startswith("/"), F.concat(origin_, remove_dot_segments(r_path), r_query, r_frag))
        .otherwise(F.concat(origin_, remove_dot_segments(merged), r_query, r_frag))
    )
