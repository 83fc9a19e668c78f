"""Requests: canonical forms, the visited set, and the next requests of a crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.functions.text import strip
from offerforge.functions.urls import canonical_url, fingerprint, origin, page_number, visit_id
from offerforge.operators.filters import filter_domains, filter_link_rules


def seed_urls(start_urls: DataFrame) -> DataFrame:
    """Start URLs as the first requests: depth 0, the largest page cap of the pair."""
    s = start_urls.select("site", strip(F.col("url")).alias("url"), "limit_pages")
    return s.groupBy("site", "url").agg(F.max("limit_pages").alias("limit_pages")).select(
        "site", "url", F.lit("start").alias("kind"), F.lit(0).alias("depth"), F.col("limit_pages").cast("int"))


def url_fingerprints(urls: DataFrame) -> DataFrame:
    """Canonical form, origin, page number and fingerprint of each distinct URL."""
    u = urls.select("url").distinct()
    canon = canonical_url(F.col("url"))
    return u.select(
        "url",
        canon.alias("canonical"),
        canonical_url(F.col("url"), keep_query=False).alias("canonical_no_query"),
        origin(F.col("url")).alias("origin"),
        page_number(F.col("url")).alias("page_no"),
        fingerprint(canon).alias("fingerprint"),
    )


def _request_order() -> Column:
    # lowest (fetched_at, page_id) first, a missing time last
    return F.struct(F.col("fetched_at").isNull().alias("late"), F.col("fetched_at"), F.col("page_id"))


def dedupe_urls(pages: DataFrame, ignore_query: bool = False) -> DataFrame:
    """One request per canonical form, with the first request and the number of requests."""
    reqs = pages.select("page_id", "site", "url", "fetched_at").dropDuplicates(["page_id"])
    key = canonical_url(F.col("url"), keep_query=not ignore_query)
    first = F.min_by(F.struct("url", "site"), _request_order())
    agg = reqs.groupBy(key.alias("canonical")).agg(first.alias("_f"), F.count(F.lit(1)).alias("requests"))
    return agg.select("canonical", F.col("_f.url").alias("first_url"), F.col("_f.site").alias("site"),
                      F.col("requests").cast("bigint"))


def mark_visited(requests: DataFrame, visited: DataFrame) -> DataFrame:
    """Requests (site, url) flagged 'old' when an earlier crawl visited their id, else 'new'."""
    r = requests.select("site", F.col("url")).distinct().withColumn("visit_id", visit_id(F.col("url")))
    seen = visited.select("site", "visit_id").distinct().withColumn("_seen", F.lit(True))
    out = r.join(seen, ["site", "visit_id"], "left")
    return out.select("site", "url", "visit_id",
                      F.when(F.col("_seen"), "old").otherwise("new").alias("status"))


def merge_seen(visited: DataFrame, pages: DataFrame) -> DataFrame:
    """The visited set plus this period's fetched product pages, one row per id with the
    earliest time."""
    fetched = pages.filter((F.col("kind") == "detail") & F.col("status").between(200, 299)).select(
        "site", visit_id(F.col("url")).alias("visit_id"), F.col("fetched_at").alias("at"))
    old = visited.select("site", "visit_id", F.col("visited_at").alias("at"))
    return old.unionByName(fetched).groupBy("site", "visit_id").agg(F.min("at").alias("first_seen"))


def unseen_links(product_links: DataFrame, pages: DataFrame) -> DataFrame:
    """Product links not stored as pages of the same site (any status)."""
    links = product_links.select("site", F.col("dst").alias("url")).distinct()
    stored = pages.select("site", "url").distinct()
    return links.join(stored, ["site", "url"], "left_anti")


def discover_frontier(links: DataFrame, rules: DataFrame, pages: DataFrame, visited: DataFrame) -> DataFrame:
    """Next requests from ``links`` (``extract_links`` rows with the page's fetched_at): links that pass their site's domain and pattern rules, in canonical form,
    minus what the site already fetched or visited; with the number of linking pages and the
    earliest time one of them was fetched.

    Links are aggregated per (site, url) before the anti-join, so a URL that every page links
    to is one row by then; the known set is de-duplicated the same way.
    """
    kept = filter_link_rules(filter_domains(links, rules), rules)
    kept = kept.select("site", canonical_url(F.col("dst")).alias("url"), "page_id", "fetched_at").dropDuplicates(
        ["site", "url", "page_id"])
    agg = kept.groupBy("site", "url").agg(
        F.count(F.lit(1)).alias("n_sources"), F.min("fetched_at").alias("first_seen_at"))
    known = (pages.select("site", canonical_url(F.col("url")).alias("url"))
             .unionByName(visited.select("site", canonical_url(F.col("visit_id")).alias("url")))
             .distinct())
    return agg.join(known, ["site", "url"], "left_anti").select(
        "site", "url", F.col("n_sources").cast("bigint"), "first_seen_at")


# Plain SQL (DuckDB, stored tables as views) for the jobs above.
_CANONICAL_CTE = r"""
parts AS (
  SELECT *,
    regexp_extract(url, '^([^#]*)', 1) AS _nf
  FROM src),
split AS (
  SELECT *,
    regexp_extract(_nf, '^([^?]*)', 1) AS _base,
    CASE WHEN strpos(_nf, '?') > 0 THEN substr(_nf, strpos(_nf, '?') + 1) ELSE '' END AS _q
  FROM parts),
canon AS (
  SELECT *,
    CASE WHEN regexp_matches(_base, '^[A-Za-z][A-Za-z0-9+.\-]*://')
         THEN lower(regexp_extract(_base, '^([^:]*://[^/]*)', 1)) || regexp_extract(_base, '^[^:]*://[^/]*(.*)$', 1)
         ELSE _base END AS _head,
    array_to_string(list_sort(list_filter(string_split(_q, '&'), lambda x: x <> '')), '&') AS _sq
  FROM split),
canonical AS (
  SELECT *, CASE WHEN _sq = '' THEN _head ELSE _head || '?' || _sq END AS canonical FROM canon)
"""

SEED_URLS_SQL = r"""
SELECT site, u AS url, 'start' AS kind, 0 AS depth, max(limit_pages) AS limit_pages
FROM (SELECT site, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u, limit_pages FROM start_urls)
GROUP BY site, u
"""

URL_FINGERPRINTS_SQL = r"""
WITH src AS (SELECT DISTINCT url FROM shop_pages),
""" + _CANONICAL_CTE + r"""
SELECT url, canonical, _head AS canonical_no_query,
  CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
       THEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) || '://'
            || lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) END AS origin,
  TRY_CAST(NULLIF(regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1),
                                 '(?:^|&)(?:page|trang|p)=([0-9]+)(?:&|$)', 1), '') AS INTEGER) AS page_no,
  sha1(canonical) AS fingerprint
FROM canonical
"""

DEDUPE_URLS_SQL = r"""
WITH src AS (
  SELECT page_id, site, url, fetched_at FROM shop_pages
  QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
""" + _CANONICAL_CTE + r"""
SELECT canonical,
  arg_min(url, (fetched_at IS NULL, fetched_at, page_id)) AS first_url,
  arg_min(site, (fetched_at IS NULL, fetched_at, page_id)) AS site,
  count(*) AS requests
FROM canonical GROUP BY canonical
"""

_VISIT_ID = r"""CASE WHEN contains(url, '/api/v2/item/get') THEN
  CASE WHEN regexp_matches(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(^|&)shopid=')
        AND regexp_matches(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(^|&)itemid=')
       THEN 'i.' || regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)shopid=([^&]*)', 1)
            || '.' || regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)itemid=([^&]*)', 1)
  END ELSE url END"""

MERGE_SEEN_SQL = r"""
SELECT site, visit_id, min(seen_at) AS first_seen FROM (
  SELECT site, visit_id, visited_at AS seen_at FROM visited_requests
  UNION ALL
  SELECT site, """ + _VISIT_ID + r""" AS visit_id, fetched_at AS seen_at FROM shop_pages
  WHERE kind = 'detail' AND status BETWEEN 200 AND 299)
GROUP BY site, visit_id
"""
