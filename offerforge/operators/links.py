"""Link discovery over stored pages: anchors, product links, pagers, JSON listings.

Every operator works page by page: selectors run on the tidied page, targets are resolved
against the page URL with column expressions, and per-page de-duplication happens inside the
page's own array or by one small aggregation, which also merges copies of a stored page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.functions.html import has_class, tidy_html, xp_all, xp_first
from offerforge.functions.text import strip
from offerforge.functions.urls import page_number, query_param, resolve_url, set_query_param
from offerforge.operators.offers import BAZARO_PAGE_DATA
from offerforge.sources.tables import is_html


def _ok() -> Column:
    return F.col("status").between(200, 299)


def _listing() -> Column:
    return F.col("kind").isin("start", "listing")


def html_pages(pages: DataFrame) -> DataFrame:
    """2xx pages whose body starts with '<' (after white space), with tidied XML."""
    return pages.filter(_ok() & is_html()).withColumn("_xml", tidy_html(F.col("body")))


def _rows_of(exploded: DataFrame) -> DataFrame:
    """Rows of a ``posexplode_outer``: the outer form keeps the optimizer from adding a
    size(array) > 0 filter below the generator, which would compute the array twice; the
    placeholder row of an empty array (null pos) is dropped here instead."""
    return exploded.filter(F.col("pos").isNotNull())


def _http_href(h: Column) -> Column:
    scheme = F.lower(F.regexp_extract(h, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    return (h != "") & ((scheme == "") | scheme.isin("http", "https"))


def extract_links(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every anchor of every stored HTML page, made absolute and unique per page.

    Hrefs are stripped; empty ones and non-web schemes (javascript:, mailto:) are dropped;
    pos is the index of the first kept anchor giving the target.  ``extra`` page columns
    (such as fetched_at) are carried along.
    """
    p = html_pages(pages)
    hrefs = F.filter(F.transform(xp_all(F.col("_xml"), "//a/@href"), strip), _http_href)
    dsts = F.transform(hrefs, lambda h: resolve_url(F.col("url"), h))
    out = _rows_of(p.select("page_id", "site", F.col("url").alias("src"), *extra, F.posexplode_outer(dsts).alias("pos", "dst")))
    # also merges copies of a stored page
    return (out.groupBy("page_id", "site", "src", "dst", *extra).agg(F.min("pos").cast("int").alias("pos"))
            .select("page_id", "site", "src", "dst", "pos", *extra))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct targets of each stored HTML page, sorted in code-point order (an empty list
    for a page with no kept anchor)."""
    p = html_pages(pages)
    hrefs = F.filter(F.transform(xp_all(F.col("_xml"), "//a/@href"), strip), _http_href)
    dsts = F.transform(hrefs, lambda h: resolve_url(F.col("url"), h))
    return (p.select("page_id", "site", F.array_sort(F.array_distinct(dsts)).alias("links"))
            .dropDuplicates(["page_id"]))


def page_targets(pages: DataFrame) -> DataFrame:
    """Every page with the distinct targets of its anchors; none for a page that is no usable HTML."""
    xml = tidy_html(F.when(_ok() & is_html(), F.col("body")))
    hrefs = F.filter(F.transform(xp_all(xml, "//a/@href"), strip), _http_href)
    dsts = F.array_distinct(F.transform(hrefs, lambda h: resolve_url(F.col("url"), h)))
    return pages.select("page_id", "site", "url", "fetched_at", F.coalesce(dsts, F.array().cast("array<string>")).alias("links"))


# Product link selectors of HTML listing pages, per site.
PRODUCT_LINKS = {
    "daymart": f"//div[{has_class('product-item__container')}]/a[{has_class('product-item__thumbnail')}]/@href",
    "cellhub": f"//div[{has_class('lt-product-group-image')}]/a/@href",
    "phonebay": "//div[@class='fs-lpil']/a[@class='fs-lpil-img']/@href",
    "namstore": f"//div[{has_class('image')}]/a/@href",
    "kimdien": "//div[@class='item nk-fgp-items']/a[@class='nk-link-product']/@href",
    "minhan": "//div[@class='product-box-list']/div/a/@href",
    "newsshop": "//div[@class='item-pro']/div[@class='box box-image']/a/@href",
    "shopvui": "//div[@class='row shop-search-item-result__items']"
               "/div[@class='col-xs-2-4 shop-search-item-result__item']/div/a/@href",
    "hoangphat": f"//div[{has_class('mosaic-block')}]/a/@href",
}


def _case_site(values: dict[str, Column], default: Column) -> Column:
    expr = None
    for site, v in values.items():
        expr = F.when(F.col("site") == site, v) if expr is None else expr.when(F.col("site") == site, v)
    return expr.otherwise(default)


def _product_hrefs(xml: Column) -> Column:
    return _case_site({s: F.transform(xp_all(xml, path), strip) for s, path in PRODUCT_LINKS.items()},
                      F.array().cast("array<string>"))


def product_links(pages: DataFrame) -> DataFrame:
    """Product links of each stored HTML listing page by the site's listing markup."""
    p = html_pages(pages.filter(_listing() & F.col("site").isin(list(PRODUCT_LINKS))))
    dsts = F.transform(_product_hrefs(F.col("_xml")), lambda h: resolve_url(F.col("url"), h))
    out = _rows_of(p.select("page_id", "site", F.col("url").alias("src"), F.posexplode_outer(dsts).alias("pos", "dst")))
    return out.select("page_id", "site", "src", "dst", F.col("pos").cast("int")).dropDuplicates(["page_id", "pos"])


def _not_word(word: str) -> str:
    return f"not({has_class(word)})"


# First next-page target per site: (selector, whether the value is a page number).
NEXT_PAGE = {
    "cellhub": "//link[@rel='next']/@href",
    "kimdien": "//link[@rel='next']/@href",
    "minhan": "//link[@rel='next']/@href",
    "bazaro": "//link[@rel='next']/@href",
    "shopvui": "//link[@rel='next']/@href",
    "daymart": "//a[@rel='next']/@href",
    "phonebay": "//div[@class='f-cmtpaging']/ul/li[not(@class='active')]/a/@data-page",
    "namstore": f"//li[{has_class('pagination-item')} and {_not_word('active')}]/a/@href",
    "newsshop": f"//ul[@class='pagination pagination-lg']/li[{_not_word('active')}]/a/@href",
}
ALL_PAGER_ENTRIES = {"hoangphat": f"//div[@class='paging']/a[{_not_word('current')}]/@href"}


def next_page_links(pages: DataFrame) -> DataFrame:
    """The next listing page of each stored HTML listing page, by the site's pager."""
    sites = list(NEXT_PAGE) + list(ALL_PAGER_ENTRIES)
    p = html_pages(pages.filter(_listing() & F.col("site").isin(sites)))
    xml, url = F.col("_xml"), F.col("url")
    firsts = {s: strip(xp_first(xml, path)) for s, path in NEXT_PAGE.items()}
    first = _case_site(firsts, F.lit(""))
    target = F.when(F.col("site") == "phonebay", set_query_param(url, "trang", first)).otherwise(first)
    single = F.when(first != "", F.array(target)).otherwise(F.array().cast("array<string>"))
    hrefs = _case_site({s: F.transform(xp_all(xml, path), strip) for s, path in ALL_PAGER_ENTRIES.items()}, single)
    dsts = F.transform(hrefs, lambda h: resolve_url(url, h))
    out = _rows_of(p.select("page_id", "site", F.col("url").alias("src"), F.posexplode_outer(dsts).alias("pos", "dst")))
    return out.select("page_id", "site", "src", "dst", F.col("pos").cast("int")).dropDuplicates(["page_id", "pos"])


def cap_page_links(next_links: DataFrame, limit: int = 300, sites: tuple[str, ...] = ("bazaro", "shopvui")) -> DataFrame:
    """Next-page links of capped sites, without those whose page=N exceeds the cap."""
    # without leading zeros, a number with more than 18 digits is beyond any cap
    number = F.regexp_extract(F.col("dst"), r"page=0*([0-9]*)", 1)
    keep = (number == "") | ((F.length(number) <= 18) & (number.try_cast("bigint") <= limit))
    return next_links.filter(F.col("site").isin(list(sites)) & keep)


def variant_links(pages: DataFrame) -> DataFrame:
    """The sibling-model link of each stored cellhub product page (no price gate)."""
    p = html_pages(pages.filter((F.col("site") == "cellhub") & (F.col("kind") == "detail")))
    href = strip(xp_first(F.col("_xml"), f"//div[{has_class('linked')}]/div/a/@href"))
    dst = resolve_url(F.col("url"), href)
    return (p.select("page_id", F.col("url").alias("src"), F.when(href != "", dst).alias("dst"))
            .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
            .dropDuplicates(["page_id"]))


# -- JSON listings ------------------------------------------------------------------------------

def _json_listing_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(
        _ok() & _listing()
        & ((F.col("site") == "giaonhanh") | ((F.col("site") == "shopvui") & F.col("url").contains("/api/")))
    ).withColumn("_js", F.try_parse_json(F.col("body")))


def _json_elements(js: Column) -> Column:
    g = F.try_variant_get(js, "$.result.data", "array<variant>")
    s = F.try_variant_get(js, "$.items", "array<variant>")
    return F.when(F.col("site") == "giaonhanh", g).otherwise(s)


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per element of each stored JSON listing: giaonhanh product paths, shopvui
    item and shop ids."""
    p = _json_listing_pages(pages).filter(F.col("_js").isNotNull())
    e = _rows_of(p.select("page_id", "site", "url", F.posexplode_outer(_json_elements(F.col("_js"))).alias("pos", "_e")))
    g = F.col("site") == "giaonhanh"
    return e.select(
        "page_id", "site", F.col("pos").cast("int"),
        F.when(g, F.try_variant_get("_e", "$.cat_path", "string")).alias("cat_path"),
        F.when(~g, F.try_variant_get("_e", "$.itemid", "bigint")).alias("itemid"),
        F.when(~g, F.try_variant_get("_e", "$.shopid", "bigint")).alias("shopid"),
        "url",
    ).dropDuplicates(["page_id", "pos"])


def api_detail_links(items: DataFrame) -> DataFrame:
    """Detail request URLs from JSON listing elements (``explode_items`` rows with url)."""
    shopvui = F.concat(F.lit("https://shopvui.example/api/v2/item/get?itemid="), F.col("itemid").cast("string"),
                       F.lit("&shopid="), F.col("shopid").cast("string"))
    path = F.col("cat_path")
    giao = F.when(F.instr(path, ".html/") > 0, F.concat(
        F.lit("https://api.giaonhanh.example/product/"), F.substring_index(path, ".html/", 1), F.lit("/detail/")))
    dst = F.when(F.col("site") == "giaonhanh", giao).otherwise(shopvui)
    return (items.select("page_id", "pos", "site", F.col("url").alias("src"), dst.alias("dst"))
            .filter(F.col("dst").isNotNull()))


HARVEST = r"(?U)//www\.bazaro\.example/products/[^\"\s?]+\.html"


def harvest_links(pages: DataFrame) -> DataFrame:
    """bazaro product URLs found anywhere in the raw body of its listing pages."""
    p = pages.filter(_ok() & _listing() & (F.col("site") == "bazaro"))
    found = F.array_distinct(F.regexp_extract_all(F.col("body"), F.lit(HARVEST), 0))
    return (_rows_of(p.select("page_id", F.posexplode_outer(found).alias("pos", "m")))
            .select("page_id", F.concat(F.lit("https:"), F.col("m")).alias("dst"))
            .dropDuplicates(["page_id", "dst"]))


def offset_pages(pages: DataFrame, cap: Column, step: int = 50) -> DataFrame:
    """Next search requests of shopvui JSON search pages: offset + step while the page has
    items and (offset + step) / step + 1 stays within ``cap``."""
    p = pages.filter(_ok() & _listing() & (F.col("site") == "shopvui") & F.col("url").contains("/api/"))
    js = F.try_parse_json(F.col("body"))
    items = F.try_variant_get(js, "$.items", "array<variant>")
    n = query_param(F.col("url"), "newest").try_cast("bigint")
    nxt = n + step
    keep = js.isNotNull() & (F.coalesce(F.size(items), F.lit(0)) > 0) & n.isNotNull() & (
        (F.floor(nxt / step) + 1) <= cap)
    out = p.filter(keep).select(
        "page_id", F.col("url").alias("src"),
        set_query_param(F.col("url"), "newest", nxt.cast("string")).alias("dst"),
        nxt.cast("int").alias("offset"))
    return out.dropDuplicates(["page_id"])


def fan_out_pages(pages: DataFrame) -> DataFrame:
    """All remaining listing requests of a giaonhanh listing from the page total on page 1."""
    p = pages.filter(_ok() & _listing() & (F.col("site") == "giaonhanh"))
    p = p.filter(query_param(F.col("url"), "p") == "1")
    js = F.try_parse_json(F.col("body"))
    total = F.try_variant_get(js, "$.result.meta_data.total_page", "bigint")
    pages_ = F.when(total >= 2, F.sequence(F.lit(2).cast("bigint"), total)).otherwise(F.array().cast("array<bigint>"))
    out = _rows_of(p.select("page_id", F.col("url").alias("src"), F.posexplode_outer(pages_).alias("pos", "page")))
    return out.select(
        "page_id", "src", set_query_param(F.col("src"), "p", F.col("page").cast("string")).alias("dst"),
        F.col("page").cast("int"),
    ).dropDuplicates(["page_id", "page"])


def listing_counts(pages: DataFrame) -> DataFrame:
    """Number of product links or items on each stored listing page (0 when empty, null when
    the needed JSON is unreadable)."""
    p = pages.filter(_ok() & _listing() & (F.col("site") != "nhanghi"))
    site = F.col("site")
    is_json = (site == "giaonhanh") | ((site == "shopvui") & F.col("url").contains("/api/"))
    is_bazaro = site == "bazaro"
    json_text = F.when(is_json, F.col("body")).when(is_bazaro, F.regexp_extract(F.col("body"), BAZARO_PAGE_DATA, 1))
    p = p.withColumn("_js", F.try_parse_json(F.when(json_text != "", json_text)))
    p = p.withColumn("_xml", tidy_html(F.when(~is_json & ~is_bazaro & is_html(), F.col("body"))))
    listed = F.when(site == "giaonhanh", F.try_variant_get("_js", "$.result.data", "array<variant>")).otherwise(
        F.try_variant_get("_js", "$.items", "array<variant>"))
    bazaro_items = F.try_variant_get("_js", "$.mods.listItems", "array<variant>")
    n = (F.when(is_json, F.when(F.col("_js").isNotNull(), F.coalesce(F.size(listed), F.lit(0))))
         .when(is_bazaro, F.when(F.col("_js").isNotNull(), F.coalesce(F.size(bazaro_items), F.lit(0))))
         .otherwise(F.coalesce(F.size(_product_hrefs(F.col("_xml"))), F.lit(0))))
    return p.select("page_id", "site", "url", n.cast("int").alias("n")).dropDuplicates(["page_id"])


def page_no_of(url: Column) -> Column:
    """Listing page number of a URL: page=N, trang=N or p=N; newest=N counts as N/50 + 1."""
    newest = query_param(url, "newest").try_cast("bigint")
    return F.coalesce(page_number(url).cast("bigint"), (F.floor(newest / 50) + 1).cast("bigint"))


# Plain SQL (DuckDB, stored tables as views) for the JSON listing jobs above.
JSON_LISTING_ITEMS_SQL = r"""
WITH p AS (
  SELECT page_id, site, url, body FROM shop_pages
  WHERE status BETWEEN 200 AND 299 AND kind IN ('start', 'listing')
    AND (site = 'giaonhanh' OR (site = 'shopvui' AND contains(url, '/api/')))
    AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
a AS (
  SELECT page_id, site, url,
    CASE WHEN site = 'giaonhanh' THEN json_extract(body, '$.result.data') ELSE json_extract(body, '$.items') END AS arr
  FROM p),
e AS (
  SELECT page_id, site, url, i, json_extract(arr, '$[' || i || ']') AS el
  FROM a, range(0, CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT)) t(i))
SELECT page_id, site, CAST(i AS INTEGER) AS pos,
  CASE WHEN site = 'giaonhanh' THEN json_extract_string(el, '$.cat_path') END AS cat_path,
  CASE WHEN site <> 'giaonhanh' THEN TRY_CAST(json_extract_string(el, '$.itemid') AS BIGINT) END AS itemid,
  CASE WHEN site <> 'giaonhanh' THEN TRY_CAST(json_extract_string(el, '$.shopid') AS BIGINT) END AS shopid
FROM e
"""

API_DETAIL_LINKS_SQL = r"""
WITH items AS (""" + JSON_LISTING_ITEMS_SQL + r"""),
src AS (SELECT page_id, min(url) AS url FROM shop_pages GROUP BY page_id)
SELECT items.page_id, pos, site, src.url AS src,
  CASE WHEN site = 'giaonhanh'
       THEN 'https://api.giaonhanh.example/product/' || split_part(cat_path, '.html/', 1) || '/detail/'
       ELSE 'https://shopvui.example/api/v2/item/get?itemid=' || CAST(itemid AS VARCHAR)
            || '&shopid=' || CAST(shopid AS VARCHAR) END AS dst
FROM items JOIN src USING (page_id)
WHERE (site = 'giaonhanh' AND strpos(cat_path, '.html/') > 0)
   OR (site <> 'giaonhanh' AND itemid IS NOT NULL AND shopid IS NOT NULL)
"""

HARVEST_LINKS_SQL = r"""
SELECT DISTINCT page_id, 'https:' || m AS dst FROM (
  SELECT page_id, unnest(regexp_extract_all(body, '//www\.bazaro\.example/products/[^"\s?]+\.html')) AS m
  FROM shop_pages
  WHERE site = 'bazaro' AND kind IN ('start', 'listing') AND status BETWEEN 200 AND 299)
"""

FAN_OUT_PAGES_SQL = r"""
WITH p AS (
  SELECT page_id, url,
    TRY_CAST(json_extract_string(body, '$.result.meta_data.total_page') AS BIGINT) AS total
  FROM shop_pages
  WHERE site = 'giaonhanh' AND kind IN ('start', 'listing') AND status BETWEEN 200 AND 299
    AND json_valid(body)
    AND regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)p=([^&]*)', 1) = '1'
    AND regexp_matches(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(^|&)p=')
  QUALIFY row_number() OVER (PARTITION BY page_id) = 1)
SELECT page_id, url AS src,
  regexp_replace(url, '([?&]p=)[^&#]*', '\1' || CAST(k AS VARCHAR), 'g') AS dst,
  CAST(k AS INTEGER) AS page
FROM p, range(2, total + 1) t(k)
WHERE total >= 2
"""

OFFSET_PAGES_SQL = r"""
WITH cap AS (SELECT coalesce(max(limit_pages), 300) AS cap FROM start_urls WHERE site = 'shopvui'),
p AS (
  SELECT page_id, url, body,
    TRY_CAST(regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)newest=([^&]*)', 1) AS BIGINT) AS n
  FROM shop_pages
  WHERE site = 'shopvui' AND kind IN ('start', 'listing') AND contains(url, '/api/')
    AND status BETWEEN 200 AND 299 AND json_valid(body)
    AND json_type(json_extract(body, '$.items')) = 'ARRAY' AND json_array_length(json_extract(body, '$.items')) > 0
  QUALIFY row_number() OVER (PARTITION BY page_id) = 1)
SELECT page_id, url AS src,
  regexp_replace(url, '([?&]newest=)[^&#]*', '\1' || CAST(n + 50 AS VARCHAR), 'g') AS dst,
  CAST(n + 50 AS INTEGER) AS "offset"
FROM p, cap
WHERE n IS NOT NULL AND (n + 50) // 50 + 1 <= cap.cap
"""
