"""Checks that set pages and offers aside, each with a stage and a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerforge.functions.money import digits, digits_only, loose_price_text, parse_money, strict_price_text
from offerforge.functions.text import strip
from offerforge.functions.urls import canonical_url
from offerforge.operators.offers import (
    BAZARO_APP_RUN,
    BAZARO_PAGE_DATA,
    extract_price_text,
)

# Sites whose parser also accepts a permanent redirect.
ACCEPTS_301 = ["phonebay", "newsshop"]
# Sites whose product pages carry a display price that a price gate checks.
GATED_HTML_SITES = ["daymart", "cellhub", "phonebay", "namstore", "kimdien", "minhan", "newsshop"]


def accepted_status() -> Column:
    return F.col("status").between(200, 299) | ((F.col("status") == 301) & F.col("site").isin(ACCEPTS_301))


def filter_http_status(pages: DataFrame) -> DataFrame:
    """Responses a site's parser accepts: 2xx everywhere, 301 for the sites that allow it.
    Redirects are not followed; a kept 301 has an empty body and yields nothing."""
    return pages.filter(accepted_status())


def rejection_reason() -> Column:
    """First failed check of an offer, or null when it passes."""
    return (
        F.when(F.col("category_id").isNull() | F.col("domain").isNull() | (F.col("domain") == "")
               | F.col("link").isNull() | (F.col("link") == ""), F.lit("no_key"))
        .when(F.col("price").isNull() | (F.col("price") <= 0), F.lit("no_price"))
        .when(F.col("fetched_at").isNull(), F.lit("no_time"))
    )


def validate(offers: DataFrame) -> DataFrame:
    """Offers with ``reason`` (null when kept)."""
    return offers.withColumn("reason", rejection_reason())


def kept_offers(offers: DataFrame) -> DataFrame:
    """Offers that pass validation, with the offer columns only."""
    return offers.filter(rejection_reason().isNull())


def require_price(offers: DataFrame) -> DataFrame:
    """Every offer with ``kept`` and the first reason it fails, if any."""
    v = validate(offers)
    return v.select("page_id", "pos", "site", "run_id", "link", "price",
                    F.col("reason").isNull().alias("kept"), "reason")


def needs_json() -> Column:
    """The page's extractor reads JSON, whether or not the page has any."""
    site, api = F.col("site"), F.coalesce(F.col("url").contains("/api/"), F.lit(False))
    return ((site == "giaonhanh") | ((site == "shopvui") & api)
            | ((site == "bazaro") & F.col("kind").isin("start", "listing", "detail")))


def json_text_of_page() -> Column:
    """The JSON a page's extractor needs ('' if missing), or null when the page needs none."""
    site, kind, url, body = F.col("site"), F.col("kind"), F.col("url"), F.col("body")
    text = (
        F.when(site == "giaonhanh", body)
        .when((site == "shopvui") & url.contains("/api/"), body)
        .when((site == "bazaro") & kind.isin("start", "listing"),
              F.when(body.contains("window.pageData="), F.regexp_extract(body, BAZARO_PAGE_DATA, 1)).otherwise(""))
        .when((site == "bazaro") & (kind == "detail"),
              F.when(body.contains("app.run("), F.regexp_extract(body, BAZARO_APP_RUN, 1)).otherwise(""))
    )
    return F.when(needs_json(), F.coalesce(text, F.lit("")))


def reject_malformed(pages: DataFrame) -> DataFrame:
    """2xx responses whose required JSON is missing or not valid JSON, each page once."""
    text = json_text_of_page()
    bad = text.isNotNull() & ((text == "") | F.try_parse_json(text).isNull())
    return (
        pages.filter(F.col("status").between(200, 299) & F.col("site").isin("giaonhanh", "shopvui", "bazaro"))
        .filter(bad)
        .select("page_id", "site", "url", F.lit("parse").alias("stage"), F.lit("bad_json").alias("reason"))
        .dropDuplicates(["page_id"])
    )


def price_gates(pages: DataFrame) -> DataFrame:
    """Price text of every stored HTML product page and how each check treats it."""
    p = pages.filter(
        F.col("status").between(200, 299) & (F.col("kind") == "detail")
        & (F.col("site").isin(GATED_HTML_SITES + ["hoangphat"])
           | ((F.col("site") == "shopvui") & ~F.col("url").contains("/api/")))
    )
    p = extract_price_text(p)
    d = digits(F.col("price_raw"))
    return p.select(
        "page_id", "site", "price_raw",
        strict_price_text(F.col("price_raw")).alias("strict"),
        loose_price_text(F.col("price_raw")).alias("loose"),
        d.alias("digits"),
        parse_money(F.col("price_raw")).alias("price"),
    ).dropDuplicates(["page_id"])


def filter_digits(gates: DataFrame) -> DataFrame:
    """Price texts that are ASCII digits only; every other value becomes null."""
    return gates.select("page_id", "price_raw", digits_only(F.col("price_raw")).alias("digits_only"))


# Plain SQL (DuckDB, stored tables as views): responses a site's parser accepts.
ACCEPTED_PAGES_SQL = """
SELECT DISTINCT page_id, site, kind, url, status
FROM shop_pages
WHERE status BETWEEN 200 AND 299 OR (status = 301 AND site IN ('phonebay', 'newsshop'))
"""


#: Fields of an offer that a shop's pages can fill.
COVERED_FIELDS = ["title", "description", "price", "old_price", "variants", "specs", "images", "brand", "shop", "rating", "location", "in_stock", "shipping"]

#: Statuses of errors that may be gone at the next try.
TEMPORARY = (408, 500, 502, 503, 504, 522, 524)


def retry_requests(pages: DataFrame) -> DataFrame:
    """Requests to send again: those whose latest response was a temporary error or unreadable JSON.

    A request is a site and a canonical URL.  ``failures`` counts its failed responses since the
    last good one.  Only failed responses, which are few, meet the time of the last good one.
    """
    malformed = reject_malformed(pages).select("page_id", F.lit(True).alias("malformed"))
    responses = pages.select("page_id", "site", canonical_url(F.col("url")).alias("url"), "kind", "status", "fetched_at").dropDuplicates(["page_id"])
    responses = responses.join(malformed.dropDuplicates(["page_id"]), "page_id", "left").withColumn("at", F.struct("fetched_at", "page_id"))
    failed = F.col("status").isin(*TEMPORARY) | F.col("malformed").isNotNull()
    good = responses.where(~failed).groupBy("site", "url").agg(F.max("at").alias("good_at"))
    since = responses.where(failed).join(good, ["site", "url"], "left").where("good_at IS NULL OR at > good_at")
    reason = F.when(F.col("status").isin(*TEMPORARY), F.concat(F.lit("http_"), F.col("status").cast("string"))).otherwise("bad_json")
    last = F.max_by(F.struct("kind", F.col("page_id").alias("last_page_id"), reason.alias("reason")), "at")
    return since.groupBy("site", "url").agg(last.alias("last"), F.count(F.lit(1)).alias("failures")).select("site", "url", "last.*", "failures")


def extraction_coverage(pages: DataFrame, offers: DataFrame, fields: list[str]) -> DataFrame:
    """Per run, site and field, the share of offers that have the field, next to the run before.

    A falling share tells that a shop changed its pages.  Null, blank texts and empty lists don't
    count as filled; 0 and false do.  ``pages`` says which runs there are, also those without offers.
    """
    kinds = dict(offers.dtypes)

    def filled(c: str) -> Column:
        return F.size(c) > 0 if kinds[c].startswith("array") else strip(F.col(c)) != "" if kinds[c] == "string" else F.col(c).isNotNull()

    counts = offers.groupBy("run_id", "site").agg(F.count(F.lit(1)).alias("offers"), *(F.count_if(filled(c)).alias(c) for c in fields))
    runs = pages.select("run_id", "site").distinct().join(counts, ["run_id", "site"], "left").fillna(0, ["offers", *fields])
    rows = runs.select("run_id", "site", "offers", F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("filled")) for c in fields))).alias("f"))
    rows = rows.select("run_id", "site", "f.field", "offers", "f.filled", F.when(F.col("offers") > 0, F.col("f.filled") / F.col("offers")).alias("share"))
    before = Window.partitionBy("site", "field").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("previous_share", F.last("share", ignorenulls=True).over(before))
