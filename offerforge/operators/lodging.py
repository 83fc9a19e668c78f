"""Lodging pages of the room-listing site: one record per room, with its review pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.functions.html import tidy_html, xp_all
from offerforge.sources.tables import with_bodies

REVIEW_URL = r"^(.*)/reviews\?page=([0-9]+)$"
REVIEW_TEXTS = ("//*[@id='reviews']//section/div[2]//*[@style='margin-top: 16px;']/div//*[@dir='ltr']/text()")
BLOCK = "//*[@class='_1kzvqab3']/div/div/div[3]/div/div/div/div[2]"


def _all(xml: Column, path: str) -> Column:
    """All matches; [] for a page without a body."""
    return F.coalesce(xp_all(xml, path), F.array().cast("array<string>"))


def _first(xml: Column, path: str) -> Column:
    return F.get(_all(xml, path), 0)


def _last_wins_map(keys: Column, values: Column) -> Column:
    """Map of pairs in order, the last pair winning for a repeated key."""
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    n = F.size(pairs)
    kept = F.filter(pairs, lambda p, i: p["k"].isNotNull() & ~F.array_contains(
        F.slice(F.transform(pairs, lambda q: q["k"]), i + 2, F.greatest(n - i - 1, F.lit(0))), p["k"]))
    return F.map_from_entries(F.transform(kept, lambda p: F.struct(p["k"], p["v"])))


def collect_reviews(pages: DataFrame) -> DataFrame:
    """Each lodging's review pages gathered into one list of text lists, ordered by page."""
    p = pages.filter((F.col("site") == "nhanghi") & F.col("status").between(200, 299)
                     & F.col("url").rlike(REVIEW_URL))
    p = p.select(
        "page_id",
        F.regexp_extract("url", REVIEW_URL, 1).alias("link"),
        F.regexp_extract("url", REVIEW_URL, 2).cast("decimal(38,0)").alias("k"),
        _all(tidy_html(F.col("body")), REVIEW_TEXTS).alias("texts"),
    )
    per_page = p.groupBy("link", "k").agg(F.min_by("texts", "page_id").alias("texts"))
    per_link = per_page.groupBy("link").agg(
        F.sort_array(F.collect_list(F.struct("k", "texts"))).alias("_pages"))
    return per_link.select(
        "link",
        F.transform("_pages", lambda x: F.coalesce(x["texts"], F.array().cast("array<string>"))).alias("reviews"),
        F.size("_pages").alias("pages"),
    )


def lodging_listings(pages: DataFrame) -> DataFrame:
    """One record per room page: name, type, nightly price, ratings by aspect, neighborhood,
    summary, and reviews (this page's, then its review pages')."""
    rooms = pages.filter((F.col("site") == "nhanghi") & (F.col("kind") == "detail")
                         & F.col("status").between(200, 299) & ~F.col("url").contains("/reviews"))
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "page_id")
    latest = with_bodies(rooms.groupBy("url").agg(F.max_by("page_id", order).alias("page_id")), rooms)
    xml = tidy_html(F.col("body"))
    r = latest.select("url", xml.alias("_xml"))
    x = F.col("_xml")
    recs = r.select(
        F.col("url").alias("link"),
        _first(x, f"{BLOCK}/div/text()").alias("property_type"),
        _all(x, "//*[@itemprop='name']//h1/span/text()").alias("name"),
        _first(x, "//*[@class='_doc79r']/text()").alias("price_night"),
        _first(x, "//*[@itemprop='ratingValue']/@content").alias("rating"),
        _last_wins_map(_all(x, "//*[@class='_iq8x9is']/span/text()"),
                       _all(x, "//*[@class='_iq8x9is']/div/span//@aria-label")).alias("rating_split"),
        _all(x, f"{BLOCK}/div[2]/div/div/text()").alias("summary"),
        _all(x, "//*[@class='_6z3til']//*[@class='_czm8crp']/span/text()").alias("neighborhood"),
        _all(x, REVIEW_TEXTS).alias("_own"),
    )
    reviews = collect_reviews(pages).select("link", F.col("reviews").alias("_more"))
    out = recs.join(reviews, "link", "left")
    return out.select(
        "link", "property_type", "name", "price_night", "rating", "rating_split", "summary", "neighborhood",
        F.concat(F.array("_own"), F.coalesce("_more", F.array().cast("array<array<string>>"))).alias("reviews"),
    )
