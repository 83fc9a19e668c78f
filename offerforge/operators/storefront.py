"""Storefront publishing: brand categories and tags, and the external-product payloads.

Terms are a dimension keyed by name; brands are resolved with equi-joins, the per-brand id
tables are broadcast after a size check (a popular brand must not land in one task), and new
term ids are numbered after the stored maximum with the distributed ``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.operators.ids import number_rows
from offerforge.operators.joins import small_side

SMARTPHONE_CATEGORY = 15
BASIC_CATEGORY = 70
BUTTON_TEXT = "Mua ngay"


def brands_of(offers: DataFrame) -> DataFrame:
    """Distinct brand values, compared exactly; null and '' skipped."""
    return offers.select("brand").filter(F.col("brand").isNotNull() & (F.col("brand") != "")).distinct()


def _max_id(terms: DataFrame) -> int:
    value = terms.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def resolve_terms(brands: DataFrame, existing: DataFrame, start: int) -> DataFrame:
    """(brand, term_id, created): the smallest existing id per brand, else start + rank."""
    found = existing.groupBy(F.col("name").alias("brand")).agg(F.min("id").alias("term_id"))
    hit = brands.join(found, "brand", "left")
    old = hit.filter(F.col("term_id").isNotNull()).select("brand", "term_id", F.lit(False).alias("created"))
    new = number_rows(hit.filter(F.col("term_id").isNull()).select("brand"), ["brand"],
                      F.lit(start).cast("bigint"), "term_id")
    return old.unionByName(new.select("brand", "term_id", F.lit(True).alias("created")))


def resolve_categories(brands: DataFrame, terms: DataFrame, parent: int = SMARTPHONE_CATEGORY) -> DataFrame:
    """One category per brand under ``parent``; missing ones get ids after the largest term id."""
    cats = terms.filter((F.col("kind") == "category") & (F.col("parent_id") == parent))
    return resolve_terms(brands, cats, _max_id(terms))


def resolve_tags(brands: DataFrame, terms: DataFrame, created_categories: DataFrame | None = None) -> DataFrame:
    """One tag per brand, by name alone; missing ones get ids after the largest id among the
    terms and the categories just created."""
    tags = terms.filter(F.col("kind") == "tag")
    start = _max_id(terms)
    if created_categories is not None:
        start = max(start, _max_id(created_categories.filter(F.col("created")).select(F.col("term_id").alias("id"))))
    return resolve_terms(brands, tags, start)


def created_terms(categories: DataFrame, tags: DataFrame | None = None,
                  parent: int = SMARTPHONE_CATEGORY) -> DataFrame:
    """Rows to add to the terms table for created categories (under ``parent``) and tags."""
    out = categories.filter("created").select(
        F.col("term_id").alias("id"), F.lit("category").alias("kind"), F.col("brand").alias("name"),
        F.lit(parent).cast("bigint").alias("parent_id"))
    if tags is not None:
        out = out.unionByName(tags.filter("created").select(
            F.col("term_id").alias("id"), F.lit("tag").alias("kind"), F.col("brand").alias("name"),
            F.lit(0).cast("bigint").alias("parent_id")))
    return out


def whole_digits(price: Column) -> Column:
    """A price as whole-number digits."""
    return price.cast("decimal(18,0)").cast("string")


def render_specs(specs: Column, sep: str) -> Column:
    """Specs as 'key: value' (value alone when the key is null), joined with ``sep``."""
    parts = F.transform(specs, lambda s: F.when(s["key"].isNull(), s["value"])
                        .otherwise(F.concat(s["key"], F.lit(": "), s["value"])))
    return F.coalesce(F.array_join(parts, sep), F.lit(""))


def _images(col: str = "images") -> Column:
    return F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")), lambda u: F.struct(u.alias("src")))


def _brand_id(ids: DataFrame, name: str) -> DataFrame:
    return ids.select(F.col("brand").alias("_b"), F.col("term_id").alias(name))


def storefront_payload(offers: DataFrame, categories: DataFrame, tags: DataFrame,
                       parent: int = SMARTPHONE_CATEGORY, button_text: str = BUTTON_TEXT) -> DataFrame:
    """External-product payload per offer, with the brand's category and tag ids (0 when the
    brand has none or is empty)."""
    # one row per brand each; a popular brand would skew a shuffle join, so broadcast them
    cat_ids = small_side(_brand_id(categories, "_cat"))
    tag_ids = small_side(_brand_id(tags, "_tag"))
    o = offers.join(cat_ids, offers["brand"] == F.col("_b"), "left").drop("_b")
    o = o.join(tag_ids, o["brand"] == F.col("_b"), "left").drop("_b")
    has_brand = F.col("brand").isNotNull() & (F.col("brand") != "")
    cat_id = F.when(has_brand, F.coalesce("_cat", F.lit(0))).otherwise(0).cast("bigint")
    tag_id = F.when(has_brand, F.coalesce("_tag", F.lit(0))).otherwise(0).cast("bigint")
    o = o.select(
        "*",
        F.col("title").alias("name"),
        F.col("link").alias("external_url"),
        F.coalesce(whole_digits(F.col("old_price")), F.lit("0")).alias("regular_price"),
        whole_digits(F.col("price")).alias("sale_price"),
        render_specs(F.col("specs"), " \n ").alias("_description"),
        F.array(F.lit(parent).cast("bigint"), cat_id).alias("category_ids"),
        F.array(tag_id).alias("tag_ids"),
        F.coalesce(F.array_join(F.transform("variants", lambda v: v["name"]), " - "), F.lit("")).alias("swatch"),
        F.when(F.col("in_stock"), "instock").otherwise("outofstock").alias("stock_status"),
    )
    meta = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in [
        ("brand", F.col("brand")), ("shop", F.col("shop")), ("rates", F.col("rating")),
        ("external_url", F.col("link")), ("domain", F.col("domain")), ("swatch", F.col("swatch"))]])
    payload = F.to_json(F.struct(
        F.col("name"), F.lit("external").alias("type"), F.col("regular_price"), F.col("sale_price"),
        F.col("_description").alias("description"), F.col("description").alias("short_description"),
        F.col("external_url"), F.lit(button_text).alias("button_text"),
        F.transform("category_ids", lambda i: F.struct(i.alias("id"))).alias("categories"),
        F.transform("tag_ids", lambda i: F.struct(i.alias("id"))).alias("tags"),
        _images().alias("images"), meta.alias("meta_data"), F.col("stock_status"),
    ))
    return o.select("page_id", "pos", "name", "external_url", "regular_price", "sale_price",
                    F.col("_description").alias("description"), "category_ids", "tag_ids", "swatch",
                    "stock_status", payload.alias("payload"))


def storefront_payload_basic(offers: DataFrame, category: int = BASIC_CATEGORY) -> DataFrame:
    """Simpler payload: one price, a fixed category, tags by name, specs as meta entries."""
    tag_names = F.filter(F.array("brand", "shop"), lambda t: t.isNotNull() & (t != ""))
    meta = F.transform(F.coalesce("specs", F.array().cast("array<struct<key:string,value:string>>")),
                       lambda s: F.struct(F.coalesce(s["key"], F.lit("")).alias("key"), s["value"].alias("value")))
    o = offers.select(
        "page_id", "pos", "images", "description",
        F.col("title").alias("name"), F.col("link").alias("external_url"),
        whole_digits(F.col("price")).alias("regular_price"),
        F.array(F.lit(category).cast("bigint")).alias("category_ids"),
        tag_names.alias("tag_names"),
        render_specs(F.col("specs"), " ").alias("_description"),
        meta.alias("meta"),
    )
    payload = F.to_json(F.struct(
        "name", F.lit("external").alias("type"), "regular_price", F.col("_description").alias("description"),
        F.col("description").alias("short_description"), "external_url",
        F.transform("category_ids", lambda i: F.struct(i.alias("id"))).alias("categories"),
        F.transform("tag_names", lambda t: F.struct(t.alias("name"))).alias("tags"),
        _images().alias("images"), F.col("meta").alias("meta_data"),
    ))
    return o.select("page_id", "pos", "name", "external_url", "regular_price", "category_ids", "tag_names",
                    F.col("_description").alias("description"), "meta", payload.alias("payload"))


#: Columns of an offer that the storefront shows.
SHOWN = ["title", "description", "price", "old_price", "variants", "specs", "images", "brand", "shop", "rating", "in_stock"]


def publishing_plan(offers: DataFrame) -> DataFrame:
    """What each site's latest run changes in the storefront: one row per offer of that run.

    ``offers`` has one offer for each run, site and link.  The storefront holds a product (site,
    link) as the latest earlier run gave it.  ``action`` is ``create`` for a product that it lacks,
    ``update`` when a shown column differs (``changed`` names them) and else ``none``.  Null equals only null.

    A product's runs are reduced to two offers by an aggregation, so a product that every run
    has is no hot task.
    """
    latest = offers.groupBy("site").agg(F.max("run_id").alias("_latest"))  # one row per site
    now = F.col("run_id") == F.col("_latest")
    both = (offers.join(small_side(latest), "site").groupBy("site", "link").agg(
        F.max_by(F.struct("page_id", "pos", *SHOWN), F.when(now, F.col("run_id"))).alias("now"),
        F.max_by(F.struct("run_id", *SHOWN), F.when(~now, F.col("run_id"))).alias("held"),
        F.bool_or(now).alias("seen")).where("seen"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in SHOWN)))
    held = F.col("held.run_id").isNotNull()
    changed = F.when(held, differing).otherwise(F.array().cast("array<string>"))
    return both.select("site", "link", "now.page_id", "now.pos",
                       F.when(~held, "create").when(F.size(changed) > 0, "update").otherwise("none").alias("action"),
                       changed.alias("changed"), F.col("held.run_id").alias("published_run"))
