"""Declared schemas of the stored tables and of the engine's own tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("body", T.StringType()),
])

CATALOG_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("swatch_colors", T.StringType()),
    T.StructField("specifications", T.StringType()),
    T.StructField("oldprice", T.DecimalType(10, 2)),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("images", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("shop", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("domain_name", T.StringType()),
    T.StructField("rates", T.DoubleType()),
    T.StructField("instock", T.ByteType()),
    T.StructField("shipping", T.StringType()),
    T.StructField("status", T.ByteType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("last_update", T.TimestampType()),
])

VISITED = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("visited_at", T.TimestampType()),
])

START_URLS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("limit_pages", T.IntegerType()),
])

LINK_RULES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

SHOP_TERMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.LongType()),
])

VARIANT = T.StructType([T.StructField("name", T.StringType()), T.StructField("price", PRICE)])
SPEC = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
ORD = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

# Fields one extractor fills for one offer, in table order.
OFFER_FIELDS = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price_raw", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("old_price", PRICE),
    T.StructField("variants", T.ArrayType(VARIANT)),
    T.StructField("specs", T.ArrayType(SPEC)),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("brand", T.StringType()),
    T.StructField("shop", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("shipping", T.StringType()),
])

PAGE_KEYS = ["page_id", "pos", "site", "run_id", "fetched_at"]
OFFER_COLUMNS = PAGE_KEYS + [f.name for f in OFFER_FIELDS.fields]

OFFERS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("site", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
] + list(OFFER_FIELDS.fields))

CATALOG_KEY = ["category_id", "domain", "link"]

CATALOG_OUT_COLUMNS = ["id", "category_id", "domain", "link", "title", "price", "old_price", "in_stock",
                       "status", "created_at", "updated_at"]
