"""The product catalog: typed reading and relational writing, key matching, id assignment
and the upsert that applies validated offers.

A catalog key is (category_id, domain, link); stored domains are compared lower-cased, links
exactly.  Every step is a join or aggregation on the key, so it is shuffled once by key and
stays balanced: a key has one collapsed offer row and at most a few stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from offerforge.functions.urls import canonical_url
from offerforge.operators.history import collapse_history
from offerforge.operators.ids import number_rows
from offerforge.schemas import CATALOG_KEY, PRICE

# -- typed view of the relational table -------------------------------------------------------


def _json_array(text: Column) -> Column:
    """Elements of a JSON array text; null when null or unreadable."""
    return F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")


def _is_array(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("ARRAY")


def read_catalog(rows: DataFrame) -> DataFrame:
    """Stored catalog rows with nested values parsed and columns named as in the offers."""
    colors = F.transform(_json_array(F.col("swatch_colors")), lambda v: F.struct(
        F.when(_is_array(v), F.try_variant_get(v, "$[0]", "string"))
        .otherwise(F.try_variant_get(v, "$", "string")).alias("name"),
        F.lit(None).cast(PRICE).alias("price")))
    specs = F.transform(_json_array(F.col("specifications")), lambda v: F.struct(
        F.when(_is_array(v), F.try_variant_get(v, "$[0]", "string")).alias("key"),
        F.when(_is_array(v), F.try_variant_get(v, "$[1]", "string"))
        .otherwise(F.try_variant_get(v, "$", "string")).alias("value")))
    return rows.select(
        "id", "category_id",
        F.lower("domain_name").alias("domain"),
        "link", "title",
        F.col("short_description").alias("description"),
        F.col("price").cast(PRICE).alias("price"),
        F.col("oldprice").cast(PRICE).alias("old_price"),
        colors.alias("variants"),
        specs.alias("specs"),
        F.try_variant_get(F.try_parse_json("images"), "$", "array<string>").alias("images"),
        "brand", "shop", "location",
        F.col("rates").alias("rating"),
        F.when(F.col("instock") == 1, True).when(F.col("instock") == 0, False).alias("in_stock"),
        "shipping",
        F.col("status").cast("tinyint").alias("status"),
        F.col("created_date").alias("created_at"),
        F.col("last_update").alias("updated_at"),
    )


def _json_text(value: Column) -> Column:
    """JSON text of one string value (quoted and escaped), non-ASCII kept."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)


def write_form(catalog: DataFrame) -> DataFrame:
    """Typed catalog back to the relational columns, nested values as JSON text.

    Colors become a list of names, flat specs texts and keyed specs two-element lists, so the
    text reads back into the same rows.  Null stays null; non-ASCII text is kept as is.
    """
    spec_items = F.transform("specs", lambda s: F.when(s["key"].isNull(), _json_text(s["value"]))
                             .otherwise(F.to_json(F.array(s["key"], s["value"]))))
    return catalog.select(
        "id", "category_id", "title",
        F.col("description").alias("short_description"),
        F.when(F.col("variants").isNotNull(),
               F.to_json(F.transform("variants", lambda v: v["name"]))).alias("swatch_colors"),
        F.when(F.col("specs").isNotNull(),
               F.concat(F.lit("["), F.array_join(spec_items, ","), F.lit("]"))).alias("specifications"),
        F.col("old_price").cast("decimal(10,2)").alias("oldprice"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.when(F.col("images").isNotNull(), F.to_json("images")).alias("images"),
        "link", "brand", "shop", "location",
        F.col("domain").alias("domain_name"),
        F.col("rating").alias("rates"),
        F.when(F.col("in_stock"), 1).when(~F.col("in_stock"), 0).cast("tinyint").alias("instock"),
        "shipping",
        F.col("status").cast("tinyint").alias("status"),
        F.col("created_at").alias("created_date"),
        F.col("updated_at").alias("last_update"),
    )


# -- matching and ids -------------------------------------------------------------------------


def stored_keys(catalog: DataFrame) -> DataFrame:
    """Per stored key: the smallest id and the number of stored rows."""
    return catalog.groupBy(*CATALOG_KEY).agg(F.min("id").alias("catalog_id"),
                                            F.count(F.lit(1)).alias("stored_rows"))


def match_catalog(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each collapsed key labelled 'update' (a stored row has it) or 'insert'."""
    m = history.select(*CATALOG_KEY).join(stored_keys(catalog), CATALOG_KEY, "left")
    return m.select(
        *CATALOG_KEY,
        F.when(F.col("catalog_id").isNotNull(), "update").otherwise("insert").alias("action"),
        "catalog_id",
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
    )


def max_id(catalog: DataFrame) -> int:
    """Largest stored id (0 for an empty catalog): one number, computed by the cluster."""
    value = catalog.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new_keys: DataFrame, start: int) -> DataFrame:
    """New keys numbered start + 1, start + 2, ... in ascending (domain, link, category_id)."""
    return number_rows(new_keys, ["domain", "link", "category_id"], F.lit(start).cast("bigint"), "id")


def merge_catalog(catalog: DataFrame) -> DataFrame:
    """One row per catalog key of a typed catalog (``read_catalog``), with the ids it takes the place of.

    Descriptive fields come from the row with the smallest id; price, old price and stock from
    the one updated last, even when null; creation is the earliest and update the latest time.
    ``merged_ids`` are the key's other ids in ascending order.  A key stored once keeps its values, so
    merging again changes nothing.
    """
    latest = ["price", "old_price", "in_stock"]
    plain = [c for c in catalog.columns if c not in (*CATALOG_KEY, *latest, "created_at", "updated_at", "merged_ids")]
    merged = catalog.groupBy(*CATALOG_KEY).agg(
        F.min_by(F.struct(*plain), "id").alias("_first"), F.max_by(F.struct(*latest), F.struct("updated_at", "id")).alias("_last"),
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"), F.array_sort(F.collect_list("id")).alias("_ids"))
    return merged.select(*CATALOG_KEY, "_first.*", "_last.*", "created_at", "updated_at", F.expr("slice(_ids, 2, size(_ids))").alias("merged_ids")).select(
        *(c for c in catalog.columns if c != "merged_ids"), "merged_ids")


# -- upsert -----------------------------------------------------------------------------------


def output_rows(catalog: DataFrame) -> DataFrame:
    """Typed catalog rows in the output columns of an upsert."""
    return _out(catalog)


def _out(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("bigint"), F.col("category_id").cast("int"), "domain", "link", "title",
        F.col("price").cast(PRICE), F.col("old_price").cast(PRICE), F.col("in_stock").cast("boolean"),
        F.lit(1).cast("tinyint").alias("status"), "created_at", "updated_at",
    )


def upsert_catalog(catalog: DataFrame, history: DataFrame, start_id: int | None = None) -> DataFrame:
    """Apply collapsed offers (``collapse_history``) to a typed catalog.

    A known key updates only its smallest-id stored row: price, old price, stock and update
    time come from the key's last offer, even when null; id, title and creation time stay.
    Other stored rows are unchanged.  A new key inserts a row whose title and creation time
    come from its first offer and whose prices come from its last; new ids follow the stored
    maximum in ascending (domain, link, category_id) order.  Applying the same offers again
    changes nothing.
    """
    h = history.select(
        *CATALOG_KEY, F.lit(True).alias("_hit"),
        F.col("title").alias("_h_title"), F.col("price").alias("_h_price"),
        F.col("old_price").alias("_h_old"), F.col("in_stock").alias("_h_stock"),
        F.col("created_at").alias("_h_created"), F.col("updated_at").alias("_h_updated"),
    )
    stored = catalog.select("id", *CATALOG_KEY, "title", "price", "old_price", "in_stock",
                            "created_at", "updated_at")
    joined = stored.join(h, CATALOG_KEY, "left")
    target = F.coalesce(F.col("_hit"), F.lit(False)) & (
        F.col("id") == F.min("id").over(Window.partitionBy(*CATALOG_KEY)))
    kept = joined.select(
        "id", *CATALOG_KEY, "title", "created_at",
        F.when(target, F.col("_h_price")).otherwise(F.col("price")).alias("price"),
        F.when(target, F.col("_h_old")).otherwise(F.col("old_price")).alias("old_price"),
        F.when(target, F.col("_h_stock")).otherwise(F.col("in_stock")).alias("in_stock"),
        F.when(target, F.col("_h_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    if start_id is None:
        start_id = max_id(catalog)
    new = h.join(stored.select(*CATALOG_KEY), CATALOG_KEY, "left_anti")
    new = assign_ids(new, start_id).select(
        "id", *CATALOG_KEY, F.col("_h_title").alias("title"), F.col("_h_created").alias("created_at"),
        F.col("_h_price").alias("price"), F.col("_h_old").alias("old_price"),
        F.col("_h_stock").alias("in_stock"), F.col("_h_updated").alias("updated_at"),
    )
    return _out(kept.unionByName(new))


def upsert_offers(catalog: DataFrame, kept_offers: DataFrame) -> DataFrame:
    """``upsert_catalog`` from validated offers: collapse them per key, then apply."""
    return upsert_catalog(catalog, collapse_history(kept_offers))


CATALOG_OUT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("old_price", PRICE),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("status", T.ByteType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])


# -- products taken off sale -------------------------------------------------------------------


def product_addresses() -> Column:
    """The URLs under which a catalog row's product is fetched: its link and, for two shops, its JSON detail URL."""
    link = F.col("link")
    path = F.regexp_extract(link, r"^[^:]+://[^/]*giaonhanh\.example/(.*?)\.html", 1)
    ids = r"^[^:]+://[^/]*shopvui\.example/.*-i\.([0-9]+)\.([0-9]+)"
    detail = F.when(path != "", F.concat(F.lit("https://api.giaonhanh.example/product/"), path, F.lit("/detail/"))).when(
        link.rlike(ids), F.concat(F.lit("https://shopvui.example/api/v2/item/get?itemid="), F.regexp_extract(link, ids, 2),
                                  F.lit("&shopid="), F.regexp_extract(link, ids, 1)))
    return F.array_compact(F.array(link, detail))


def retire_products(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalog rows with status 0 where the product's page is gone since it was last seen.

    A product is gone when a response 404 or 410 to one of its addresses came after the latest
    update of its rows; ``gone_since`` is the earliest of them.  An offer that comes later brings it back.
    """
    products = catalog.groupBy(*CATALOG_KEY).agg(F.max("updated_at").alias("seen_at"))
    addresses = products.select(*CATALOG_KEY, "seen_at", F.explode_outer(product_addresses()).alias("url")).withColumn("url", canonical_url(F.col("url")))
    missing = pages.where(F.col("status").isin(404, 410) & F.col("fetched_at").isNotNull()).select(canonical_url(F.col("url")).alias("url"), "fetched_at")
    gone = (addresses.join(missing, "url").where(F.col("seen_at").isNull() | (F.col("fetched_at") > F.col("seen_at")))
            .groupBy(*CATALOG_KEY).agg(F.min("fetched_at").alias("gone_since")))
    out = catalog.join(gone, CATALOG_KEY, "left")
    return out.withColumn("status", F.when(F.col("gone_since").isNotNull(), 0).otherwise(F.col("status")).cast("tinyint")).select(*catalog.columns, "gone_since")


# -- incremental apply (runs in order, stream batches) -----------------------------------------

ORD_NULL = "struct<fetched_at:timestamp,page_id:bigint,pos:int>"


def with_ords(catalog: DataFrame) -> DataFrame:
    """Catalog output rows with empty first/last ords (stored rows count as older than every
    offer) and ``target``: whether the row is its key's smallest id, the one offers update."""
    return catalog.select(*[F.col(c) for c in catalog.columns],
                          F.lit(None).cast(ORD_NULL).alias("first_ord"), F.lit(None).cast(ORD_NULL).alias("last_ord"),
                          (F.col("id") == F.min("id").over(Window.partitionBy(*CATALOG_KEY))).alias("target"))


def apply_batch(current: DataFrame, history: DataFrame, start_id: int | None, refresh_first: bool = False,
                new_ids: DataFrame | None = None) -> DataFrame:
    """Apply one batch's collapsed offers to a catalog that carries first/last ords.

    A key's smallest-id row takes price, old price, stock and update time from the batch's
    last offer only when that offer is newer than the row's last ord, so replays and late
    rows change nothing they should not.  With ``refresh_first``, a row inserted from offers
    also takes title and creation time from an earlier-arriving first offer.  New keys get
    ids after ``start_id`` in ascending (domain, link, category_id) order, or the ids given
    for them in ``new_ids`` (key, id) when the numbering was planned ahead.
    """
    h = history.select(
        *CATALOG_KEY, F.lit(True).alias("_hit"),
        F.col("title").alias("_h_title"), F.col("price").alias("_h_price"),
        F.col("old_price").alias("_h_old"), F.col("in_stock").alias("_h_stock"),
        F.col("created_at").alias("_h_created"), F.col("updated_at").alias("_h_updated"),
        F.col("first_ord").alias("_h_first"), F.col("last_ord").alias("_h_last"),
    )
    joined = current.join(h, CATALOG_KEY, "left")
    smallest = (F.col("target") if "target" in current.columns
                else F.col("id") == F.min("id").over(Window.partitionBy(*CATALOG_KEY)))
    target = F.coalesce(F.col("_hit"), F.lit(False)) & smallest
    newer = target & (F.col("last_ord").isNull() | (F.col("_h_last") > F.col("last_ord")))
    earlier = target & F.lit(refresh_first) & F.col("first_ord").isNotNull() & (F.col("_h_first") < F.col("first_ord"))
    kept = joined.select(
        "id", *CATALOG_KEY,
        F.when(earlier, F.col("_h_title")).otherwise(F.col("title")).alias("title"),
        F.when(newer, F.col("_h_price")).otherwise(F.col("price")).alias("price"),
        F.when(newer, F.col("_h_old")).otherwise(F.col("old_price")).alias("old_price"),
        F.when(newer, F.col("_h_stock")).otherwise(F.col("in_stock")).alias("in_stock"),
        "status",
        F.when(earlier, F.col("_h_created")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(newer, F.col("_h_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(earlier, F.col("_h_first")).otherwise(F.col("first_ord")).alias("first_ord"),
        F.when(newer, F.col("_h_last")).otherwise(F.col("last_ord")).alias("last_ord"),
        smallest.alias("target"),
    )
    new = h.join(current.select(*CATALOG_KEY), CATALOG_KEY, "left_anti")
    new = (assign_ids(new, start_id) if new_ids is None
           else new.join(new_ids.select(*CATALOG_KEY, "id"), CATALOG_KEY)).select(
        "id", *CATALOG_KEY, F.col("_h_title").alias("title"), F.col("_h_price").alias("price"),
        F.col("_h_old").alias("old_price"), F.col("_h_stock").alias("in_stock"),
        F.lit(1).cast("tinyint").alias("status"), F.col("_h_created").alias("created_at"),
        F.col("_h_updated").alias("updated_at"), F.col("_h_first").alias("first_ord"),
        F.col("_h_last").alias("last_ord"), F.lit(True).alias("target"),
    )
    return kept.unionByName(new)


def apply_runs(current: DataFrame, histories: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The catalog rows that each run changes or adds, as they are after it: ``run_id`` and the columns of ``current``.

    ``histories`` has the collapsed offers of every run.  The rows are those that ``apply_batch``
    gives when it applies the runs in ascending order, each to the catalog that the one before
    left.  A key has at most one row a run, so a product that is fetched all the time is no hot task.
    """
    stored = current.where("target").select(*CATALOG_KEY, "id", F.struct(*current.columns).alias("_s"))
    rows = histories.join(stored.unionByName(new_ids.select(*CATALOG_KEY, "id"), allowMissingColumns=True), CATALOG_KEY)
    so_far = Window.partitionBy(*CATALOG_KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    first, last = ["title", "created_at", "first_ord"], ["price", "old_price", "in_stock", "updated_at", "last_ord"]
    rows = rows.withColumn("_first", F.first(F.struct(*first)).over(so_far)).withColumn(
        "_last", F.max_by(F.struct(*last), F.struct("last_ord", -F.col("run_id"))).over(so_far))
    known = F.col("_s").isNotNull()
    newer = F.col("_s.last_ord").isNull() | (F.col("_last.last_ord") > F.col("_s.last_ord"))
    values = {c: F.when(known, F.col(f"_s.{c}")).otherwise(F.col(f"_first.{c}")) for c in first}
    values |= {c: F.when(newer, F.col(f"_last.{c}")).otherwise(F.col(f"_s.{c}")) for c in last}
    values |= {"status": F.when(known, F.col("_s.status")).otherwise(F.lit(1).cast("tinyint")), "target": F.lit(True)}
    return rows.select("run_id", *(values.get(c, F.col(c)).alias(c) for c in current.columns))
