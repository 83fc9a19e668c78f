"""Dedupe within a crawl run, and the net effect of repeated sightings per catalog key.

Both are aggregations, not windows: a product page fetched many times in one run (a hot
key) is reduced map-side to one candidate per task before the shuffle, so no task receives
all of its sightings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerforge.schemas import CATALOG_KEY, OFFER_COLUMNS


def ord_col() -> Column:
    """Arrival order of an offer: (fetched_at, page_id, pos)."""
    return F.struct(F.col("fetched_at").alias("fetched_at"), F.col("page_id").alias("page_id"),
                    F.col("pos").alias("pos"))


def dedupe_offers(kept: DataFrame, keys: tuple[str, ...] = ("run_id", "site", "link")) -> DataFrame:
    """First offer (lowest ord) per exact link within one run of one site."""
    rest = [c for c in kept.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), ord_col()).alias("_o")
    out = kept.groupBy(*keys).agg(first).select(*keys, "_o.*")
    return out.select(*[c for c in OFFER_COLUMNS if c in out.columns] +
                      [c for c in out.columns if c not in OFFER_COLUMNS])


def collapse_history(kept: DataFrame) -> DataFrame:
    """One row per catalog key: descriptive fields of the first sighting, prices and stock
    of the last (even when null), first and last times, number of sightings."""
    o = ord_col()
    first = F.min_by(F.struct("title", "description", "brand", "shop", "images"), o)
    last = F.max_by(F.struct("price", "old_price", "in_stock"), o)
    agg = kept.groupBy(*CATALOG_KEY).agg(
        first.alias("_f"), last.alias("_l"), F.min(o).alias("first_ord"), F.max(o).alias("last_ord"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return agg.select(
        *CATALOG_KEY,
        "_f.title", "_f.description", "_f.brand", "_f.shop", "_f.images",
        "_l.price", "_l.old_price", "_l.in_stock",
        F.col("first_ord.fetched_at").alias("created_at"),
        F.col("last_ord.fetched_at").alias("updated_at"),
        "sightings", "first_ord", "last_ord",
    )


def run_prices(kept: DataFrame) -> DataFrame:
    """Price of each catalog key in each run that saw it, next to that of its previous run.

    The first offer (lowest ord) of a run counts.  A key's sightings are reduced to one row per
    run before its runs are put in order, so a hot product is no hot task.
    """
    first = F.min_by(F.struct("price", "fetched_at"), ord_col()).alias("_o")
    runs = kept.groupBy(*CATALOG_KEY, "run_id").agg(first)
    earlier = Window.partitionBy(*CATALOG_KEY).orderBy("run_id")
    before = F.lag("run_id").over(earlier)
    return (runs.select(*CATALOG_KEY, "run_id", F.col("_o.price").alias("price"), F.col("_o.fetched_at").alias("seen_at"))
            .withColumn("previous_run_id", before)
            .withColumn("previous_price", F.lag("price").over(earlier))
            .withColumn("changed", F.when(F.col("previous_run_id").isNotNull(), ~F.col("price").eqNullSafe(F.col("previous_price")))))
