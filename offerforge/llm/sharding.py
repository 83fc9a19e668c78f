"""Dealing documents to shards that each match the mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows aimed at in each group that one task ranks.
GROUP_ROWS = 20_000


def positions(df: DataFrame, groups: list[str], order: list[Column | str], name: str) -> DataFrame:
    """``df`` with ``name``: the number of rows before each one, by ``groups`` and then ``order``.

    All but the last of ``groups`` are keys to count within; the last numbers consecutive,
    similar-sized groups of rows.  A row's place is the size of the groups before its own plus
    its place there, so that no task ranks all rows of a large key.
    """
    keys = groups[:-1] or [F.lit(0)]
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(groups[-1]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    counts = counts.select(*groups, (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("_total"))
    local = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1
    return (df.withColumn("_local", local).join(counts, groups)
            .withColumn(name, F.col("_before") + F.col("_local")).drop("_before", "_local"))


def deal(docs: DataFrame, shards: int, source_col: str = "source", key_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The rows of each source are shuffled by a seeded hash of ``key_col`` and get a fractional
    rank between 0 and 1.  Sorted by it, all sources run through the whole order at their own
    rate; cut into ``shards`` equal parts, each has the mixture of the whole, and row counts
    differ by one at most.  The result depends on the rows and the seed alone.  A null source
    is a source of its own and null keys are ranked like others; fully equal rows are
    interchangeable.  An empty table gives an empty result.  Existing columns ``shard`` and
    ``slot`` are replaced; others stay, whatever their names.
    """
    docs = docs.drop("shard", "slot")
    n = docs.count()
    groups = n // GROUP_ROWS + 1
    shuffled = F.xxhash64(F.lit(seed), key_col)
    spread = F.floor((F.shiftrightunsigned(shuffled, 11) * F.lit(2.0 ** -53)) * groups)
    # a null source must still match itself in joins
    own = F.when(F.col(source_col).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(source_col).cast("string")))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), own.alias("_source"), shuffled.alias("_hash"),
                       F.xxhash64(*docs.columns).alias("_tie"), spread.alias("_group"))
    ranked = positions(rows, ["_source", "_group"], [F.shiftrightunsigned("_hash", 11), "_hash", "_tie"], "_rank")
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_total")).drop("_total")
    ranked = ranked.withColumn("_group", F.floor(F.col("_fraction") * groups))
    placed = positions(ranked, ["_group"], ["_fraction", "_source"], "_place")
    shard = F.expr(f"_place * {shards} div {max(n, 1)}")
    first = F.expr(f"(_shard * {n} + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard).withColumn("slot", (F.col("_place") - first).cast("bigint"))
            .withColumn("shard", F.col("_shard").cast("int"))
            .select("_row.*", "shard", "slot"))
