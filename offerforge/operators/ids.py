"""Consecutive ids in a global order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerforge.session import checkpoint_base


def number_rows(df: DataFrame, order: list[Column | str], start: Column, name: str = "id",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = start + 1, start + 2, ... in ascending ``order``.

    The rows are range-partitioned on the order (a distributed sort), numbered inside each
    partition, and shifted by the row count of all earlier partitions.  That count table has
    one row per partition, so it is small by construction and broadcast.  No step puts all
    rows in one task, unlike a window with an empty partition spec.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Written once before the range sample, so the work that produced the rows runs once; and
    # once after it, as numbering and counting must see the very same ranges.
    checkpoint_base(spark)
    df = df.checkpoint(eager=True)
    ranged = df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna({"_before": 0})
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (start + out["_before"] + out["_local"]).cast("bigint")).drop(
        "_part", "_local", "_before")
