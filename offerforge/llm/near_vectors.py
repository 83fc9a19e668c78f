"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.llm.components import components, local_roots
from offerforge.llm.tasks import groups, stored

#: Width of a bucket along one projection, for unit vectors.
WIDTH = 1.0
#: Vectors of one bucket that are compared in one step; larger buckets are split into tiles.
TILE = 1024
#: Chance that a pair just at the threshold shares no bucket.
MISSED = 1e-4


def usable(vector: str) -> Column:
    """The vector is not null, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def hash_plan(threshold: float, rows: int) -> tuple[int, int]:
    """Projections per table and number of tables for groups of ``rows`` vectors.

    Enough projections that unrelated vectors (at right angles) seldom share a bucket, and
    enough tables that a pair at the cosine ``threshold`` is missed with a chance of ``MISSED``.
    """
    def same(distance: float) -> float:
        r = WIDTH / max(distance, 1e-9)
        return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))

    projections = max(4, ceil(log(max(rows, 2)) / -log(same(sqrt(2)))))
    return projections, ceil(log(MISSED) / log(1 - same(sqrt(2 - 2 * threshold)) ** projections))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", seed: int = 5) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Unit vectors are hashed by quantised random projections into several tables, and vectors
    that share a bucket are compared exactly.  One row per vector: its id, ``n_links`` (other
    vectors linked to it), ``component_id`` (the smallest id reachable by links) and ``kept``
    (it is that smallest one).

    Equal vectors of a label are hashed once and counted as often as they occur.  Null labels
    match nothing, nor do vectors that are null, empty, all zero or hold null or non-finite
    components: they have no links and are kept.  So are rows with a null id, whose component
    is null.  Vectors of different lengths are never linked.  Ids are bigint; other columns
    are not read.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")
    valid = rows.where(takes_part)
    distinct = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    projections, tables = hash_plan(threshold, largest)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = np.random.default_rng(seed).integers(0, 1 << 62, projections, np.int64) * 2 + 1
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            keys = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = matrix(batch.column("vector").take(pa.array(own)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                random = np.random.default_rng([seed, size])
                turned = x @ random.standard_normal((size, tables * projections)) + random.uniform(0, WIDTH, tables * projections)
                cells = np.floor(turned / WIDTH).astype(np.int64).reshape(len(own), tables, projections)
                keys[own] = (cells * mixer).sum(axis=2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(keys.ravel(), tables).cast(pa.list_(pa.int64()))],
                                             [*batch.schema.names, "cells"])

    kinds = dict(distinct.dtypes)
    signed = distinct.mapInArrow(sign, f"label {kinds['label']}, vector {kinds['vector']}, id bigint, copies bigint, cells array<bigint>")
    # one key for table, label and cell
    signed = stored(signed.withColumn("keys", F.transform("cells", lambda c, t: F.xxhash64(t, "label", F.size("vector"), c))).drop("cells", "label"), "vectors")
    entries = signed.select("id", F.posexplode("keys").alias("table", "key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    placed = (entries.join(shared, "key").withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("id", "table", "key", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["key", "low", "high"]):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            x = matrix(group["vector"].chunk(0))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            table, tile = group["table"][0].as_py(), group["tile"].to_numpy()
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= tile[:, None] != tile[None, :]
            if not linked.any():
                continue
            keys = matrix_of_keys(group["keys"].chunk(0))
            for earlier in range(table):  # a link counts in the first bucket that both share
                linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
            counts = linked @ group["copies"].to_numpy()
            some = np.flatnonzero(counts)
            ids = group["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some]), pa.array(ids[local_roots(linked)[some]])], ["a", "n", "b"])

    found = stored(placed.join(signed, "id").select("id", "table", "key", "tile", "low", "high", "vector", "copies", "keys")
                   .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                   .mapInArrow(compare, "a bigint, n bigint, b bigint"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    parts = components(found.select("a", "b")).withColumnRenamed("node", "id")
    classes = (distinct.join(counts, "id", "left").join(parts, "id", "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (valid.join(classes, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col))


def matrix_of_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
