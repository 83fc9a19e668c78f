"""Connected components of a graph given as links."""

from __future__ import annotations

from functools import reduce

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerforge.llm.tasks import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links`` (a, b: bigint).

    In each round every node joins its first neighbour and the joined nodes become one, until no
    links are left.  "First" goes by id and by a hash in turn: ids finish stars in one round,
    hashes shorten chains whatever their order, so the number of rounds grows with the
    logarithm of the longest chain.  Each round is written to the shared work folder.
    """
    left = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        rank = (lambda c: F.col(c)) if len(rounds) % 2 == 0 else (lambda c, n=len(rounds): F.xxhash64(F.lit(n), c))
        both = left.union(left.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("other"))
        joined = stored(first.select("node", F.when(rank("other") < rank("node"), F.col("other")).otherwise(F.col("node")).alias("parent")), "joined")
        rounds.append(joined)
        for end in ("a", "b"):
            left = left.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        left = stored(left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not rounds:
        return links.where("false").select(F.col("a").alias("node"), F.col("b").alias("component"))

    def further(known: DataFrame, joined: DataFrame) -> DataFrame:
        step = joined.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        return known.join(step, "parent", "left").select("node", F.coalesce("_next", "parent").alias("parent"))

    roots = stored(reduce(further, rounds), "roots")
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each index of a small symmetric link matrix."""
    roots = np.arange(len(linked), dtype=np.int32)
    while True:
        near = np.where(linked, roots[None, :], np.int32(len(linked))).min(axis=1, initial=len(linked))
        new = np.minimum(roots, near)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
