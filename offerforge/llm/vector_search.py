"""Nearest vectors by inner product: probed lists scanned dimension by dimension."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerforge.llm.near_vectors import matrix, usable
from offerforge.llm.tasks import groups, stored
from offerforge.session import send_package

#: Vectors that the index is fitted on, at most about.
SAMPLE = 8192
#: Vectors of a list, on average, as long as the sample suffices for so many lists.
LIST = 1024
#: Queries whose true neighbours tell how many lists to probe, and the share of these to be found.
PILOTS, COVERED = 256, 0.98
#: Dimensions added to the partial distances between two tests.
BLOCK = 16
#: How far (in standard steps) a partial distance must lie beyond the bound to be abandoned.
CONFIDENCE = 2.1
#: Vectors, and queries, that are compared in one step.
TILE = 2048


class Index(NamedTuple):
    """What tasks need to place vectors and queries; its size is bounded by ``SAMPLE``.

    A list is a pair of centres, one for each half of the rotated dimensions, so few centres make
    many lists.
    """

    norm: float  # the largest, squared
    turn: np.ndarray  # random rotation
    centres: tuple[np.ndarray, np.ndarray]

    @property
    def lists(self) -> int:
        return len(self.centres[0]) * len(self.centres[1])

    def turned(self, x: np.ndarray, is_query: bool) -> np.ndarray:
        """Rotated vectors with one more dimension, in which the nearest have the largest inner product."""
        rest = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(self.norm - (x * x).sum(axis=1), 0))
        return (np.column_stack([x, rest]) @ self.turn).astype(np.float32)

    def to_centres(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.centres[0].shape[1]
        return squared_distances(turned[:, :half], self.centres[0]), squared_distances(turned[:, half:], self.centres[1])

    def place(self, turned: np.ndarray) -> np.ndarray:
        """The list of each vector."""
        first, second = self.to_centres(turned)
        return first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)

    def nearby(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each query, nearest first."""
        out = np.empty((len(turned), count), np.int32)
        for at in range(0, len(turned), 64):
            first, second = self.to_centres(turned[at:at + 64])
            far = (first[:, :, None] + second[:, None, :]).reshape(len(first), -1)
            near = np.argpartition(far, count - 1, axis=1)[:, :count]
            order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
            out[at:at + 64] = np.take_along_axis(near, order, axis=1)
        return out


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)


def fit(valid: DataFrame, seed: int) -> tuple[Index, pa.Table] | None:
    """An index for ``valid`` (id, vector) and the about ``SAMPLE`` rows, chosen by a hash of the id, that it is fitted on."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, norm = valid.agg(F.count(F.lit(1)), F.max(squares)).first()
    if not n:
        return None
    chosen = valid.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)) < SAMPLE).select("id", "vector").limit(2 * SAMPLE).toArrow()
    if not chosen.num_rows:
        chosen = valid.select("id", "vector").limit(1).toArrow()
    chosen = chosen.combine_chunks()
    x = matrix(chosen["vector"].chunk(0))
    random = np.random.default_rng(seed)
    made = Index(norm, np.linalg.qr(random.standard_normal((x.shape[1] + 1,) * 2))[0], ())
    points = made.turned(x, is_query=False)
    count = max(1, min(len(x) // 16, round((n / LIST) ** 0.5)))
    half = points.shape[1] // 2
    return made._replace(centres=(centres(points[:, :half], count, random), centres(points[:, half:], count, random))), chosen


def centres(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Means of ``count`` groups of near points."""
    out = points[random.choice(len(points), count, replace=False)]
    for _ in range(8):
        own = squared_distances(points, out).argmin(axis=1)
        for i in np.unique(own):
            out[i] = points[own == i].mean(axis=0)
    return out


def probes_needed(stock: DataFrame, index: Index, pilots: pa.Table, k: int) -> int:
    """How many lists a query must probe: ``pilots`` are compared with all rows, which takes one pass."""
    ids, x = pilots["id"].to_numpy(), matrix(pilots["vector"].chunk(0))
    shared = stock.sparkSession.sparkContext.broadcast((ids, x))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = shared.value
        score, lists = np.full((len(x), 0), 0.0), np.full((len(x), 0), 0)
        for batch in batches:
            for part in (batch.slice(at, TILE) for at in range(0, batch.num_rows, TILE)):
                new = x @ matrix(part.column("vector")).T
                new[ids[:, None] == part.column("id").to_numpy()[None, :]] = -np.inf
                score = np.concatenate([score, new], axis=1)
                lists = np.concatenate([lists, np.broadcast_to(part.column("list").to_numpy(), new.shape)], axis=1)
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                score, lists = np.take_along_axis(score, best, axis=1), np.take_along_axis(lists, best, axis=1)
        at, to = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(score[at, to]), pa.array(lists[at, to], pa.int32())], ["pilot", "score", "list"])

    best = Window.partitionBy("pilot").orderBy(F.desc("score"), "list")
    near = (stock.select("id", "vector", "list").mapInArrow(scan, "pilot int, score double, list int")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("pilot", "list").toArrow())
    order = np.argsort(index.nearby(index.turned(x, True), index.lists), axis=1)
    needed = order[near["pilot"].to_numpy(), near["list"].to_numpy()]
    return int(np.quantile(needed, COVERED)) + 1 if len(needed) else 1


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            seed: int = 3) -> DataFrame:
    """The ``k`` nearest other rows, by inner product, of each row where the SQL condition ``is_query`` holds.

    Every vector lies in the list nearest to it.  A query first reads the nearest of the lists that it
    probes; the worst of its ``k`` best rows there bounds the search in the others.  Lists are read as
    rotated vectors in blocks of dimensions: after each block, a test on the partial distance abandons vectors that
    are almost surely too far away.  Inner products of the others are computed exactly, in double
    precision on the vectors as given.  A query that this leaves with fewer than ``k`` rows probes
    more lists, in the end all of them.

    The number of lists grows with the table, and a list is copied only for each ``TILE`` queries that
    probe it.  Equal vectors are searched for once, and of a group of them only the smallest ids,
    which go before the others, are compared.

    Gives ``query_id``, ``rank`` (from 1, ties to the smaller id), the id and ``score``.  Null ids,
    vectors that are null, empty, all zero or hold null or non-finite components, and vectors of
    another length than most take no part.  Of rows that repeat an id, one counts.  Other columns
    are not read.
    """
    send_package(vectors.sparkSession)
    rows = vectors.withColumn("_query", F.coalesce(F.expr(is_query), F.lit(False)))
    valid = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), "_query").where("id IS NOT NULL").where(usable("vector"))
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("vector") == (length["n"] if length else 0))
    found = "query_id bigint, id bigint, score double"
    fitted = fit(valid, seed)
    if fitted is None:
        return ranked(valid.sparkSession.createDataFrame([], found), k).withColumnRenamed("id", id_col)
    index, sample = fitted
    shared = valid.sparkSession.sparkContext.broadcast(index)
    kind = dict(valid.dtypes)["vector"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = shared.value.place(shared.value.turned(matrix(batch.column("vector")), False))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], [*batch.schema.names, "list"])

    same = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(seed), "vector"))
    placed = stored(valid.dropDuplicates(["id"]).mapInArrow(place, f"id bigint, vector {kind}, _query boolean, list int").withColumn("same", same), "vector-lists")
    copy = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    stock = stored(placed.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector", "list"), "different-vectors")
    sizes = stock.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    asking = stored(placed.where("_query").groupBy("same").agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("id")), "queries")

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        """The best rows for ``queries`` (id, vector, bound) in their nearest lists from ``first`` to before ``last``."""

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    near = shared.value.nearby(shared.value.turned(matrix(batch.column("vector")), True), last)[:, first:]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

        probing = queries.select("id", "vector", "bound").mapInArrow(probe, f"id bigint, vector {kind}, bound double, lists array<int>")
        probing = stored(probing, "probes")
        blocks = probing.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
        plan = stored(sizes.join(blocks, "list"), "list-sizes")

        def number(count: str) -> Column:
            return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

        def each(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        asked = (probing.withColumn("list", F.explode("lists")).join(plan, "list")
                 .select("list", each("tiles").alias("tile"), number("blocks").alias("block"), "id", "vector", "bound"))
        offered = (stock.join(plan, "list")
                   .select("list", number("tiles").alias("tile"), each("blocks").alias("block"), "id", "vector", F.lit(None).cast("double").alias("bound")))

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in groups(batches, ["list", "tile", "block"]):
                group = group.combine_chunks()
                is_query = group["bound"].is_valid().to_numpy()
                if is_query.all() or not is_query.any():
                    continue
                x, ids = matrix(group["vector"].chunk(0)), group["id"].to_numpy()
                q, v = np.flatnonzero(is_query), np.flatnonzero(~is_query)
                at, to = candidates(shared.value.turned(x[q], True), shared.value.turned(x[v], False), group["bound"].to_numpy()[q])
                at, to = q[at], v[to]
                score = np.zeros(len(at))
                for d in range(x.shape[1]):  # in the same order for each pair, so that equal vectors tie
                    score += x[at, d] * x[to, d]
                order = np.lexsort([ids[to], -score, at])
                at, to, score = at[order], to[order], score[order]
                best = np.arange(len(at)) - np.searchsorted(at, at, "left") <= k
                yield pa.RecordBatch.from_arrays([pa.array(ids[at[best]]), pa.array(ids[to[best]]), pa.array(score[best])], ["query_id", "id", "score"])

        return (offered.unionByName(asked).repartition("list", "tile", "block").sortWithinPartitions("list", "tile", "block")
                .mapInArrow(scan, found))

    # k rows and the query itself, as it may be among them
    probes = min(index.lists, probes_needed(stock, index, sample.slice(0, PILOTS).combine_chunks(), k))
    nearest_lists = max(1, probes // 8)
    free = F.lit(float("inf")).alias("bound")
    best = stored(ranked(search(asking.select("id", "vector", free), 0, nearest_lists), k + 1), "first-lists")
    if nearest_lists < probes:
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
        worst = best.where(F.col("rank") == k + 1).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
        bound = F.coalesce(squares + index.norm - 2 * F.col("worst"), F.lit(float("inf")))
        others = search(asking.join(worst, "id", "left").select("id", "vector", bound.alias("bound")), nearest_lists, probes)
        best = stored(ranked(best.drop("rank").unionByName(others), k + 1), "nearest")
    while probes < index.lists:
        short = stored(asking.join(best.where(F.col("rank") == k + 1).select(F.col("query_id").alias("id")), "id", "left_anti"), "short-queries")
        if short.isEmpty():
            break
        probes = min(index.lists, 4 * probes)
        more = ranked(search(short.select("id", "vector", free), 0, probes), k + 1)
        best = stored(best.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more), "nearest")
    each_query = placed.where("_query").select("same", F.col("id").alias("own")).join(asking.select("same", F.col("id").alias("query_id")), "same")
    out = best.join(each_query, "query_id").where("id != own").select(F.col("own").alias("query_id"), "id", "score")
    return ranked(out, k).withColumnRenamed("id", id_col)


def candidates(queries: np.ndarray, vectors: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) whose distance stays within the queries' bounds.

    Distances grow by a block of dimensions at a time.  As the vectors are randomly rotated, a
    partial distance tells the whole one up to a known error; pairs beyond the bound by more
    than ``CONFIDENCE`` times that error are abandoned.  Once few are left, only those are read.
    """
    size = queries.shape[1]
    total = np.zeros((len(queries), len(vectors)), np.float32)
    at = to = part = None
    rounding = 1e-5 * ((queries * queries).sum(axis=1) + (vectors * vectors).sum(axis=1).max())
    for start in range(0, size, BLOCK):
        block = slice(start, start + BLOCK)
        done = min(start + BLOCK, size)
        slack = 1e-5 if done == size else (1 + CONFIDENCE / done ** 0.5) ** 2 * done / size - 1
        limit = (bound * (1 + slack) + rounding).astype(np.float32)
        if at is None:
            total += squared_distances(queries[:, block], vectors[:, block])
            near = total <= limit[:, None]
            if done == size or np.count_nonzero(near) < near.size / 20:
                at, to = np.nonzero(near)
                part = total[at, to]
        else:
            step = queries[at, block] - vectors[to, block]
            part = part + (step * step).sum(axis=1)
            near = part <= limit[at]
            at, to, part = at[near], to[near], part[near]
    return at, to


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (query_id, rank, id, score) of each query, from a few rows for each list that it probed."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
