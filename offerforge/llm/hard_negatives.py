"""Hard negatives for contrastive training: near rows of another label, but not as near as a positive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerforge.llm.tasks import stored

#: Anchors that meet all rows in one pass; their vectors are sent to every task.
ANCHORS = 8192
#: Scores that a task holds at once.
SCORES = 1 << 22


def matrix(vectors: pa.Array, size: int | None = None, scale: int = 1) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x), cut or filled with zeros to ``size`` (or the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    size = int(lengths.max(initial=0)) if size is None else size
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(lengths) and (lengths == size).all():
        return np.floor(flat.reshape(-1, size) * scale)
    out = np.zeros((len(lengths), size))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[column < size], column[column < size]] = flat[column < size]
    return np.floor(out * scale)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact; those beyond 64 bits become the largest or smallest."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    return np.clip(whole(a) @ whole(b).T, limits.min, limits.max).astype(np.int64)


class Best:
    """The ``k`` rows with the highest scores, ties to the smaller id, of each of many groups."""

    def __init__(self, groups: int, k: int):
        self.k, self.rows = k, np.zeros((3, 0), np.int64)  # group, score, id
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[group]
        if not near.any():
            return
        rows = np.concatenate([self.rows, [group[near], score[near], ids[near]]], axis=1)
        rows = rows[:, np.lexsort([rows[2], -rows[1], rows[0]])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[1]


def scanned(rows: DataFrame, anchors: pa.Table, groups_each: int, k: int, choose, scale: int) -> DataFrame:
    """The best ``k`` rows of each group of each anchor: anchor, group, score, id.

    ``choose(labels equal, ids equal, scores)`` gives the positions (anchor, row) to take and
    their groups.  Each task keeps ``k`` rows for each group, and so does the merge of the tasks.
    """
    labels = anchors["label"].combine_chunks().unique()
    own = pc.index_in(anchors["label"].combine_chunks(), value_set=labels).to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((labels, own, anchors["id"].to_numpy(), matrix(anchors["vector"].combine_chunks(), scale=scale)))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, own, ids, points = shared.value
        best = Best(len(ids) * groups_each, k)
        step = max(1, SCORES // len(ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                other, label = part.column("id").to_numpy(), pc.index_in(part.column("label"), value_set=labels).fill_null(-1).to_numpy()
                scores = products(points, matrix(part.column("vector"), points.shape[1], scale))
                at, to, group = choose(own[:, None] == label[None, :], ids[:, None] == other[None, :], scores)
                best.add(at * groups_each + group, scores[at, to], other[to])
        group, score, found = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(ids[group // groups_each]), pa.array((group % groups_each).astype(np.int32)), pa.array(score), pa.array(found)],
                                         ["anchor_id", "slot", "score", "id"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(scan, "anchor_id bigint, slot int, score bigint, id bigint")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def slot_limits(positives: np.ndarray, count: int, groups: int, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper score limits of each anchor's slots, highest first, and the lowest score that any of its windows takes.

    ``positives`` has rows of anchor number and score.  A slot ends where the next one begins.
    """
    none = np.iinfo(np.int64).min
    upper, lower = np.full((count, groups), none), np.full(count, np.iinfo(np.int64).max)
    for anchor, score in positives.T.tolist():
        limit = highest * score // 100
        if limit not in upper[anchor]:
            upper[anchor, (upper[anchor] != none).sum()] = limit
        lower[anchor] = min(lower[anchor], -(-lowest * score // 100))
    return np.sort(upper, axis=1)[:, ::-1], lower


def answers(positives: list[dict], found: list[dict], k: int, lowest: int, highest: int) -> list[tuple]:
    """(positive, rank, negative, positive's score, negative's score) of one anchor.

    Slots are merged from the lowest up: below a positive's upper limit lie the slot that ends
    there and all lower ones, and of each merge only the ``k`` best are needed.
    """
    limits = sorted({highest * p["score"] // 100 for p in positives}, reverse=True)
    below: list[dict] = []
    merged = {}
    for slot in reversed(range(len(limits))):
        below = ([n for n in found if n["slot"] == slot] + below)[:k]
        merged[limits[slot]] = below
    out = []
    for p in positives:
        inside = [n for n in merged[highest * p["score"] // 100] if 100 * n["score"] >= lowest * p["score"]]
        out += [(p["id"], rank, n["id"], p["score"], n["score"]) for rank, n in enumerate(inside, 1)]
    return out


def mine(vectors: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows where the SQL condition ``is_anchor`` holds.

    Scores are inner products of the vectors' components as whole numbers, floor(scale * x);
    higher ones come first, ties go to the smaller id.  An anchor's positives are the first
    ``positives`` other rows of its label.  A positive's negatives are the first ``negatives``
    rows of another label that score ``lowest`` to ``highest`` percent of the positive's score.

    All rows meet the anchors in passes of ``ANCHORS`` anchors each, without a shuffle of
    vectors.  The positives' upper limits split an anchor's scores into disjoint slots.  Tasks
    keep the best few rows of each slot, and merging slots from below answers all windows, which
    may overlap.

    Gives ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id, label or vector or a null or non-finite component
    take no part.  A shorter vector counts as filled with zeros.  Of rows that repeat an id, one
    counts.  Other columns are not read.  Without anchors the result is empty.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is the largest
    rows = stored(rows.where("id IS NOT NULL AND label IS NOT NULL").where(finite).dropDuplicates(["id"]), "labelled-vectors")
    anchors = rows.where("anchor")
    passes = -(-anchors.count() // ANCHORS)
    anchors = anchors.withColumn("pass", F.pmod(F.xxhash64("id"), F.lit(max(1, passes))))
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    results = [one_pass(rows, anchors.where(F.col("pass") == n).select("id", "label", "vector"), schema, positives, negatives, lowest, highest, scale)
               for n in range(passes)]
    out = rows.sparkSession.createDataFrame([], schema)
    for result in results:
        out = out.unionByName(result)
    return out


def one_pass(rows: DataFrame, anchors: DataFrame, schema: str, positives: int, negatives: int, lowest: int, highest: int, scale: int) -> DataFrame:
    """The result for about ``ANCHORS`` anchors."""
    held = anchors.toArrow()

    def same_label(same: np.ndarray, itself: np.ndarray, scores: np.ndarray) -> tuple:
        k = min(positives, scores.shape[1])
        taken = np.where(same & ~itself, scores, np.iinfo(np.int64).min)
        least = np.partition(taken, -k, axis=1)[:, -k]  # spares sorting them all
        at, to = np.nonzero(same & ~itself & (scores >= least[:, None]))
        return at, to, 0

    near = stored(scanned(rows, held, 1, positives, same_label, scale).select("anchor_id", "score", "id"), "positives")
    number = {anchor: i for i, anchor in enumerate(held["id"].to_pylist())}
    known = near.toArrow()  # at most ``positives`` rows for each anchor of this pass
    scored = np.array([[number[a] for a in known["anchor_id"].to_pylist()], known["score"].to_pylist()], np.int64)
    upper, lower = slot_limits(scored, len(number), positives, lowest, highest)

    def in_a_slot(same: np.ndarray, itself: np.ndarray, scores: np.ndarray) -> tuple:
        at, to = np.nonzero(~same & (scores <= upper[:, :1]) & (scores >= lower[:, None]))
        return at, to, (scores[at, to][:, None] <= upper[at]).sum(axis=1) - 1

    found = scanned(rows, held, positives, negatives, in_a_slot, scale)
    found = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "score", "id"))).alias("found"))
    both = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives")).join(found, "anchor_id")

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(anchor["anchor_id"], *row) for anchor in batch.to_pylist() for row in answers(anchor["positives"], anchor["found"], negatives, lowest, highest)]
            if out:
                columns = zip(*out, strict=True)
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return stored(both.mapInArrow(answer, schema), "hard-negatives")
