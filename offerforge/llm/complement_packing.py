"""Packing whole documents into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerforge.llm.tasks import slices, stored
from offerforge.llm.tokens import read_tokenizer, text_encoder
from offerforge.operators.joins import small_side
from offerforge.session import send_package

#: Rows (of three numbers) of the table of places that are sent to every task, at most.
MOST_SENT = 500_000


def pair(left: np.ndarray, have: np.ndarray, gap: int) -> list[int]:
    """One or two of the lengths ``have`` with the largest sum up to ``gap``, by the complement of each."""
    have = have[:np.searchsorted(have, gap, "right")]
    if not len(have) or have[-1] == gap:
        return have[-1:].tolist()
    other = np.searchsorted(have, gap - have, "right") - 1
    other -= (other == np.arange(len(have))) & (left[have] < 2)  # a single piece can't fill both places
    total = have + np.where(other >= 0, have[other], 0)
    best = len(have) - 1 - int(total[::-1].argmax())
    return [int(have[best])] + ([int(have[other[best]])] if other[best] >= 0 else [])


def fill(left: np.ndarray, gap: int, most: int) -> list[int]:
    """Available lengths to put into a gap: one, two or three (at ``most``) that fill it exactly, if there are such.

    ``left`` counts the pieces of each length.  Without an exact filling, those that leave the
    least; in a gap for many more than three, some of the longest.
    """
    have = np.flatnonzero(left[:gap + 1])
    if not len(have) or most == 1:
        return have[-1:].tolist()
    longest = int(have[-1])
    if gap > 3 * longest:
        return [longest] * min(int(left[longest]), gap // longest - 2)
    best = pair(left, have, gap)
    if most == 2:
        return best
    for first in have[::-1].tolist():
        if sum(best) == gap or 3 * first <= sum(best):
            break
        left[first] -= 1
        rest = pair(left, have if left[first] else have[have != first], gap - first)
        left[first] += 1
        if first + sum(rest) > sum(best):
            best = [first, *rest]
    return best


class Plan(NamedTuple):
    """Where pieces go, by length and number among the pieces of that length.

    Entry i holds pieces ``first[i]`` and following of a length: ``copies[i]`` for each sequence
    from ``sequence[i]`` on, side by side from ``offset[i]``.  Entries are sorted by ``key``.
    """

    key: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, (lengths << 40) + numbers, "right") - 1
        sequence, copy = np.divmod(numbers - self.first[at], self.copies[at])
        return self.sequence[at] + sequence, self.offset[at] + copy * lengths


def plan(counts: np.ndarray) -> Plan:
    """A plan for ``counts[n]`` pieces of each length n, in sequences as long as ``counts``.

    Gaps are filled by up to three, two or one piece at a time, whichever needs the fewest sequences.
    """
    return min((planned(counts, most) for most in (3, 2, 1)), key=lambda made: made[0])[1]


def planned(counts: np.ndarray, most: int) -> tuple[int, Plan]:
    """The number of sequences and their plan.

    Each sequence starts with the longest piece left; its gap is filled by :func:`fill`.  The
    same mixture of lengths is used as often as the counts allow, so the work depends on the
    number of different lengths only.
    """
    left, used_up = counts.astype(np.int64), np.zeros(len(counts), np.int64)
    entries, sequence = [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        mixture, trial, gap = Counter([longest]), left.copy(), len(counts) - longest
        trial[longest] -= 1
        while gap and (more := fill(trial, gap, most)):
            for piece in more:
                trial[piece] -= 1
            mixture.update(more)
            gap -= sum(more)
        times = min(int(left[piece]) // copies for piece, copies in mixture.items())
        offset = 0
        for piece, copies in mixture.items():
            entries.append(((piece << 40) + int(used_up[piece]), int(used_up[piece]), copies, sequence, offset))
            used_up[piece] += times * copies
            left[piece] -= times * copies
            offset += piece * copies
        sequence += times
    return sequence, Plan(*np.array(sorted(entries), np.int64).reshape(-1, 5).T.copy())


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token sequences of at most ``length`` ids that cut no document which fits into one.

    Each document is its text's ids by the tokenizer file ``tokenizer`` and ``end_id``.  A longer
    one is cut into pieces of ``length`` ids; its first piece takes the rest.  Pieces of full
    length are sequences of their own.  The others are counted by length, and a :func:`plan`
    is made for those counts: at most ``length`` numbers, whatever the size of the table.  Every
    piece then finds its place from its length and its number among the pieces of that length.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``sequence_id``, ``offset`` there and ``ids`` (little-endian unsigned
    32-bit).  A null or empty text is the end id alone; repeated rows and null ids are packed
    like any other row; other columns are not read.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    send_package(docs.sparkSession)
    read = read_tokenizer(tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = text_encoder(read), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        counts = np.zeros(length + 1, np.int64)
        for batch in slices(batches, "text"):
            row, piece, start, size, number, ids = [], [], [], [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                own = encode(text) + end
                ends = range((len(own) // 4 - 1) % length + 1, len(own) // 4 + 1, length)
                for i, to in enumerate(ends):
                    since = ends[i - 1] if i else 0
                    row.append(at)
                    piece.append(i)
                    start.append(since)
                    size.append(to - since)
                    number.append(counts[to - since])
                    counts[to - since] += 1
                    ids.append(own[4 * since:4 * to])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, size, number)),
                 pa.array([task] * len(row), pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "number", "task", "ids"])

    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, number bigint, task bigint, ids binary"), "pieces")
    short = pieces.where(F.col("length") < length)
    counts = stored(short.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    by_length = np.zeros(length, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # fewer rows than ``length``
        by_length[row["length"]] = row["n"]
    shared = docs.sparkSession.sparkContext.broadcast(plan(by_length))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.places(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = short.join(small_side(before, MOST_SENT), ["task", "length"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    full = pieces.where(F.col("length") == length)
    columns = [F.col("id").alias(id_col), "piece", "start", "length"]
    return placed.select(*columns, "place.sequence_id", "place.offset", "ids").unionByName(full.select(
        *columns, (-1 - F.shiftleft("task", 40) - F.col("number")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), "ids"))
