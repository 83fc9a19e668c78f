"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerforge.llm.tasks import slices, stored
from offerforge.llm.tokens import read_tokenizer, text_encoder
from offerforge.session import send_package

#: Partitions whose leftover windows are merged together.
MERGED_PARTITIONS = 64


class OpenWindows:
    """A fixed number of open windows; a piece goes to the fullest one that has room for it."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.open: list[tuple[int, list]] = []  # room left, pieces

    def place(self, piece: tuple, size: int) -> list | None:
        """Place a piece shorter than a window; returns the pieces of a window that this closed, if any."""
        closed, fitting = None, [i for i, (room, _) in enumerate(self.open) if room >= size]
        if fitting:
            room, pieces = self.open.pop(min(fitting, key=lambda i: self.open[i][0]))
        else:
            room, pieces = self.length, []
            if len(self.open) == self.most:
                closed = self.open.pop(min(range(self.most), key=lambda i: self.open[i][0]))[1]
        pieces.append(piece)
        if room == size:
            return pieces  # full; nothing else was closed, as the piece had room
        self.open.append((room - size, pieces))
        return closed


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 4096, open_windows: int = 32, end_id: int = 2) -> DataFrame:
    """Token sequences of at most ``length`` ids, filled by bounded-space best fit.

    Each document is its text's ids by the tokenizer file ``tokenizer`` and ``end_id``.  A long
    one is cut into full sequences and a rest.  Every task keeps ``open_windows`` windows open,
    puts each rest where it fits best and closes the fullest window when none has room.  The
    windows left open at the end of the tasks are laid end to end, ``MERGED_PARTITIONS`` tasks
    at a time, so that all but the last sequence of such a group are full.

    One row per piece: the document's id, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit).  A null or empty text is the end id alone; repeated rows
    and null ids are packed like any other row; other columns are not read.  An empty table
    gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    send_package(docs.sparkSession)
    read = read_tokenizer(tokenizer)
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "left"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = text_encoder(read), OpenWindows(length, open_windows)
        end = end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        id_type = None

        def close(pieces: list, left: bool = False) -> None:
            nonlocal number
            offset = 0
            for doc, start, total, ids in pieces:
                rows.append((doc, start, len(ids) // 4, total, number, offset, ids, left))
                offset += len(ids) // 4
            number += 1

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            rows.clear()
            return made

        for batch in slices(batches, "text"):
            id_type = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = (doc, start, total, ids[4 * start:4 * (start + length)])
                    size = min(length, total - start)
                    closed = [piece] if size == length else windows.place(piece, size)
                    if closed:
                        close(closed)
            if rows:
                yield batch_of()
        for _, pieces in windows.open:
            close(pieces, left=True)
        if rows:
            yield batch_of()

    schema = (f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, ids binary, left boolean")
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(run, schema), "packing")
    packed = pieces.where("NOT left").drop("left").unionByName(merge_leftovers(pieces.where("left"), length))
    return packed.withColumnRenamed("id", id_col)


def merge_leftovers(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces of windows left open, laid end to end and cut every ``length`` ids."""
    group = F.shiftright("sequence_id", 40) / MERGED_PARTITIONS
    before = (Window.partitionBy("group").orderBy("sequence_id", "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (pieces.withColumn("group", F.floor(group))
            .withColumn("at", F.sum("length").over(before) - F.col("length")))
    cut = laid.withColumn("n", F.explode(F.expr(f"sequence(at div {length}, (at + length - 1) div {length})")))
    cut = cut.withColumn("skip", F.greatest(F.lit(0), F.col("n") * length - F.col("at")))
    cut = cut.withColumn("size", F.least(F.col("length"), (F.col("n") + 1) * length - F.col("at")) - F.col("skip"))
    first = F.col("group") * (MERGED_PARTITIONS << 40) + (1 << 39)  # above every number that a task gives
    return cut.select(
        "id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("size").alias("length"),
        "doc_tokens",
        (first + F.col("n")).cast("bigint").alias("sequence_id"),
        (F.col("at") + F.col("skip") - F.col("n") * length).alias("offset"),
        F.expr("substring(ids, cast(4 * skip + 1 AS int), cast(4 * size AS int))").alias("ids"),
    )
