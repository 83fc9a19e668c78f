"""Removal of multi-line passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.llm.tasks import stored


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def lines_of(text: Column | str) -> Column:
    return F.split(text, "\n", -1)


def chunks_of(lines: Column) -> Column:
    """Each two neighbouring lines with a letter or digit: struct(first and last line, from 1; SHA-256) of each.

    Other lines between the two, such as blank ones or lone brackets, belong to the chunk.  Chunks overlap by a line and depend on
    their own lines alone, so a passage of two lines or more has the same ones wherever it stands.
    """
    def pairs(own: Column, full: Column) -> Column:
        return F.transform(F.slice(full, 2, F.size(full)), lambda last, k: let(F.get(full, k), lambda first: F.struct(
            first.alias("first"), last.alias("last"),
            F.unhex(F.sha2(F.array_join(F.slice(own, first, last - first + 1), "\n").cast("binary"), 256)).alias("digest"))))

    return let(lines, lambda own: let(
        F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: F.get(own, i - 1).rlike(r"[\p{L}\p{N}]")), lambda full: pairs(own, full)))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the multi-line passages that stand earlier in the corpus too.

    A passage is two or more lines with a letter or digit, and the lines between them.  Its chunks (see
    :func:`chunks_of`) are looked up by SHA-256, so every repeated passage is found, however short
    and whatever stands around it.  Of equal chunks, the one in the document with the smallest
    id, and the first there, stays.  The lines of the others go with their line ends, unless they
    overlap the first or are part of another chunk that stays.  So of every passage one copy
    stays whole.  ``lines_removed`` (bigint) says how many lines went.  A line that repeats without a
    neighbour stays.

    Null and empty texts stay as they are.  Very long texts are treated like others; a task holds
    the lines of one text at a time.  Rows that repeat both id and text count as one
    document and all keep the same text.  A null id counts as the smallest.  Other columns
    stay, whatever their names; an existing ``lines_removed`` is replaced.  An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "lines_removed"]
    doc = ["doc1", "doc2"]  # 128 bits of id and text: never null, whatever the id's type
    keyed = docs.select(F.struct(*columns).alias("row"), *(F.xxhash64(F.lit(i), F.col(id_col).isNull(), id_col, text_col).alias(c)
                                                           for i, c in enumerate(doc)))
    text = F.col("row")[text_col]

    chunks = stored(keyed.select(F.col("row")[id_col].alias("id"), *doc, F.inline_outer(chunks_of(lines_of(text))))
                    .where("digest IS NOT NULL"), "line-chunks")
    repeated = (chunks.groupBy("digest").agg(F.min(F.struct("id", *doc, "first", "last")).alias("keep"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select("digest", "keep"))
    copy = F.struct("first", "last")
    itself = (F.col("doc1") == F.col("keep.doc1")) & (F.col("doc2") == F.col("keep.doc2"))
    found = chunks.join(repeated, "digest").groupBy(*doc).agg(
        F.collect_set(F.when(~itself | (F.col("first") > F.col("keep.last")), copy)).alias("gone"),
        F.collect_set(F.when(itself & (F.col("first") == F.col("keep.first")), copy)).alias("kept"))

    def numbers(parts: str) -> Column:
        return F.flatten(F.transform(parts, lambda c: F.sequence(c["first"], c["last"])))

    removed = found.select(*doc, F.array_except(numbers("gone"), numbers("kept")).alias("removed")).where("size(removed) > 0")

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("removed"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i - 1)), "\n")

    some = F.col("removed").isNotNull()
    return keyed.join(removed, doc, "left").select(
        *(F.when(some, let(lines_of(text), without)).otherwise(text).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns),
        F.when(some, F.size("removed")).otherwise(0).cast("bigint").alias("lines_removed"))
