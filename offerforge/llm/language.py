"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerforge.llm.tasks import slices

#: Characters counted at once; longer texts are counted part by part.
PART = 1 << 18
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed n-grams, one column for each language."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray
    sizes: tuple[int, ...]


def hashed_grams(codes: np.ndarray, size: int, longest: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram starting at each character but the last ``longest - 1``."""
    n = len(codes) - longest + 1
    mixed = np.full(n, size, np.uint32)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return (mixed & np.uint32(buckets - 1)).astype(np.int64)


def parts(texts: list[str | None], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as character codes, about ``PART`` at a time, with the row of each.

    Spaces stand before each text and after the last, so that no n-gram of up to ``longest``
    characters holds characters of two texts.
    """
    space, held, rows, total = " " * (longest - 1), [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PART):
            held.append(space + text[at:at + PART])
            rows.append((row, len(held[-1])))
            total += len(held[-1])
            if total >= PART:
                yield joined(held, rows, space)
                held, rows, total = [], [], 0
    if held:
        yield joined(held, rows, space)


def joined(held: list[str], rows: list[tuple[int, int]], space: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(("".join(held) + space).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.repeat([r for r, _ in rows], [n for _, n in rows])


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", buckets: int = 1 << 16,
        sizes: tuple[int, ...] = (1, 2, 3), docs_per_language: int = 10_000, smoothing: float = 0.1,
        most_languages: int = 256) -> LanguageModel:
    """Learn from the rows of ``docs`` whose text and language are not null.

    A language with more rows than ``docs_per_language`` is learned from about that many, chosen
    by a hash of the text; smaller ones from all.  The model has ``buckets`` (a power of two)
    rows and a column for each of the ``most_languages`` languages with the most rows, so its size
    does not depend on the data.  Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled.select(F.lower(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()}
    share = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))).otherwise(share)
    chosen = labelled.where(F.col("lang").isin(list(totals))).where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").to_pylist()
            for lang in set(langs):
                total = counts.setdefault(lang, np.zeros(buckets, np.int64))
                for codes, _ in parts([t for t, own in zip(texts, langs, strict=True) if own == lang], max(sizes)):
                    for size in sizes:
                        total += np.bincount(hashed_grams(codes, size, max(sizes), buckets), minlength=buckets)
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    table = (chosen.mapInArrow(count, "lang string, bucket bigint, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(totals)
    counts = np.full((buckets, len(languages)), smoothing)
    column = {lang: i for i, lang in enumerate(languages)}
    counts[table["bucket"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    prior = np.log(np.array([totals[x] for x in languages], float) / sum(totals.values()))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), prior, tuple(sizes))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the language's posterior probability).

    Only the whole text counts.  A text that is null or has no letter is ``und`` with score 0, and
    so is every text when the model knows no language.  Columns of ``docs`` named like the new ones
    are replaced; others stay, whatever their names.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    spark, sizes = docs.sparkSession, model.sizes
    shared = spark.sparkContext.broadcast((model.log_prob, model.log_prior, model.languages))

    @F.arrow_udf("lang_pred string, score double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        log_prob, log_prior, languages = shared.value
        names = np.array(languages, object)
        for batch in slices((pa.RecordBatch.from_arrays([texts], ["text"]) for texts in batches), "text", most_bytes=4 << 20):
            total = np.tile(log_prior, (batch.num_rows, 1))
            for codes, rows in parts(batch.column("text").to_pylist(), max(sizes)):
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                for size in sizes:
                    grams = hashed_grams(codes, size, max(sizes), len(log_prob))
                    total[rows[starts]] += np.add.reduceat(log_prob[grams], starts, axis=0, dtype=np.float64)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            yield pa.StructArray.from_arrays([pa.array(names[total.argmax(axis=1)], pa.string()), pa.array(odds.max(axis=1) / odds.sum(axis=1))],
                                             ["lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(F.struct(*kept).alias("row"), letters.alias("letters"), scored(F.when(letters, F.lower(text_col)).otherwise("")).alias("found"))
    return found.select("row.*", F.when(F.col("letters"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"))
