"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.llm import jaccard, language, line_chunks, packing
from offerforge.llm.queries import documents
from offerforge.llm.tasks import stored
from offerforge.llm.tokens import tokenizer_path


#: A language told with this probability at least takes the place of a document's own label.
SURE = 0.99


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the language that a model tells from their whole text.

    The model is learned from the labelled documents and reads every document, as labels can be
    missing or wrong.  A label stays only where the model isn't ``SURE`` or never learned that
    language.  Documents without any letter, null texts among them, go.
    """
    model = language.fit(docs)
    told = language.predict(docs.where(F.col("text").rlike(r"\p{L}")), model)
    label_counts = F.col("lang").isNotNull() & ((F.col("score") < SURE) | ~F.col("lang").isin(model.languages))
    return told.withColumn("lang", F.when(label_counts, F.col("lang")).otherwise(F.col("lang_pred"))).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without multi-line passages that stand in an earlier one; those left blank go."""
    left = line_chunks.remove_repeated_chunks(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    copies = jaccard.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 4096 ids, one row per piece of a document."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


#: Each stage gets what the one before it kept; all but the last return the columns of documents.
STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each one's result written before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
