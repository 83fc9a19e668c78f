"""Corpus jobs over a folder of stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.llm import (archives, bpe, complement_packing, filter_audit, jaccard, language, line_chunks, near_vectors, packing, records,
                            sharding, vector_search)
from offerforge.llm.tokens import tokenizer_path
from offerforge.session import new_work_dir, table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.pack(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the multi-line chunks that stand earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest(spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 20 = 0", k=20)


def held_out() -> Column:
    """A third of the documents, by a checksum of the id, from which no language is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned from those not held out."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = language.fit(docs.where("NOT held_out"))
    return language.predict(docs.select("doc_id", "text", "held_out"), model).drop("text")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to record files and read back from them."""
    path = new_work_dir(spark, "token-records")
    records.write_records(documents(spark, folder), path, tokenizer_path("byte_bpe_50k.json"))
    read = records.read_records(records.record_index(spark, path), path)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards that each match the mixture of sources.

    Row counts of the shards differ by one at most (``law`` is ``rows``).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, folder).select("doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal(docs, shards=8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC bundles and read back; repeated payloads are revisits."""
    path = new_work_dir(spark, "archives")
    archives.write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return archives.read_archives(archives.archive_index(spark, path), path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard.near_duplicates(documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked to others of their label by a cosine of at least 0.98."""
    return near_vectors.near_duplicates(spark.read.parquet(table_path(folder, "embeddings")), threshold=0.98)


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, cutting only those that are longer."""
    pieces = complement_packing.pack(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, for each language and with the good and toxic documents lost."""
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    flags = filter_audit.failed_text_filters(documents(spark, folder).select("doc_id", "text", "lang")).join(labels, "doc_id", "left")
    return filter_audit.audit(flags, list(filter_audit.TEXT_FILTERS), "lang", ["good", "toxic"])
