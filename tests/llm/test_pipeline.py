import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_over_odd_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(60)
    rows = docs.collect()
    extra = [(9001, None, "en", None, None), (9002, "", None, "s", 0), (9003, "12 34", "en", "s", 5), (9004, rows[0].text, None, None, None)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, folder)
        left = {r.doc_id for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert left <= before
        if name == "language":
            assert before - left == {9001, 9002, 9003}
    assert 9004 not in left and rows[0].doc_id in left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left


def test_missing_languages_are_filled(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang IS NOT NULL")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    unlabelled = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.when(~unlabelled, F.col("lang"))), sf001)
    filled = [r.lang == lang[r.doc_id] for r in rows.where(unlabelled).collect()]
    assert len(filled) > 200 and sum(filled) >= 0.97 * len(filled)
    assert all(r.lang == lang[r.doc_id] for r in rows.where(~unlabelled).collect())


def test_wrong_labels_give_way_to_the_text(spark, sf001):
    # made-up mistakes: every 50th document carries another language's label
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang IS NOT NULL AND n_chars > 500")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    mistaken = F.col("doc_id") % 50 == 7
    wrong = F.when(F.col("lang") == "en", "fr").otherwise("en")
    rows = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.when(mistaken, wrong).otherwise(F.col("lang"))), sf001)
    found = {r.doc_id: r.lang for r in rows.where(mistaken).collect()}
    assert len(found) >= 5 and all(lang[k] == v for k, v in found.items())
