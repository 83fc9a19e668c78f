import os

from pyspark.sql import functions as F

from offerforge.llm.language import fit, predict


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    found = predict(docs.where(held_out), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None, 1.0), ("", 1.0), ("123 !?", 1.0), ("the", 1.0), ("the and of " * 200_000, 1.0)], "text string, score double")
    rows = predict(odd, model).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and rows[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows)


def test_a_text_is_scored_by_itself(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(200)
    model = fit(docs)
    together = {r.doc_id: r.score for r in predict(docs.select("doc_id", F.substring("text", 1, 12).alias("text")), model).collect()}
    alone = predict(docs.where("doc_id = 3").select("doc_id", F.substring("text", 1, 12).alias("text")), model).first()
    assert together[3] == alone.score


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([("a", None, 1), (None, "en", 2)], "text string, lang string, found int")
    rows = predict(docs, fit(docs)).collect()
    assert [(r.found, r.lang_pred, r.score) for r in rows] == [(1, "und", 0.0), (2, "und", 0.0)]
    assert predict(docs.where("false"), fit(docs.where("false"))).count() == 0


def test_only_the_largest_languages_are_learned(spark):
    rows = [("the cat and the dog", "en", 1)] * 5 + [("der Hund und die Katze", "de", 2)] * 4 + [(f"junk {i}", f"x{i}", 3) for i in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string, letters int")
    model = fit(docs, most_languages=2)
    assert model.languages == ["de", "en"]
    assert {(r.letters, r.lang_pred) for r in predict(docs, model).collect() if r.letters < 3} == {(1, "en"), (2, "de")}
