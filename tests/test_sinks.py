"""Every sink reads back what it wrote."""

import tempfile

from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.plans import jobs
from offerforge.sources import sinks
from offerforge.sources.tables import read_table

from .helpers import spark_rows


def test_link_lists_replace_only_the_sites_written(spark):
    path = tempfile.mkdtemp(prefix="offerforge-links-") + "/links"
    first = spark.createDataFrame([("a", "https://a.example/1"), ("a", "https://a.example/2"),
                                   ("b", "https://b.example/1")], "site string, link string")
    sinks.write_link_lists(first, path)
    sinks.write_link_lists(spark.createDataFrame([("a", "https://a.example/3")], "site string, link string"), path)
    back = spark_rows(sinks.read_link_lists(spark, path).select("site", "link"))
    assert back == [("a", "https://a.example/3"), ("b", "https://b.example/1")]
    text = spark.read.text(path + "/site=a").collect()
    assert [r.value for r in text] == ["https://a.example/3"]  # plain lines, not JSON


def test_feed_reads_back_exactly(spark, sf0001):
    offers = jobs.dedupe_offers_job(spark, sf0001)
    path = tempfile.mkdtemp(prefix="offerforge-feed-") + "/feed"
    sinks.write_feed(offers, path)
    assert spark_rows(sinks.read_feed(spark, path)) == spark_rows(offers)
    raw = spark.read.text(path).collect()
    assert len(raw) == offers.count()
    assert any("null" in r.value for r in raw)  # nulls are written, not dropped


def test_documents_append(spark, sf0001):
    offers = jobs.dedupe_offers_job(spark, sf0001)
    path = tempfile.mkdtemp(prefix="offerforge-docs-") + "/documents"
    sinks.write_documents(offers, path)
    sinks.write_documents(offers, path)
    back = sinks.read_feed(spark, path)
    assert back.count() == 2 * offers.count()
    assert spark_rows(back.dropDuplicates()) == spark_rows(offers)


def test_catalog_relational_round_trip(spark, sf001):
    typed = cat.read_catalog(read_table(spark, sf001, "catalog_rows"))
    path = tempfile.mkdtemp(prefix="offerforge-cat-") + "/catalog_rows"
    sinks.write_table(cat.write_form(typed), path)
    again = cat.read_catalog(spark.read.parquet(path))
    assert spark_rows(again) == spark_rows(typed)
    nested = spark.read.parquet(path).select("swatch_colors", "specifications").filter(F.col("swatch_colors").isNotNull())
    assert all(r.swatch_colors.startswith("[") for r in nested.collect())
