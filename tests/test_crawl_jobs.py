"""One-site crawl and nightly crawl outputs: link lists, rejects, written catalog."""

import tempfile

from pyspark.sql import functions as F

from offerforge.plans import crawl, jobs
from offerforge.sources import sinks

from .helpers import spark_rows


def test_one_site_crawl_writes_its_link_list(spark, sf001):
    work = tempfile.mkdtemp(prefix="offerforge-one-")
    out = crawl.crawl_one_site(spark, sf001, "phonebay", work=work)
    assert out.select("run_id").distinct().count() == 1
    assert out.groupBy("link").count().filter("count > 1").count() == 0
    links = spark_rows(sinks.read_link_lists(spark, work + "/links").select("site", "link"))
    assert links == spark_rows(out.select("site", "link"))
    rejects = spark.read.parquet(work + "/rejects")
    assert rejects.filter(F.col("stage") != "validate").count() == 0


def test_nightly_crawl_writes_catalog_rejects_and_lists(spark, sf001):
    work = tempfile.mkdtemp(prefix="offerforge-all-")
    catalog = crawl.crawl_all_sites(spark, sf001, work=work)
    stored = spark.read.parquet(work + "/catalog")
    assert "domain" in stored.columns and stored.count() == catalog.count()
    stages = {r.stage for r in spark.read.parquet(work + "/rejects").select("stage").distinct().collect()}
    assert {"fetch", "extract", "validate"} <= stages
    lists = sinks.read_link_lists(spark, work + "/links")
    latest = jobs.write_links(spark, sf001)
    assert spark_rows(lists.select("site", "link")) == spark_rows(latest.select("site", "link"))
