"""Newest runs, storefront synchronisation and catalog merging, against plain Python."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.storefront import SHOWN, publishing_plan
from offerforge.plans import crawl, jobs
from offerforge.schemas import OFFERS
from offerforge.sources.tables import read_pages, read_table

from .helpers import norm, spark_rows
from .test_catalog import offer


def test_only_the_newest_runs_are_extracted(spark, sf0001):
    pages, work = read_pages(spark, sf0001), tempfile.mkdtemp(prefix="offerforge-newest-")
    got = crawl.newest_survivors(spark, pages, work)
    everything = crawl.survivors(jobs.all_site_offers(spark, sf0001))
    latest = everything.groupBy("site").agg(F.max("run_id").alias("run_id"))
    want = everything.join(latest, ["site", "run_id"], "left_semi")
    assert spark_rows(got.select("page_id", "pos")) == spark_rows(want.select("page_id", "pos"))
    newest = {r.site: r.run_id for r in latest.collect()}
    first = spark.read.parquet(f"{work}/runs-1/offers")
    assert first.groupBy("site").agg(F.count_distinct("run_id").alias("n")).where("n > 1").isEmpty()
    for step in glob.glob(f"{work}/runs-*/offers"):  # nothing older than what was needed
        for r in spark.read.parquet(step).select("site", "run_id").distinct().collect():
            assert r.site not in newest or step.endswith("runs-1/offers") or r.run_id <= newest[r.site]
    one = crawl.newest_survivors(spark, pages, tempfile.mkdtemp(prefix="offerforge-newest-"), per_site=False)
    run = max(newest.values())
    assert spark_rows(one.select("page_id", "pos")) == spark_rows(everything.where(F.col("run_id") == run).select("page_id", "pos"))


def test_publishing_plan(spark):
    rows = [offer(1, 0, "same", 5, run=20261001), offer(2, 0, "same", 5, run=20261003),
            offer(3, 0, "dearer", 5, run=20261001, title="old"), offer(4, 0, "dearer", 6, run=20261002), offer(5, 0, "dearer", 7, run=20261003),
            offer(6, 0, "new", 5, run=20261003), offer(7, 0, "gone", 5, run=20261002),
            offer(8, 0, "back", 5, run=20261001, stock=True), offer(9, 0, "back", 5, run=20261003),
            offer(10, 0, "same", 5, run=20261001, site="other")]
    found = {(r.site, r.link): (r.page_id, r.action, r.changed, r.published_run) for r in publishing_plan(spark.createDataFrame(rows, OFFERS)).collect()}
    assert found == {("phonebay", "same"): (2, "none", [], 20261001), ("phonebay", "dearer"): (5, "update", ["price"], 20261002),
                     ("phonebay", "new"): (6, "create", [], None), ("phonebay", "back"): (9, "update", ["in_stock"], 20261001),
                     ("other", "same"): (10, "create", [], None)}


def test_sync_equals_a_plain_comparison_of_runs(spark, sf0001):
    offers = [r.asDict(recursive=True) for r in crawl.survivors(jobs.all_site_offers(spark, sf0001)).collect()]
    latest, want = {}, set()
    for o in offers:
        latest[o["site"]] = max(latest.get(o["site"], 0), o["run_id"])
    for o in offers:
        if o["run_id"] == latest[o["site"]]:
            earlier = [e for e in offers if (e["site"], e["link"]) == (o["site"], o["link"]) and e["run_id"] < o["run_id"]]
            held = max(earlier, key=lambda e: e["run_id"], default=None)
            changed = tuple(c for c in SHOWN if held and held[c] != o[c])
            want.add((o["site"], o["link"], o["page_id"], o["pos"], "create" if not held else "update" if changed else "none", changed, held and held["run_id"]))
    assert {tuple(norm(x) for x in r) for r in jobs.sync_storefront(spark, sf0001).collect()} == want


def test_merged_catalog(spark, sf0001):
    stored = cat.read_catalog(read_table(spark, sf0001, "catalog_rows"))
    twins = stored.withColumn("id", F.col("id") + 10_000).withColumn("title", F.lit("twin")).withColumn("price", F.lit(None).cast("decimal(18,2)"))
    twins = twins.withColumn("updated_at", F.when(F.col("id") % 2 == 0, F.col("updated_at") + dt.timedelta(days=1)).otherwise(F.col("updated_at") - dt.timedelta(days=1)))
    merged = cat.merge_catalog(stored.unionByName(twins))
    once = cat.merge_catalog(stored)
    assert spark_rows(cat.merge_catalog(merged).drop("merged_ids")) == spark_rows(merged.drop("merged_ids"))
    before, after = ({r.id: r for r in df.collect()} for df in (once, merged))
    assert before.keys() == after.keys()
    for i, r in after.items():
        assert r.title == before[i].title and i + 10_000 in r.merged_ids and sorted(r.merged_ids) == r.merged_ids
        newest = max([i, *before[i].merged_ids])
        if not before[i].merged_ids:
            assert r.price == (None if newest % 2 == 0 else before[i].price)
            assert r.updated_at == before[i].updated_at + dt.timedelta(days=1 if newest % 2 == 0 else 0)
