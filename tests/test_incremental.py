"""Run-by-run catalog apply: a stop and restart, or a second pass, changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.offers import union_sites
from offerforge.plans import incremental, jobs
from offerforge.plans.crawl import survivors
from offerforge.schemas import CATALOG_OUT_COLUMNS
from offerforge.sources.buckets import BucketTable
from offerforge.sources.tables import read_table

from .helpers import spark_rows


def test_stops_and_later_runs_equal_one_pass(spark, sf0001):
    full = spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=tempfile.mkdtemp(prefix="offerforge-inc-")))
    pages = read_table(spark, sf0001, "shop_pages")
    runs = sorted(r.run_id for r in pages.select("run_id").distinct().collect())
    early = tempfile.mkdtemp(prefix="offerforge-early-")
    pages.where(F.col("run_id") <= runs[4]).write.parquet(f"{early}/shop_pages.parquet")
    read_table(spark, sf0001, "catalog_rows").write.parquet(f"{early}/catalog_rows.parquet")
    work = tempfile.mkdtemp(prefix="offerforge-inc-")
    # what a call that was stopped while it wrote would leave
    pages.limit(1).write.parquet(f"{work}/catalog/rows/1-stopped/bucket=0")
    incremental.apply_runs_incremental(spark, early, work=work, stop_after=3)
    incremental.apply_runs_incremental(spark, early, work=work)
    resumed = spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=work))
    again = spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=work))  # every run already applied
    assert resumed == full
    assert again == full


def test_pages_that_come_late_count_as_in_one_pass(spark, sf0001):
    pages = read_table(spark, sf0001, "shop_pages")
    folder, work = (tempfile.mkdtemp(prefix="offerforge-late-") for _ in range(2))
    read_table(spark, sf0001, "catalog_rows").write.parquet(f"{folder}/catalog_rows.parquet")
    late = F.pmod(F.xxhash64("url"), F.lit(3)) == 2  # whole products, and parts of many runs
    pages.where(~late).write.parquet(f"{folder}/shop_pages.parquet")
    before = incremental.apply_runs_incremental(spark, folder, work=work, buckets=8)
    ids = {tuple(r)[1:]: r.id for r in before.select("id", "category_id", "domain", "link").collect()}
    pages.where(late).write.mode("append").parquet(f"{folder}/shop_pages.parquet")
    after = incremental.apply_runs_incremental(spark, folder, work=work)
    cols = [c for c in after.columns if c != "id"]
    assert spark_rows(after.select(cols)) == spark_rows(jobs.crawl_all_sites(spark, sf0001).select(cols))
    assert after.select("id").distinct().count() == after.count() > before.count()
    now = {tuple(r)[1:]: r.id for r in after.select("id", "category_id", "domain", "link").collect()}
    assert all(now[key] == i for key, i in ids.items() if key in now)


def test_incremental_equals_nightly_batch_apart_from_ids(spark, sf0001):
    cols = ["category_id", "domain", "link", "title", "price", "old_price", "in_stock", "status", "created_at",
            "updated_at"]
    incr = incremental.apply_runs_incremental(spark, sf0001, work=tempfile.mkdtemp(prefix="offerforge-inc-"))
    assert spark_rows(incr.select(cols)) == spark_rows(jobs.crawl_all_sites(spark, sf0001).select(cols))


def test_each_run_is_a_version_and_buckets_are_written_once(spark, sf0001, monkeypatch):
    work = tempfile.mkdtemp(prefix="offerforge-inc-")
    full = spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=work, buckets=3))
    assert len(os.listdir(f"{work}/catalog/rows")) == 2  # the stored rows, and the catalog after all runs
    table = incremental.open_catalog(spark, sf0001, work)
    runs = sorted(table.version()["notes"]["runs"], key=int)
    assert len(runs) > 3 and sorted(table.version(3)["notes"]["runs"], key=int) == runs[:3]

    stopped = tempfile.mkdtemp(prefix="offerforge-inc-")
    with monkeypatch.context() as patch:  # as if the job ended after the third commit
        patch.setattr(BucketTable, "settle", lambda table: None)
        after = spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=stopped, stop_after=3))
    assert after == spark_rows(table.read(number=3).select(CATALOG_OUT_COLUMNS)) != full
    assert spark_rows(incremental.apply_runs_incremental(spark, sf0001, work=stopped)) == full


def test_runs_applied_together_equal_one_after_the_other(spark, sf0001):
    stored = cat.with_ords(cat.output_rows(cat.read_catalog(read_table(spark, sf0001, "catalog_rows")))).checkpoint()
    histories = incremental.run_histories(survivors(union_sites(read_table(spark, sf0001, "shop_pages")))).checkpoint()
    runs = sorted(r.run_id for r in histories.select("run_id").distinct().collect())[:5]
    histories = histories.where(F.col("run_id").isin(runs))
    ids = incremental.new_ids(histories, stored, cat.max_id(stored)).checkpoint()
    changes, one_by_one = cat.apply_runs(stored, histories, ids).checkpoint(), stored
    for run in runs:
        one_by_one = cat.apply_batch(one_by_one, histories.where(F.col("run_id") == run), None, new_ids=ids.where(F.col("first_run") == run)).checkpoint()
        own = changes.where(F.col("run_id") == run).drop("run_id")
        assert own.count() > 0
        assert spark_rows(own) == spark_rows(one_by_one.join(own.select("id"), "id", "left_semi").select(own.columns))
