"""Streams equal batch after a stop and restart from the checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offerforge.plans import jobs
from offerforge.schemas import CATALOG_KEY
from offerforge.sources.buckets import BucketTable
from offerforge.streaming import jobs as streams

from .helpers import spark_rows


@pytest.fixture()
def split_folder(sf0001):
    """The smallest tables, with the stored pages split into three files in arrival order."""
    folder = tempfile.mkdtemp(prefix="offerforge-stream-")
    for name in os.listdir(sf0001):
        if name != "shop_pages.parquet":
            shutil.copy(os.path.join(sf0001, name), folder)
    pages = pq.read_table(os.path.join(sf0001, "shop_pages.parquet"))
    n = pages.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = []
    for i in range(3):
        path = os.path.join(folder, f"shop_pages_{i}.parquet")
        parts.append((path, pages.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return folder, parts


def _write(part):
    path, table = part
    pq.write_table(table, path)


def test_stream_offers_restart_equals_batch(spark, split_folder, sf0001):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    _write(parts[0])
    _write(parts[1])
    streams.stream_offers(spark, folder, work=work)
    _write(parts[2])
    got = streams.stream_offers(spark, folder, work=work)  # resumes from the checkpoint
    kept = jobs.require_price(spark, sf0001).filter("kept").select("page_id", "pos")
    assert spark_rows(got.select("page_id", "pos")) == spark_rows(kept)
    assert got.count() == got.select("page_id", "pos").distinct().count()


def test_stream_upsert_restart_equals_batch(spark, split_folder, sf0001):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    _write(parts[0])
    streams.stream_upsert(spark, folder, work=work)
    _write(parts[1])
    _write(parts[2])
    got = streams.stream_upsert(spark, folder, work=work)
    cols = ["category_id", "domain", "link", "title", "price", "old_price", "in_stock", "status", "created_at",
            "updated_at"]
    assert spark_rows(got.select(cols)) == spark_rows(jobs.upsert_catalog(spark, sf0001).select(cols))


def test_stream_upsert_leaves_other_buckets_alone_and_replays_change_nothing(spark, split_folder):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    pages = pa.concat_tables([table for _, table in parts])
    products = pages.filter((pc.field("kind") == "detail") & (pc.field("site") == "phonebay") & (pc.field("status") == 200))
    _write((parts[0][0], products.slice(0, 3)))
    first = spark_rows(streams.stream_upsert(spark, folder, work=work, buckets=64))
    table = BucketTable(spark, f"{work}/catalog", CATALOG_KEY)
    versions = [table.version(n)["folders"] for n in table.versions()]
    assert len(versions) == 2
    kept = [b for b, place in versions[0].items() if versions[1].get(b) == place]
    assert versions[1] != versions[0] and len(kept) >= len(versions[0]) - 3
    # a crash after the commit of a batch: the stream knows nothing of it and sends the batch again
    os.rename(f"{work}/checkpoint", f"{work}/lost-checkpoint")
    assert spark_rows(streams.stream_upsert(spark, folder, work=work)) == first
    assert len(table.versions()) == 2


def test_links_are_forgotten_after_the_horizon(spark):
    # offers made up for the test: the same links every day, some of them twice
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="offerforge-horizon-") for _ in range(3))
    schema = "run_id bigint, site string, link string, page_id bigint, fetched_at timestamp"
    kept_links = []
    for day in range(1, 13):
        rows = [(20260900 + day, "s", f"l{i % 20}", 100 * day + i, None if i == 5 else dt.datetime(2026, 9, day, i % 24)) for i in range(40)]
        if day > 1:  # a repeat from the day before arrives late
            rows.append((20260900 + day - 1, "s", "l3", 100 * day + 99, dt.datetime(2026, 9, day - 1, 3)))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        query = (streams.first_of_link(stream, "2 days").writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        kept_links.append(max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]))
    found = spark.read.parquet(out)
    assert found.count() == found.select("run_id", "link").distinct().count() == 12 * 20
    assert max(kept_links) <= 5 * 20  # not the 240 of all days


def test_stream_dedupe_keys_equal_batch(spark, split_folder, sf0001):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    for p in parts:
        _write(p)
        got = streams.stream_dedupe(spark, folder, work=work)
    keys = ["run_id", "site", "link"]
    assert spark_rows(got.select(keys)) == spark_rows(jobs.dedupe_offers_job(spark, sf0001).select(keys))


def test_stream_frontier_equals_batch(spark, split_folder, sf0001):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    some = tempfile.mkdtemp(prefix="offerforge-some-pages-")  # the first pages only: much that they link to is not stored yet
    for name in ("link_rules", "visited_requests"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), some)
    _write((f"{some}/shop_pages.parquet", pa.concat_tables([parts[0][1], parts[1][1]])))
    _write(parts[0])
    streams.stream_frontier(spark, folder, work=work, buckets=4)
    _write(parts[1])
    early = spark_rows(streams.stream_frontier(spark, folder, work=work))
    assert early == spark_rows(jobs.discover_frontier(spark, some)) != []
    _write(parts[2])
    got = streams.stream_frontier(spark, folder, work=work)
    assert spark_rows(got) == spark_rows(jobs.discover_frontier(spark, sf0001))


@pytest.mark.parametrize("name", ["stream_dedupe", "stream_frontier", "stream_offers", "stream_record_lows", "stream_upsert"])
def test_waiting_files_share_a_batch(spark, split_folder, name):
    folder, parts = split_folder
    work = tempfile.mkdtemp(prefix="offerforge-stream-work-")
    for part in parts:
        _write(part)
    getattr(streams, name)(spark, folder, work=work)
    batches = [f for f in os.listdir(f"{work}/checkpoint/offsets") if f.isdigit()]
    rows = [f for f in os.listdir(f"{work}/checkpoint/sources/0") if f.isdigit()]
    assert len(rows) == 1 and len(batches) <= 2  # one batch of pages; Spark may add one without any
