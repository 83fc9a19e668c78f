"""Results that only large, odd or folder-shaped inputs can break."""

import os

from pyspark.sql import functions as F

from offerforge.operators.catalog import read_catalog, write_form
from offerforge.operators.history import run_prices
from offerforge.operators.ids import number_rows
from offerforge.operators.links import cap_page_links, extract_links
from offerforge.operators.quality import reject_malformed
from offerforge.schemas import CATALOG_ROWS, PAGES
from offerforge.session import new_work_dir
from offerforge.streaming.jobs import page_stream

from .helpers import spark_rows


def _page(spark, **values):
    base = {"page_id": 1, "site": "phonebay", "kind": "listing", "url": "https://phonebay.example/a", "status": 200}
    return spark.createDataFrame([{f.name: (base | values).get(f.name) for f in PAGES}], PAGES)


def test_ids_are_consecutive_for_many_rows(spark):
    n = 400_000
    rows = spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("link"), F.repeat(F.lit("x"), 40).alias("title"))
    found = number_rows(rows, ["link"], F.lit(10).cast("bigint"), partitions=16)
    path = new_work_dir(spark, "test-ids")
    found.write.parquet(path)
    assert spark.read.parquet(path).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first() == (n, 11, n + 10)


def test_page_stream_reads_a_folder_of_part_files(spark):
    folder = new_work_dir(spark, "test-stream")
    _page(spark).union(_page(spark, page_id=2)).repartition(2).write.parquet(os.path.join(folder, "shop_pages.parquet"))
    query = page_stream(spark, folder).writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("part_files").count() == 2


def test_links_of_a_page_keep_their_first_position(spark):
    # a made-up page: each of 400 targets twice, and hrefs that are no web links
    hrefs = ["mailto:a@b.example"] + [f"/p/{i % 400}" for i in range(800)]
    page = _page(spark, body="<html>" + "".join(f"<a href='{h}'>x</a>" for h in hrefs) + "</html>")
    found = {r.dst: r.pos for r in extract_links(page.union(page)).collect()}
    assert found == {f"https://phonebay.example/p/{i}": i for i in range(400)}


def test_page_cap_holds_for_any_number(spark):
    pages = ["page=300", "page=0300", "page=301", "page=" + "9" * 30, "q=1", "page=00"]
    links = spark.createDataFrame([("bazaro", f"https://www.bazaro.example/c?{p}") for p in pages], "site string, dst string")
    assert [r.dst.split("?")[1] for r in cap_page_links(links).collect()] == ["page=300", "page=0300", "q=1", "page=00"]


def test_pages_without_a_body_lack_their_json(spark):
    needing = [_page(spark, page_id=1, site="giaonhanh"), _page(spark, page_id=2, site="bazaro"),
               _page(spark, page_id=3, site="shopvui", url="https://shopvui.example/api/v4/item")]
    others = [_page(spark, page_id=4, site="shopvui"), _page(spark, page_id=5)]
    pages = needing[0]
    for p in needing[1:] + others:
        pages = pages.union(p)
    assert sorted(r.page_id for r in reject_malformed(pages).collect()) == [1, 2, 3]


def test_specifications_with_line_separators_survive(spark):
    values = {"id": 1, "category_id": 1, "specifications": '["a b", "c\u0085d"]', "images": "[]", "link": "l", "domain_name": "d"}
    rows = spark.createDataFrame([{f.name: values.get(f.name) for f in CATALOG_ROWS}], CATALOG_ROWS)
    again = read_catalog(write_form(read_catalog(rows)))
    assert spark_rows(again.select("specs")) == spark_rows(read_catalog(rows).select("specs"))
    assert [s.value for s in again.first().specs] == ["a b", "c\u0085d"]


def test_price_moves_between_runs(spark):
    # made-up sightings: two prices in one run, a skipped run and a missing price
    sightings = [(1, 1, 10, "2026-09-01 08:00:00"), (1, 2, 12, "2026-09-01 07:00:00"), (2, 3, 12, "2026-09-02 07:00:00"),
                 (4, 4, None, "2026-09-04 07:00:00"), (5, 5, 9, "2026-09-05 07:00:00")]
    kept = spark.createDataFrame([(1, "d", "l", r, i, 0, p, t) for r, i, p, t in sightings],
                                 "category_id int, domain string, link string, run_id bigint, page_id bigint, pos int, price int, fetched_at string")
    found = [(r.run_id, r.price, r.previous_run_id, r.previous_price, r.changed) for r in run_prices(kept).orderBy("run_id").collect()]
    assert found == [(1, 12, None, None, None), (2, 12, 1, 12, False), (4, None, 2, 12, True), (5, 9, 4, None, True)]
