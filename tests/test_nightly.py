"""Nightly crawls against lasting targets, compared with a plain loop over the runs."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerforge.operators.catalog import output_rows, read_catalog
from offerforge.plans import crawl, jobs, nightly
from offerforge.sources.tables import read_pages, read_table

from .helpers import spark_rows


def looped(spark, folder):
    """The report by a loop that holds every target in memory."""
    prices, last, listed, documents = {}, {}, defaultdict(int), defaultdict(int)
    stored = output_rows(read_catalog(read_table(spark, folder, "catalog_rows"))).orderBy(F.desc("id")).collect()
    for r in stored:
        prices[r.category_id, r.domain, r.link] = r.price
    offers = defaultdict(list)
    for r in crawl.survivors(jobs.all_site_offers(spark, folder)).collect():
        offers[r.run_id, r.site].append(r)
    out = []
    pairs = sorted(tuple(r) for r in read_pages(spark, folder).select("run_id", "site").distinct().collect())
    for run in sorted({run for run, _ in pairs}):
        before = dict(prices)
        own = [o for r, site in pairs if r == run for o in offers[r, site]]
        for o in sorted(own, key=lambda o: (o.fetched_at, o.page_id, o.pos)):
            key, order = (o.category_id, o.domain, o.link), (o.fetched_at, o.page_id, o.pos)
            if key not in last or order > last[key]:
                prices[key], last[key] = o.price, order
        for _, site in (p for p in pairs if p[0] == run):
            keys = [(o.category_id, o.domain, o.link) for o in offers[run, site]]
            known = [k for k in keys if k in before]
            listed[site] = len(keys) or listed[site]
            documents[site] += len(keys)
            out.append((run, site, len(keys) - len(known), len(known), sum(before[k] != prices[k] for k in known), listed[site], documents[site]))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    return looped(spark, sf0001)


def test_report_equals_a_loop_over_the_runs(spark, sf0001, expected):
    work = tempfile.mkdtemp(prefix="offerforge-nights-")
    assert spark_rows(nightly.run_nightly(spark, sf0001, work=work, runs_at_once=50)) == expected
    targets = nightly.apply_nights(spark, sf0001, work)
    cols = [c for c in targets.catalog().columns if c != "id"]
    assert spark_rows(targets.catalog().select(cols)) == spark_rows(jobs.crawl_all_sites(spark, sf0001).select(cols))
    assert spark_rows(targets.link_lists()) == spark_rows(jobs.write_links(spark, sf0001).select("site", "link"))
    offers = jobs.all_site_offers(spark, sf0001)
    assert targets.rejects().count() == jobs.require_price(spark, sf0001).where("NOT kept").count()
    assert spark_rows(targets.documents()) == spark_rows(crawl.survivors(offers))


def test_stops_and_late_pages_leave_the_same_targets(spark, sf0001, expected):
    folder, work = (tempfile.mkdtemp(prefix="offerforge-nights-") for _ in range(2))
    pages = read_table(spark, sf0001, "shop_pages")
    read_table(spark, sf0001, "catalog_rows").write.parquet(f"{folder}/catalog_rows.parquet")
    late = F.pmod(F.xxhash64("url"), F.lit(3)) == 2  # whole products, and parts of many runs
    pages.where(~late).write.parquet(f"{folder}/shop_pages.parquet")
    first = nightly.apply_nights(spark, folder, work, runs_at_once=40, stop_after=1)
    assert 0 < first.documents().select("run_id").distinct().count() <= 40
    nightly.apply_nights(spark, folder, work)
    pages.where(late).write.mode("append").parquet(f"{folder}/shop_pages.parquet")
    assert spark_rows(nightly.run_nightly(spark, folder, work=work)) == expected
    assert spark_rows(nightly.run_nightly(spark, folder, work=work)) == expected
    after = nightly.apply_nights(spark, folder, work).catalog()
    cols = [c for c in after.columns if c != "id"]
    assert spark_rows(after.select(cols)) == spark_rows(jobs.crawl_all_sites(spark, sf0001).select(cols))
    assert after.select("id").distinct().count() == after.count()
