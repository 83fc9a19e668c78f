"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

import pytest

from offerforge.operators import frontier, links, quality
from offerforge.plans import jobs
from offerforge.sources import tables

from .helpers import duck_rows, spark_rows

CASES = [
    ("scan_pages", jobs.scan_pages, tables.SCAN_PAGES_SQL),
    ("filter_http_status", jobs.filter_http_status, quality.ACCEPTED_PAGES_SQL),
    ("seed_urls", jobs.seed_urls, frontier.SEED_URLS_SQL),
    ("url_fingerprints", jobs.url_fingerprints, frontier.URL_FINGERPRINTS_SQL),
    ("dedupe_urls", jobs.dedupe_urls, frontier.DEDUPE_URLS_SQL),
    ("merge_seen", jobs.merge_seen, frontier.MERGE_SEEN_SQL),
    ("explode_items", jobs.explode_items, links.JSON_LISTING_ITEMS_SQL),
    ("api_detail_links", jobs.api_detail_links, links.API_DETAIL_LINKS_SQL),
    ("harvest_links", jobs.harvest_links, links.HARVEST_LINKS_SQL),
    ("fan_out_pages", jobs.fan_out_pages, links.FAN_OUT_PAGES_SQL),
    ("offset_pages", jobs.offset_pages, links.OFFSET_PAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    got = spark_rows(job(spark, folder))
    want = duck_rows(folder, sql)
    assert got == want
