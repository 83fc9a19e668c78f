"""Physical plan checks: one HTML tidy per page set, none for JSON-only extractors, filters
and column pruning reaching the Parquet scan, no cartesian or nested-loop joins."""

import re

import pytest

from offerforge.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_union_tidies_each_page_once(spark, sf001):
    plan = plan_of(jobs.all_site_offers(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    scan = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scan) == 1
    # only the columns extraction needs are read
    assert "content_type" not in scan[0] and "referer" not in scan[0]


@pytest.mark.parametrize("job", [jobs.offers_shopvui_api, jobs.offers_bazaro_listing, jobs.explode_items])
def test_json_extractors_run_no_python(spark, sf001, job):
    assert "ArrowEvalPython" not in plan_of(job(spark, sf001))


def test_site_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(jobs.offers_phonebay(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "phonebay" in pushed and "status" in pushed


@pytest.mark.parametrize("job", [jobs.crawl_run_stats, jobs.storefront_payload, jobs.mark_visited,
                                 jobs.match_catalog, jobs.discover_frontier])
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
