"""Crawl jobs over stored responses: extract, validate, dedupe within a run, apply to the
catalog, and write what the crawl sets aside.

Each job reads the tables of one folder and writes its outputs into a fresh work folder under
the session's checkpoint base (see ``offerforge.session.new_work_dir``).  Offers are written
once and read back, so the costly extraction runs once per job however many outputs use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.history import collapse_history, dedupe_offers
from offerforge.operators.joins import small_side
from offerforge.operators.offers import BRANCHES, UNION_BRANCHES, extract_pages, offers_from_pages, offers_of, union_sites
from offerforge.operators.quality import (
    GATED_HTML_SITES,
    accepted_status,
    json_text_of_page,
    price_gates,
    reject_malformed,
    validate,
)
from offerforge.schemas import OFFER_COLUMNS, OFFERS
from offerforge.session import join_path, new_work_dir
from offerforge.sources import sinks
from offerforge.sources.tables import read_pages, read_table

REJECT_COLUMNS = ["page_id", "stage", "pos", "site", "url", "reason"]


def materialized_offers(spark: SparkSession, pages: DataFrame, work: str, branch: str | None = None) -> DataFrame:
    """All offers (or one profile's), written once to ``work``/offers and read back."""
    offers = union_sites(pages) if branch is None else offers_of(pages, branch)
    return sinks.write_and_read(offers, join_path(work, "offers"))


def JSON_SCOPE():
    return F.col("site").isin("giaonhanh", "shopvui", "bazaro")


def materialized_pages(spark: SparkSession, pages: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """One extraction pass of all profiles that also flags unreadable JSON, written once.
    Returns (offers, page results)."""
    results = sinks.write_and_read(
        extract_pages(pages, UNION_BRANCHES, json_needed=json_text_of_page, json_scope=JSON_SCOPE),
        join_path(work, "page_results"))
    offers = sinks.write_and_read(offers_from_pages(results).dropDuplicates(["page_id", "pos"]),
                                  join_path(work, "offers"))
    return offers, results


def survivors(offers: DataFrame) -> DataFrame:
    """Offers that pass validation, first per link within each run of each site."""
    v = validate(offers)
    return dedupe_offers(v.filter(F.col("reason").isNull()).drop("reason"))


def page_urls(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url").dropDuplicates(["page_id"])


def rejected_offers(offers: DataFrame, pages: DataFrame) -> DataFrame:
    """Offers that fail validation, one row per offer, with their page's URL."""
    v = validate(offers).filter(F.col("reason").isNotNull())
    return v.select("page_id", F.lit("validate").alias("stage"), "pos", "site", "reason").join(
        page_urls(pages), "page_id").select(*REJECT_COLUMNS)


def fetch_rejects(pages: DataFrame) -> DataFrame:
    return (pages.filter(~accepted_status())
            .select("page_id", F.lit("fetch").alias("stage"), F.lit(None).cast("int").alias("pos"), "site",
                    "url", F.concat(F.lit("http_"), F.col("status").cast("string")).alias("reason"))
            .dropDuplicates(["page_id"]))


def gated_pages(pages: DataFrame) -> DataFrame:
    """2xx product pages whose extractor applies a price gate."""
    gated = F.col("site").isin(GATED_HTML_SITES) | ((F.col("site") == "shopvui") & ~F.col("url").contains("/api/"))
    return (pages.filter(F.col("status").between(200, 299) & (F.col("kind") == "detail") & gated)
            .select("page_id", "site", "url").dropDuplicates(["page_id"]))


def gate_rejects(pages: DataFrame, offers: DataFrame | None = None) -> DataFrame:
    """Product pages whose price text fails their site's gate (strict, or loose for rendered
    shopvui pages).  Sites without a gate never appear.

    With ``offers`` (the extraction of the same pages), a gated page failed exactly when it
    gave no offer, so no page is parsed a second time; without, the price texts are checked.
    """
    if offers is not None:
        failed = gated_pages(pages).join(offers.select("page_id").distinct(), "page_id", "left_anti")
    else:
        gates = price_gates(pages.filter(F.col("site") != "hoangphat"))
        bad = F.when(F.col("site") == "shopvui", ~F.col("loose")).otherwise(~F.col("strict"))
        failed = gates.filter(bad).select("page_id", "site").join(page_urls(pages), "page_id")
    return failed.select("page_id", F.lit("extract").alias("stage"), F.lit(None).cast("int").alias("pos"), "site",
                         "url", F.lit("price_gate").alias("reason"))


def parse_rejects(pages: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Pages whose required JSON is unreadable: from page results of an extraction pass that
    checked JSON, else by reading the pages."""
    bad = (reject_malformed(pages) if results is None else
           results.filter(F.col("bad_json")).select("page_id", "site", "url", F.lit("parse").alias("stage"),
                                                    F.lit("bad_json").alias("reason")).dropDuplicates(["page_id"]))
    return bad.select("page_id", "stage", F.lit(None).cast("int").alias("pos"), "site", "url", "reason")


def all_rejects(pages: DataFrame, offers: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Everything a full crawl sets aside: fetch, parse, extract and validate stages."""
    return (fetch_rejects(pages).unionByName(parse_rejects(pages, results))
            .unionByName(gate_rejects(pages, offers))
            .unionByName(rejected_offers(offers, pages)).select(*REJECT_COLUMNS))


def newest_survivors(spark: SparkSession, pages: DataFrame, work: str, branch: str | None = None, per_site: bool = True) -> DataFrame:
    """Surviving offers of the latest run that has any: each site's own, or one run for all sites.

    Runs are extracted newest first.  Only where no offer survives do older ones follow, sixteen
    times as many each time, so a site that hasn't worked for long takes few steps.
    """
    pages = pages.where(F.col("site").isin(sorted({b.site for b in BRANCHES.values()})))
    keys = ["site", "run_id"] if per_site else ["run_id"]
    age = F.row_number().over(Window.partitionBy(*keys[:-1]).orderBy(F.desc("run_id")))
    runs = pages.where("run_id IS NOT NULL").select(*keys).distinct()  # runs are days, so this is a short list
    runs = sinks.write_and_read(runs.withColumn("age", age), join_path(work, "runs"))
    found, tried, step = spark.createDataFrame([], OFFERS).select(*OFFER_COLUMNS), 0, 1
    while True:
        chosen = runs.where(F.col("age").between(tried + 1, tried + step))
        if per_site:
            chosen = chosen.join(found.select("site").distinct(), "site", "left_anti")
        ids = [r[0] for r in chosen.select("run_id").distinct().collect()]
        if not ids or not per_site and not found.isEmpty():
            return found
        own = pages.where(F.col("run_id").isin(ids)).join(F.broadcast(chosen.select(*keys)), keys, "left_semi")
        kept = survivors(materialized_offers(spark, own, join_path(work, f"runs-{tried + 1}"), branch))
        newest = kept.groupBy(*keys[:-1]).agg(F.max("run_id").alias("run_id"))
        kept = kept.join(F.broadcast(newest), keys, "left_semi").select(*OFFER_COLUMNS)
        found = found.unionByName(sinks.write_and_read(kept, join_path(work, f"kept-{tried + 1}")))
        tried, step = tried + step, 16 * step


def latest_run_links(kept: DataFrame) -> DataFrame:
    """Per site, the surviving offers' links of its latest run."""
    latest = kept.groupBy("site").agg(F.max("run_id").alias("run_id"))  # one row per site
    return kept.join(small_side(latest), ["site", "run_id"]).select("site", "link", "run_id")


def crawl_all_sites(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Nightly batch: extract every site's offers, validate, dedupe per run, apply to the
    stored catalog.  Writes the new catalog partitioned by domain, the rejects table and one
    link list per site; returns the new catalog as written."""
    work = work or new_work_dir(spark, "crawl_all_sites")
    pages = read_pages(spark, folder)
    stored = cat.read_catalog(read_table(spark, folder, "catalog_rows"))
    offers, results = materialized_pages(spark, pages, work)
    sinks.write_table(all_rejects(pages, offers, results), join_path(work, "rejects"))
    kept = sinks.write_and_read(survivors(offers), join_path(work, "survivors"))
    sinks.write_link_lists(latest_run_links(kept), join_path(work, "links"))
    catalog = cat.upsert_catalog(stored, collapse_history(kept))
    return sinks.write_and_read(catalog, join_path(work, "catalog"), ["domain"])


def crawl_one_site(spark: SparkSession, folder: str, site: str = "phonebay", work: str | None = None) -> DataFrame:
    """One spider run: the site's pages of its latest run to validated, deduplicated offers.

    Writes the run's link list (replacing the site's previous one) and everything that it set
    aside.  Older runs are not extracted.
    """
    work = work or new_work_dir(spark, f"crawl_{site}")
    pages = read_pages(spark, folder).filter(F.col("site") == site)
    out = newest_survivors(spark, pages, work, branch=site)
    run = out.agg(F.max("run_id")).first()[0]
    of_run = pages.filter(F.col("run_id") == F.lit(run))
    offers = materialized_offers(spark, of_run, join_path(work, "run"), branch=site)
    sinks.write_table(all_rejects(of_run, offers), join_path(work, "rejects"))
    sinks.write_link_lists(out.select("site", "link"), join_path(work, "links"))
    return out


def current_prices(spark: SparkSession, folder: str, site: str = "phonebay") -> DataFrame:
    """After several crawls of one shop: each product's current price, first and last seen."""
    pages = read_pages(spark, folder).filter(F.col("site") == site)
    kept = survivors(offers_of(pages, site))
    h = collapse_history(kept)
    return h.select("domain", "link", "title", "price", "created_at", "updated_at")


def run_stats(pages: DataFrame, offers: DataFrame) -> DataFrame:
    """Per run and site: pages stored and usable, offers extracted, rejected, dropped as
    duplicates, kept."""
    page_counts = pages.groupBy("run_id", "site").agg(
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct(F.when(F.col("status").between(200, 299), F.col("page_id"))).alias("ok_pages"),
    )
    v = validate(offers)
    offer_counts = v.groupBy("run_id", "site").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.col("reason")).alias("rejected"),
    )
    kept_counts = survivors(offers).groupBy("run_id", "site").agg(F.count(F.lit(1)).alias("kept"))
    out = page_counts.join(offer_counts, ["run_id", "site"], "left").join(kept_counts, ["run_id", "site"], "left")
    offers_n = F.coalesce("offers", F.lit(0))
    rejected_n = F.coalesce("rejected", F.lit(0))
    kept_n = F.coalesce("kept", F.lit(0))
    return out.select(
        "run_id", "site", "pages", "ok_pages",
        offers_n.cast("bigint").alias("offers"), rejected_n.cast("bigint").alias("rejected"),
        (offers_n - rejected_n - kept_n).cast("bigint").alias("duplicates"), kept_n.cast("bigint").alias("kept"),
    )
