"""Entry points: one function per job, each taking a session and the folder of stored tables.

These are what a scheduler (or a notebook) calls; each returns the job's result DataFrame.
Jobs that write tables write them into a fresh folder under the session's checkpoint base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.functions.urls import canonical_url, query_param, set_query_param
from offerforge.operators import catalog as cat
from offerforge.operators import fields, filters, frontier, graph, hooks, links, lodging, phones, quality
from offerforge.operators.history import collapse_history, dedupe_offers, run_prices
from offerforge.operators.offers import offers_of, union_sites
from offerforge.operators.quality import (
    filter_digits as digits_only_prices,
    filter_http_status as accepted_pages,
    kept_offers,
    price_gates as gate_table,
    reject_malformed as malformed_pages,
    require_price as price_check,
)
from offerforge.plans import crawl, incremental, nightly, publish
from offerforge.streaming import jobs as streaming_jobs
from offerforge.schemas import OFFER_COLUMNS
from offerforge.session import join_path, new_work_dir
from offerforge.sources import sinks
from offerforge.sources.tables import read_pages, read_table, scan_pages as scan


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    return union_sites(read_pages(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return kept_offers(_offers(spark, folder))


# -- sources ------------------------------------------------------------------------------------

def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses with the declared schema, each page once."""
    return scan(spark, folder)


def filter_http_status(spark: SparkSession, folder: str) -> DataFrame:
    """Responses a site's parser accepts (2xx, or 301 where allowed), each page once."""
    return (accepted_pages(read_pages(spark, folder)).select("page_id", "site", "kind", "url", "status")
            .dropDuplicates(["page_id"]))


def catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog as typed nested columns, written back relationally and read again."""
    typed = cat.read_catalog(read_table(spark, folder, "catalog_rows"))
    path = join_path(new_work_dir(spark, "catalog_table"), "catalog_rows")
    sinks.write_table(cat.write_form(typed), path)
    return cat.read_catalog(spark.read.parquet(path))


# -- offers -------------------------------------------------------------------------------------

def _site_job(branch: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return offers_of(read_pages(spark, folder), branch)
    job.__name__ = f"offers_{branch}"
    job.__doc__ = f"Offers of the {branch} extractor, each stored page once."
    return job


offers_phonebay = _site_job("phonebay")
offers_daymart = _site_job("daymart")
offers_cellhub = _site_job("cellhub")
offers_namstore = _site_job("namstore")
offers_kimdien = _site_job("kimdien")
offers_minhan = _site_job("minhan")
offers_newsshop = _site_job("newsshop")
offers_hoangphat = _site_job("hoangphat")
offers_shopvui_html = _site_job("shopvui_html")
offers_shopvui_html_full = _site_job("shopvui_html_full")
offers_shopvui_api = _site_job("shopvui_api")
offers_bazaro_detail = _site_job("bazaro_detail")
offers_bazaro_listing = _site_job("bazaro_listing")
offers_giaonhanh = _site_job("giaonhanh")


def all_site_offers(spark: SparkSession, folder: str) -> DataFrame:
    """All sites' offers in one table with one schema."""
    return _offers(spark, folder)


# -- validation and dedupe ---------------------------------------------------------------------

def require_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every offer with kept and the first reason it is rejected."""
    work = new_work_dir(spark, "require_price")
    offers = sinks.write_and_read(_offers(spark, folder), join_path(work, "offers"))
    result = price_check(offers)
    sinks.write_table(crawl.rejected_offers(offers, read_pages(spark, folder)), join_path(work, "rejects"))
    return result


def price_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Price text of every HTML product page and how each check treats it."""
    return gate_table(read_pages(spark, folder))


def filter_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Price texts that are digits only, others null."""
    return digits_only_prices(gate_table(read_pages(spark, folder)))


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses whose required JSON cannot be read; written to a rejects table."""
    bad = malformed_pages(read_pages(spark, folder))
    return sinks.write_and_read(bad, join_path(new_work_dir(spark, "reject_malformed"), "rejects"))


def offer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a full crawl sets aside, with stage and reason; written as a table."""
    pages = read_pages(spark, folder)
    work = new_work_dir(spark, "offer_rejects")
    offers, results = crawl.materialized_pages(spark, pages, work)
    return sinks.write_and_read(crawl.all_rejects(pages, offers, results), join_path(work, "rejects"))


def dedupe_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    """First offer per exact link within each run of each site."""
    return dedupe_offers(_kept(spark, folder)).select(*OFFER_COLUMNS)


def collapse_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net effect of repeated sightings per catalog key."""
    return collapse_history(_kept(spark, folder))


# -- catalog ------------------------------------------------------------------------------------

def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return cat.read_catalog(read_table(spark, folder, "catalog_rows"))


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each collapsed offer key labelled insert or update against the stored catalog."""
    return cat.match_catalog(collapse_history(_kept(spark, folder)), _stored(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for new catalog keys after the stored maximum."""
    stored = _stored(spark, folder)
    m = cat.match_catalog(collapse_history(_kept(spark, folder)), stored)
    new = m.filter(F.col("action") == "insert").select("category_id", "domain", "link")
    return cat.assign_ids(new, cat.max_id(stored)).select("category_id", "domain", "link", "id")


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Validated offers of all runs applied to the stored catalog; written to a new location."""
    work = new_work_dir(spark, "upsert_catalog")
    kept = sinks.write_and_read(_kept(spark, folder), join_path(work, "offers"))
    return sinks.write_and_read(cat.upsert_offers(_stored(spark, folder), kept), join_path(work, "catalog"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog key and run, the first offer's price and whether it moved since the key's
    previous run; written as a table."""
    history = run_prices(_kept(spark, folder))
    return sinks.write_and_read(history, join_path(new_work_dir(spark, "price_history"), "prices"))


def crawl_all_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly batch over all stored pages: every site's offers, validated, deduplicated within each
    run and applied to the stored catalog; writes the new catalog (partitioned by domain), the
    rejects table and one link list per site."""
    return crawl.crawl_all_sites(spark, folder)


def crawl_one_site(spark: SparkSession, folder: str) -> DataFrame:
    """One crawl of phonebay as a single spider run: its latest run's validated, deduplicated
    offers; writes the run's link list and its rejects."""
    return crawl.crawl_one_site(spark, folder, "phonebay")


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each phonebay product's current price and when it was first and last seen, across runs."""
    return crawl.current_prices(spark, folder, "phonebay")


def crawl_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and site: the crawl's counters."""
    pages = read_pages(spark, folder)
    work = new_work_dir(spark, "crawl_run_stats")
    offers = sinks.write_and_read(union_sites(pages), join_path(work, "offers"))
    return crawl.run_stats(pages, offers)


# -- links --------------------------------------------------------------------------------------

def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor of every stored HTML page, absolute and unique per page."""
    return links.extract_links(read_pages(spark, folder))


def sorted_unique_links(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct links of each stored HTML page."""
    return links.page_links(read_pages(spark, folder))


def product_links(spark: SparkSession, folder: str) -> DataFrame:
    """Product links of each stored HTML listing page, by the site's listing markup, made absolute."""
    return links.product_links(read_pages(spark, folder))


def next_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """The next listing page of each stored HTML listing page, by the site's pager."""
    return links.next_page_links(read_pages(spark, folder))


def filter_page_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Next-page links of bazaro and shopvui listings within the 300-page cap."""
    return links.cap_page_links(links.next_page_links(read_pages(spark, folder)), 300)


def variant_links(spark: SparkSession, folder: str) -> DataFrame:
    """The sibling-model link of each stored cellhub product page (no price gate)."""
    return links.variant_links(read_pages(spark, folder))


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each stored JSON listing: giaonhanh product paths, shopvui item and
    shop ids."""
    return links.explode_items(read_pages(spark, folder)).drop("url")


def api_detail_links(spark: SparkSession, folder: str) -> DataFrame:
    """Detail request URLs built from the elements of stored JSON listings."""
    return links.api_detail_links(links.explode_items(read_pages(spark, folder)))


def harvest_links(spark: SparkSession, folder: str) -> DataFrame:
    """bazaro product URLs found anywhere in the raw body of its listing pages."""
    return links.harvest_links(read_pages(spark, folder))


def _shopvui_cap(spark: SparkSession, folder: str):
    starts = read_table(spark, folder, "start_urls").filter(F.col("site") == "shopvui")
    cap = starts.agg(F.max("limit_pages")).first()[0]
    return F.lit(int(cap) if cap is not None else 300)


def offset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Next search requests of shopvui JSON search pages, up to the configured page cap."""
    return links.offset_pages(read_pages(spark, folder), _shopvui_cap(spark, folder))


def fan_out_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All remaining listing requests of a giaonhanh listing from the page total on its first page."""
    return links.fan_out_pages(read_pages(spark, folder))


def listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of product links or items on each stored listing page."""
    return links.listing_counts(read_pages(spark, folder))


def filter_link_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors that match an allow pattern of their site and no deny pattern."""
    rules = read_table(spark, folder, "link_rules")
    return filters.filter_link_rules(links.extract_links(read_pages(spark, folder)), rules)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors whose host is an allowed domain of their site (or a subdomain) and not a denied one."""
    rules = read_table(spark, folder, "link_rules")
    return filters.filter_domains(links.extract_links(read_pages(spark, folder)), rules)


# -- requests and frontier ---------------------------------------------------------------------

def seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Start URLs of each site as the first requests, at depth 0 with their page cap."""
    return frontier.seed_urls(read_table(spark, folder, "start_urls"))


def url_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical form, origin, page number and fingerprint of every stored request URL."""
    return frontier.url_fingerprints(read_pages(spark, folder))


def dedupe_urls(spark: SparkSession, folder: str) -> DataFrame:
    """One request per canonical URL, with the first request and how often it was repeated."""
    return frontier.dedupe_urls(read_pages(spark, folder))


def _product_requests(pages: DataFrame) -> DataFrame:
    html = links.product_links(pages).select("site", F.col("dst").alias("url"))
    api = links.api_detail_links(links.explode_items(pages)).select("site", F.col("dst").alias("url"))
    return html.unionByName(api)


def mark_visited(spark: SparkSession, folder: str) -> DataFrame:
    """Product requests found on listings, flagged 'old' when an earlier crawl visited them."""
    pages = read_pages(spark, folder)
    return frontier.mark_visited(_product_requests(pages), read_table(spark, folder, "visited_requests"))


def unseen_links(spark: SparkSession, folder: str) -> DataFrame:
    """Product links of listings that are not stored as pages of their site."""
    pages = read_pages(spark, folder)
    return frontier.unseen_links(links.product_links(pages), pages)


def merge_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The visited set merged with this period's fetched product pages, written as a new version."""
    merged = frontier.merge_seen(read_table(spark, folder, "visited_requests"), read_pages(spark, folder))
    return sinks.write_and_read(merged, join_path(new_work_dir(spark, "merge_seen"), "visited_requests"))


def discover_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Next requests of the crawl; written as the frontier table."""
    pages = read_pages(spark, folder)
    found = links.extract_links(pages, extra=("fetched_at",))
    result = frontier.discover_frontier(found, read_table(spark, folder, "link_rules"), pages,
                                        read_table(spark, folder, "visited_requests"))
    return sinks.write_and_read(result, join_path(new_work_dir(spark, "discover_frontier"), "frontier"))


def reachable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages reachable from the start URLs through stored pages, with the shortest distance."""
    pages = read_pages(spark, folder)
    work = new_work_dir(spark, "reachable_pages")
    found = links.extract_links(pages).select("src", "dst").unionByName(
        links.next_page_links(pages).select("src", "dst"))
    seeds = read_table(spark, folder, "start_urls").select("site", canonical_url(F.col("url")).alias("node"))
    return graph.reachable_pages(spark, seeds, graph.link_edges(found), graph.stored_nodes(pages), work)


def pagination_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Walk each start URL's listing by its next-page links, up to the page cap."""
    pages = read_pages(spark, folder)
    work = new_work_dir(spark, "pagination_walk")
    usable = pages.filter(F.col("status").between(200, 299)).select("page_id", "url", "fetched_at", "site", "body")
    html_next = links.next_page_links(pages).filter(F.col("pos") == 0).select("page_id", F.col("dst").alias("n1"))
    js = F.try_parse_json(F.col("body"))
    items = F.try_variant_get(js, "$.items", "array<variant>")
    newest = query_param(F.col("url"), "newest").try_cast("bigint")
    api_next = F.when(
        (F.col("site") == "shopvui") & F.col("url").contains("/api/") & (F.coalesce(F.size(items), F.lit(0)) > 0)
        & newest.isNotNull(),
        set_query_param(F.col("url"), "newest", (newest + 50).cast("string")))
    per_page = usable.select("page_id", "url", "fetched_at", api_next.alias("n2")).join(html_next, "page_id", "left")
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "page_id")
    steps = per_page.groupBy("url").agg(F.max_by(F.coalesce("n1", "n2"), order).alias("next_url"))
    steps = steps.withColumn("next_page_no", links.page_no_of(F.col("next_url")))
    walks = (read_table(spark, folder, "start_urls").groupBy("site", F.col("url").alias("start_url"))
             .agg(F.coalesce(F.max("limit_pages"), F.lit(300)).alias("cap")))
    return graph.walk_pagers(spark, walks, steps, work)


# -- exports, storefront, lodging, incremental, streaming, hooks --------------------------------

def export_catalog_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving offers of all runs written as a UTF-8 JSON Lines feed, read back."""
    return publish.export_catalog_feed(spark, folder)


def write_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the plain-text list of links its latest run produced."""
    return publish.write_links(spark, folder)


def write_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving offers appended as whole documents to a keyless collection."""
    return publish.write_documents(spark, folder)


def quarantine_imageless(spark: SparkSession, folder: str) -> DataFrame:
    """Page bodies of offers without images, saved per site under a name from the link."""
    return publish.quarantine_imageless(spark, folder)


def resolve_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One storefront category per brand under Smartphone; created ones added to the terms."""
    return publish.resolve_categories(spark, folder)


def resolve_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One storefront tag per brand; created ones added to the terms."""
    return publish.resolve_tags(spark, folder)


def storefront_payload(spark: SparkSession, folder: str) -> DataFrame:
    """External-product payload for each surviving offer with its brand's stored term ids."""
    return publish.storefront_payload(spark, folder)


def storefront_payload_basic(spark: SparkSession, folder: str) -> DataFrame:
    """The simpler storefront payload for each surviving offer."""
    return publish.storefront_payload_basic(spark, folder)


def publish_storefront(spark: SparkSession, folder: str) -> DataFrame:
    """One run's surviving offers published: brand terms resolved or created, payloads written."""
    return publish.publish_storefront(spark, folder)


def sync_storefront(spark: SparkSession, folder: str) -> DataFrame:
    """Products that each site's latest run creates or updates in the storefront, or leaves as they are."""
    return publish.sync_storefront(spark, folder)


def merge_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog with one row per product, written to a new place."""
    stored = cat.read_catalog(read_table(spark, folder, "catalog_rows"))
    return sinks.write_and_read(cat.merge_catalog(stored), join_path(new_work_dir(spark, "merge_catalog"), "catalog"))


def retire_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after all runs, with products off sale whose page is gone; written to a new place."""
    pages, work = read_pages(spark, folder), new_work_dir(spark, "retire_products")
    catalog = sinks.write_and_read(upsert_catalog(spark, folder), join_path(work, "before"))
    retired = sinks.write_and_read(cat.retire_products(catalog, pages), join_path(work, "catalog"))
    return retired.select("id", "category_id", "domain", "link", "status", "gone_since")


def compare_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone's price range over all shops, and who sells it cheapest."""
    return phones.compare_shops(_kept(spark, folder))


def spec_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One specification sheet per phone from what all shops state."""
    return phones.spec_sheets(_kept(spark, folder))


def fill_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Every surviving offer with a brand: the stated one, or the one that its title names."""
    offers = dedupe_offers(_kept(spark, folder)).select("page_id", "pos", "site", "link", "title", "brand")
    offers = sinks.write_and_read(offers, join_path(new_work_dir(spark, "fill_brands"), "offers"))
    stated = offers.select("brand").unionByName(read_table(spark, folder, "catalog_rows").select("brand"))
    categories = read_table(spark, folder, "shop_terms").where("kind = 'category' AND parent_id = 15").select(F.col("name").alias("brand"))
    return phones.fill_brands(offers, phones.known_brands(stated, categories))


def run_nightly(spark: SparkSession, folder: str) -> DataFrame:
    """Every run applied in order to lasting targets, with what each changed per site."""
    return nightly.run_nightly(spark, folder)


def retry_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to send again, as their latest response was a temporary error or unreadable."""
    return quality.retry_requests(read_pages(spark, folder))


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of extracted offers that have each field, per run and shop, next to the run before."""
    shops = read_pages(spark, folder).where("site != 'nhanghi'")  # lodging pages hold no offers
    return quality.extraction_coverage(shops, _offers(spark, folder), quality.COVERED_FIELDS)


def lodging_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One lodging record per stored room page, with its reviews."""
    return lodging.lodging_listings(read_pages(spark, folder))


def collect_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each lodging's review pages gathered into one ordered list of review-text lists."""
    return lodging.collect_reviews(read_pages(spark, folder))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Title, meta description and h1 texts of every stored HTML page."""
    return fields.extract_fields(read_pages(spark, folder), fields.PAGE_FIELDS_FIRST, fields.PAGE_FIELDS_EVERY)


def load_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Loader-style fields of HTML product pages: h1 and description inner text, first image."""
    return fields.load_fields(read_pages(spark, folder))


def apply_runs_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after applying each crawl run in order, committing after every run."""
    return incremental.apply_runs_incremental(spark, folder)


def custom_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """Example of the page hook: every image source of every stored page."""
    return hooks.custom_extractor(read_pages(spark, folder), hooks.page_images, hooks.IMAGE_SCHEMA)


def apply_stages(spark: SparkSession, folder: str) -> DataFrame:
    """All sites' offers through the default user stages: keep valid, tidy titles, drop
    offers without images."""
    return hooks.apply_stages(_offers(spark, folder), hooks.DEFAULT_STAGES)


def stream_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers extracted and validated as stored pages arrive, each kept offer once."""
    return streaming_jobs.stream_offers(spark, folder)


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Kept offers whose link was not yet seen in the same run and site, as pages arrive."""
    return streaming_jobs.stream_dedupe(spark, folder)


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog kept current batch by batch as pages arrive."""
    return streaming_jobs.stream_upsert(spark, folder)


def stream_record_lows(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's current, lowest and highest price, kept current as pages arrive."""
    return streaming_jobs.stream_record_lows(spark, folder)


def stream_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """New requests discovered continuously from arriving pages."""
    return streaming_jobs.stream_frontier(spark, folder)
