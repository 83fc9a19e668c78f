"""Jobs that export surviving offers: feeds, link lists, documents, quarantined pages and
storefront payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.operators import storefront as sf
from offerforge.operators.history import dedupe_offers
from offerforge.operators.offers import union_sites
from offerforge.operators.quality import kept_offers
from offerforge.plans.crawl import newest_survivors, survivors
from offerforge.schemas import OFFER_COLUMNS
from offerforge.session import join_path, new_work_dir
from offerforge.sources import sinks
from offerforge.sources.tables import read_pages, read_table, with_bodies


def page_file_name(link):
    """Text after the last '/' of a link, with '.html' added when it has no '.'."""
    tail = F.substring_index(link, "/", -1)
    return F.when(link.isNull(), F.lit(None)).when(tail.contains("."), tail).otherwise(F.concat(tail, F.lit(".html")))


def quarantine_imageless(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Bodies of offers without images, saved partitioned by site under a name from the link.
    The offers themselves are not removed from any flow."""
    work = work or new_work_dir(spark, "quarantine_imageless")
    pages = read_pages(spark, folder)
    bare = union_sites(pages).filter(F.col("images").isNull() | (F.size("images") == 0))
    bare = sinks.write_and_read(bare.select("page_id", "pos", "site", "link", page_file_name(F.col("link")).alias("file_name")), join_path(work, "offers"))
    return sinks.write_and_read(with_bodies(bare, pages), join_path(work, "quarantine"), ["site"])


def export_catalog_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Surviving offers of all runs as a UTF-8 JSON Lines feed; returns the feed read back."""
    work = work or new_work_dir(spark, "export_catalog_feed")
    offers = sinks.write_and_read(union_sites(read_pages(spark, folder)), join_path(work, "offers"))
    path = join_path(work, "feed")
    sinks.write_feed(survivors(offers).select(*OFFER_COLUMNS), path)
    return sinks.read_feed(spark, path)


def _survivors(spark: SparkSession, folder: str, work: str) -> DataFrame:
    offers = sinks.write_and_read(union_sites(read_pages(spark, folder)), join_path(work, "offers"))
    return survivors(offers).select(*OFFER_COLUMNS)


def write_links(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per site, the links of its latest run's surviving offers, written as plain text lists."""
    work = work or new_work_dir(spark, "write_links")
    rows = newest_survivors(spark, read_pages(spark, folder), work).select("site", "link", "run_id")
    sinks.write_link_lists(rows, join_path(work, "links"))
    return rows


def write_documents(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every surviving offer appended as a whole document to a keyless collection."""
    work = work or new_work_dir(spark, "write_documents")
    docs = sinks.write_and_read(_survivors(spark, folder, work), join_path(work, "batch"))
    sinks.write_documents(docs, join_path(work, "documents"))
    return docs


def _kept_brands(spark: SparkSession, folder: str) -> DataFrame:
    return sf.brands_of(kept_offers(union_sites(read_pages(spark, folder))))


def resolve_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category per brand under Smartphone; created ones are added to a new terms version."""
    terms = read_table(spark, folder, "shop_terms")
    brands = sinks.write_and_read(_kept_brands(spark, folder), join_path(new_work_dir(spark, "brands"), "brands"))
    cats = sf.resolve_categories(brands, terms)
    work = new_work_dir(spark, "resolve_categories")
    cats = sinks.write_and_read(cats, join_path(work, "categories"))
    sinks.write_table(terms.unionByName(sf.created_terms(cats)), join_path(work, "shop_terms"))
    return cats


def resolve_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag per brand; created ones get ids after the terms and the categories created first."""
    terms = read_table(spark, folder, "shop_terms")
    work = new_work_dir(spark, "resolve_tags")
    brands = sinks.write_and_read(_kept_brands(spark, folder), join_path(work, "brands"))
    cats = sinks.write_and_read(sf.resolve_categories(brands, terms), join_path(work, "categories"))
    tags = sinks.write_and_read(sf.resolve_tags(brands, terms, cats), join_path(work, "tags"))
    sinks.write_table(terms.unionByName(sf.created_terms(cats, tags)), join_path(work, "shop_terms"))
    return tags


def _stored_ids(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per brand name: its stored Smartphone category id and its stored tag id (smallest)."""
    cats = terms.filter((F.col("kind") == "category") & (F.col("parent_id") == sf.SMARTPHONE_CATEGORY))
    cats = cats.groupBy(F.col("name").alias("brand")).agg(F.min("id").alias("term_id"))
    tags = terms.filter(F.col("kind") == "tag").groupBy(F.col("name").alias("brand")).agg(F.min("id").alias("term_id"))
    return cats, tags


def storefront_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Payload per deduplicated offer, with the stored category and tag ids of its brand."""
    offers = dedupe_offers(kept_offers(union_sites(read_pages(spark, folder))))
    cats, tags = _stored_ids(read_table(spark, folder, "shop_terms"))
    return sf.storefront_payload(offers, cats, tags)


def storefront_payload_basic(spark: SparkSession, folder: str) -> DataFrame:
    return sf.storefront_payload_basic(dedupe_offers(kept_offers(union_sites(read_pages(spark, folder)))))


def publish_storefront(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One run's surviving offers published: brand terms resolved or created (and written
    back first), then one JSON payload per offer written."""
    work = work or new_work_dir(spark, "publish_storefront")
    offers = newest_survivors(spark, read_pages(spark, folder), work, per_site=False)
    terms = read_table(spark, folder, "shop_terms")
    brands = sf.brands_of(offers)
    cats = sinks.write_and_read(sf.resolve_categories(brands, terms), join_path(work, "categories"))
    tags = sinks.write_and_read(sf.resolve_tags(brands, terms, cats), join_path(work, "tags"))
    sinks.write_table(terms.unionByName(sf.created_terms(cats, tags)), join_path(work, "shop_terms"))
    payloads = sf.storefront_payload(offers, cats, tags).drop("description", "swatch")
    out = sinks.write_and_read(payloads, join_path(work, "payloads"))
    out.select("payload").write.mode("overwrite").text(join_path(work, "payload_json"))
    return out


def sync_storefront(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """What to create and what to update after each site's latest run; payloads only for those.

    Brands get the ids of their stored categories and tags.
    """
    work = work or new_work_dir(spark, "sync_storefront")
    kept = sinks.write_and_read(_survivors(spark, folder, work), join_path(work, "survivors"))
    plan = sinks.write_and_read(sf.publishing_plan(kept), join_path(work, "plan"))
    changes = kept.join(plan.where("action != 'none'").select("page_id", "pos", "action"), ["page_id", "pos"])
    cats, tags = _stored_ids(read_table(spark, folder, "shop_terms"))
    payloads = sf.storefront_payload(changes, cats, tags).select("page_id", "pos", "external_url", "payload")
    sinks.write_table(payloads.join(changes.select("page_id", "pos", "action"), ["page_id", "pos"]), join_path(work, "payloads"), ["action"])
    return plan
