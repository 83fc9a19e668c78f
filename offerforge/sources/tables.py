"""Readers for the stored crawl tables, each with its declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge import schemas
from offerforge.operators.joins import small_side
from offerforge.session import table_path

DECLARED = {
    "shop_pages": schemas.PAGES,
    "catalog_rows": schemas.CATALOG_ROWS,
    "visited_requests": schemas.VISITED,
    "start_urls": schemas.START_URLS,
    "link_rules": schemas.LINK_RULES,
    "shop_terms": schemas.SHOP_TERMS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of ``folder`` read with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


def spread(df: DataFrame, key: str = "page_id") -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than cores.

    Page parsing is CPU-bound per page, so a small table stored in one or two row groups
    would otherwise parse on one or two cores.  A large scan already has enough splits and
    is left as it is (no shuffle of page bodies).  Hashing on page_id keeps copies of a page
    together, so later per-page de-duplication needs no further shuffle.  Filters and column
    pruning still reach the Parquet scan below the repartition.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism * 2
        splits = df.rdd.getNumPartitions()
    except Exception:  # a session without a JVM context: leave the plan as it is
        return df
    if splits >= target:
        return df
    return df.repartition(target, key)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses as stored: a page kept twice appears twice (the copies are exact).

    Jobs filter and project this first, so that only the needed columns and pages are read,
    and merge copies on their own, smaller results.
    """
    return spread(read_table(spark, folder, "shop_pages"))


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses, each page once, all columns as stored."""
    return read_pages(spark, folder).dropDuplicates(["page_id"])


def with_bodies(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """``rows`` with the ``body`` of their page.

    Jobs that need few bodies pick their pages on narrow columns first; only the bodies of
    those pages then meet them in a shuffle.
    """
    wanted = small_side(rows.select("page_id").distinct())
    bodies = pages.select("page_id", "body").join(wanted, "page_id", "left_semi").dropDuplicates(["page_id"])
    return rows.join(bodies, "page_id")


def usable(pages: DataFrame) -> DataFrame:
    """Responses with a 2xx status."""
    return pages.filter(F.col("status").between(200, 299))


def is_html(body_col: str = "body"):
    """Body is HTML: its first non-white-space character is '<'."""
    return F.col(body_col).rlike(r"^\s*<")


# Plain SQL (DuckDB, stored tables as views): each stored response once.
SCAN_PAGES_SQL = """
SELECT page_id, run_id, site, kind, url, status, fetched_at, content_type, referer, body
FROM shop_pages
QUALIFY row_number() OVER (PARTITION BY page_id) = 1
"""
