"""Writers for the engine's tables, feeds and lists.

Every writer takes its target path as an argument and never writes over a table the same
job reads: jobs write new versions into fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerforge.schemas import OFFERS

# Microsecond timestamps, so a feed reads back exactly.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: materializes it once and cuts its lineage.

    The read uses the written schema, so an empty result (no files under a partitioned
    folder) reads back as an empty table rather than failing schema inference.
    """
    write_table(df, path, partition_by)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_feed(offers: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 JSON Lines, one object per offer; nulls written as null, non-ASCII kept."""
    (offers.write.mode(mode)
     .option("ignoreNullFields", "false")
     .option("timestampFormat", JSON_TIMESTAMP)
     .option("encoding", "UTF-8")
     .json(path))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFERS).option("timestampFormat", JSON_TIMESTAMP).json(path)


def write_documents(offers: DataFrame, path: str) -> None:
    """Append whole offer documents to a collection that has no key: never overwrite."""
    write_feed(offers, path, mode="append")


def write_link_lists(links: DataFrame, path: str) -> None:
    """One plain-text list per site (``site=...`` folders), one link per line.

    Dynamic partition overwrite replaces the lists of the sites written and leaves other
    sites' lists untouched.
    """
    (links.select("site", "link").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("site").text(path))


def read_link_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "link")
