"""Streaming jobs: offers, per-run dedupe, catalog upsert and frontier, as pages arrive.

Each query reads the stored responses as a file stream with the declared schema, keeps its
state in a checkpoint under the session's checkpoint base, and writes through
``foreachBatch`` into folders named by batch id, so a replayed batch overwrites its own
output and a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.filters import filter_domains, filter_link_rules
from offerforge.operators.history import collapse_history, ord_col
from offerforge.operators.links import page_targets
from offerforge.operators.offers import UNION_BRANCHES, extract_offers
from offerforge.operators.quality import validate
from offerforge.functions.urls import canonical_url
from offerforge.schemas import CATALOG_KEY, OFFER_COLUMNS, PAGES
from offerforge.session import join_path, new_work_dir
from offerforge.sources.buckets import BucketTable
from offerforge.sources.tables import read_table

#: Buckets of the table of price records, which starts empty.
PRICE_BUCKETS = 64

#: Fields of an offer that tell a product and its price.
PRICE_FIELDS = ("category_id", "domain", "link", "price")

#: Fields of an offer that the catalog keeps.
KEPT_FIELDS = PRICE_FIELDS + ("title", "description", "old_price", "images", "brand", "shop", "in_stock")


def page_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Stored responses of ``folder`` as a stream, in file order.

    ``shop_pages*.parquet`` may be single files or folders of part files, as Spark writes them.  A
    batch takes the files that wait, up to ``bytes_per_batch`` and one at least: every batch has
    fixed costs, which a backlog of many files then pays a few times only.  Its pages are spread over
    the cluster's cores, as a file may be a single split.
    """
    pages = (spark.readStream.schema(PAGES)
             .option("maxBytesPerTrigger", bytes_per_batch)
             .parquet(join_path(folder, "shop_pages*.parquet")))
    return pages.repartition(spark.sparkContext.defaultParallelism * 2, "page_id")


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_offers(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Offers extracted and validated as pages arrive: kept offers once each (state keyed by
    (page_id, pos)), rejects written as they occur."""
    work = work or new_work_dir(spark, "stream_offers")
    offers = validate(extract_offers(page_stream(spark, folder), UNION_BRANCHES))
    once = offers.dropDuplicates(["page_id", "pos"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite")
         .parquet(join_path(work, "offers", f"batch={batch_id}")))
        (batch.filter(F.col("reason").isNotNull())
         .select("page_id", F.lit("validate").alias("stage"), "pos", "site", F.col("link").alias("url"), "reason")
         .write.mode("overwrite").parquet(join_path(work, "rejects", f"batch={batch_id}")))
        batch.unpersist()

    _run(once.writeStream.foreachBatch(sink), join_path(work, "checkpoint"))
    return spark.read.parquet(join_path(work, "offers")).select(*OFFER_COLUMNS)


def first_of_link(kept: DataFrame, horizon: str | None = None) -> DataFrame:
    """The first offer that a stream meets of each link in a run of a site.

    Without a ``horizon`` every link seen stays in the state.  With one, such as ``"3 days"``, a link
    is forgotten once the stream has reached offers fetched that much later, so the state holds no
    more than the links of that time.  Offers that arrive later than the horizon are then dropped, as
    nobody can tell any more whether they repeat.  An offer without a time counts as fetched when the day of its run
    began.
    """
    keys = ["run_id", "site", "link"]
    if horizon is None:
        return kept.dropDuplicates(keys)
    day = F.try_to_timestamp(F.col("run_id").cast("string"), F.lit("yyyyMMdd"))
    timed = kept.withColumn("seen_at", F.coalesce("fetched_at", day)).withWatermark("seen_at", horizon)
    return timed.dropDuplicatesWithinWatermark(keys).drop("seen_at")


def stream_dedupe(spark: SparkSession, folder: str, work: str | None = None, horizon: str | None = None) -> DataFrame:
    """Kept offers whose link was not yet seen in the same run and site.

    The links seen are state in the checkpoint, for ever or for a ``horizon`` (see
    :func:`first_of_link`).
    """
    work = work or new_work_dir(spark, "stream_dedupe")
    offers = validate(extract_offers(page_stream(spark, folder), UNION_BRANCHES, fields=PRICE_FIELDS))
    kept = offers.filter(F.col("reason").isNull()).select("run_id", "site", "link", "page_id", "pos", "price",
                                                          "fetched_at")
    w = (first_of_link(kept, horizon).writeStream.format("parquet").outputMode("append")
         .option("path", join_path(work, "offers")))
    _run(w, join_path(work, "checkpoint"))
    return spark.read.parquet(join_path(work, "offers"))


def stream_upsert(spark: SparkSession, folder: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """The catalog kept current batch by batch from validated offers.

    The catalog lies in buckets by key.  A batch reads and rewrites only those that its offers
    touch, and commits them as a version of its own, so a batch that a restart repeats is known
    to be applied.
    """
    work = work or new_work_dir(spark, "stream_upsert")
    offers = validate(extract_offers(page_stream(spark, folder), UNION_BRANCHES, fields=KEPT_FIELDS))
    kept = offers.filter(F.col("reason").isNull()).drop("reason")
    table = BucketTable(spark, join_path(work, "catalog"), CATALOG_KEY)
    if table.version() is None:
        stored = cat.with_ords(cat.output_rows(cat.read_catalog(read_table(spark, folder, "catalog_rows"))))
        table.commit(stored, 0, buckets=buckets, notes=lambda rows: {"last_id": cat.max_id(rows)})

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = table.version()
        if version["number"] > batch_id:
            return
        history = collapse_history(batch.dropDuplicates(["page_id", "pos"])).persist()
        touched, last = table.touched(history), version["notes"]["last_id"]
        changed = cat.apply_batch(table.read(touched), history, last, refresh_first=True)
        table.commit(changed, batch_id + 1, touched, notes=lambda rows: {"last_id": max(last, cat.max_id(rows))})
        history.unpersist()

    _run(kept.writeStream.foreachBatch(sink), join_path(work, "checkpoint"))
    return table.read().select("category_id", "domain", "link", "id", "title", "price", "old_price",
                               "in_stock", "status", "created_at", "updated_at")


def price_records(state: DataFrame) -> DataFrame:
    """Merge rows of (domain, link, last, low, high) into one per product.

    Every column is a minimum or maximum, so rows may come in any order and more than once.
    """
    return state.groupBy("domain", "link").agg(F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"))


def stream_record_lows(spark: SparkSession, folder: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Each product's current, lowest and highest price, kept current as pages arrive.

    ``record_low`` tells whether the current price is the lowest so far and was higher before or
    after.  The table lies in buckets by product, of which a batch rewrites those that it touches.
    """
    work = work or new_work_dir(spark, "stream_record_lows")
    offers = validate(extract_offers(page_stream(spark, folder), UNION_BRANCHES, fields=PRICE_FIELDS)).where("reason IS NULL")
    table = BucketTable(spark, join_path(work, "prices"), ["domain", "link"])
    priced = offers.select("domain", "link", F.struct(ord_col().alias("ord"), "price").alias("last"), F.struct("price", "fetched_at").alias("low"),
                           F.col("price").alias("high"))
    if table.version() is None:
        table.commit(spark.createDataFrame([], priced.schema), 0, buckets=buckets or PRICE_BUCKETS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.version()["number"] > batch_id:
            return
        change = price_records(batch).persist()
        touched = table.touched(change)
        table.commit(price_records(table.read(touched).unionByName(change)), batch_id + 1, touched)
        change.unpersist()

    _run(priced.writeStream.foreachBatch(sink), join_path(work, "checkpoint"))
    price, low = F.col("last.price"), F.col("low.price")
    return table.read().select(
        "domain", "link", price.alias("price"), F.col("last.ord.fetched_at").alias("seen_at"), low.alias("low_price"), F.col("high").alias("high_price"),
        F.col("low.fetched_at").alias("low_since"), ((price == low) & (F.col("high") > low)).alias("record_low"))


def stream_frontier(spark: SparkSession, folder: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """New requests discovered as pages arrive.

    The pages seen are state in the checkpoint, so a stored copy counts once.  Per URL, the number
    of pages that link to it, the earliest of them and whether it was fetched lie in a table in
    buckets.  A batch adds to the buckets of its links and pages only; the frontier is what was
    linked to and never fetched.
    """
    work = work or new_work_dir(spark, "stream_frontier")
    rules = read_table(spark, folder, "link_rules")
    table = BucketTable(spark, join_path(work, "urls"), ["site", "url"])

    def state(rows: DataFrame) -> DataFrame:
        return rows.groupBy("site", "url").agg(F.sum("n_sources").alias("n_sources"), F.min("first_seen_at").alias("first_seen_at"),
                                               F.bool_or("fetched").alias("fetched"))

    def fetched(urls: DataFrame, url: str) -> DataFrame:
        return urls.select("site", canonical_url(F.col(url)).alias("url"), F.lit(0).cast("bigint").alias("n_sources"),
                           F.lit(None).cast("timestamp").alias("first_seen_at"), F.lit(True).alias("fetched"))

    if table.version() is None:
        table.commit(state(fetched(read_table(spark, folder, "visited_requests"), "visit_id")), 0, buckets=buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.version()["number"] > batch_id:
            return
        batch.persist()
        links = batch.select("page_id", "site", F.col("url").alias("src"), "fetched_at", F.explode("links").alias("dst"))
        links = filter_link_rules(filter_domains(links, rules), rules)
        links = links.select("site", canonical_url(F.col("dst")).alias("url"), "page_id", "fetched_at").dropDuplicates(["site", "url", "page_id"])
        found = links.select("site", "url", F.lit(1).cast("bigint").alias("n_sources"), F.col("fetched_at").alias("first_seen_at"), F.lit(False).alias("fetched"))
        change = state(found.unionByName(fetched(batch, "url"))).persist()
        touched = table.touched(change)
        table.commit(state(table.read(touched).unionByName(change)), batch_id + 1, touched)
        change.unpersist()
        batch.unpersist()

    pages = page_targets(page_stream(spark, folder)).dropDuplicates(["page_id"])
    _run(pages.writeStream.foreachBatch(sink), join_path(work, "checkpoint"))
    return table.read().where("n_sources > 0 AND NOT fetched").select("site", "url", "n_sources", "first_seen_at")
