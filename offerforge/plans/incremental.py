"""Applying crawl runs to the catalog one run at a time, with a commit after each.

The catalog lies in buckets by key (:class:`~offerforge.sources.buckets.BucketTable`).  The rows
that each run changes are written once for all runs of a call.  A run's commit is a new version in
which its rows take effect, and which also notes what was applied: per run, the number and a
checksum of its stored pages and where its offers' net effect lies.  A stop at any point therefore
loses nothing and applies nothing twice.  After the last run the changed rows go into their buckets.

Pages can arrive for a run that is already applied, or for one before it.  The notes then don't
fit the run, and the products that it saw are computed anew from the net effects of all runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.history import collapse_history
from offerforge.operators.ids import number_rows
from offerforge.operators.offers import union_sites
from offerforge.plans.crawl import survivors
from offerforge.schemas import CATALOG_KEY, CATALOG_OUT_COLUMNS
from offerforge.session import join_path, new_work_dir
from offerforge.sources import sinks
from offerforge.sources.buckets import BucketTable
from offerforge.sources.tables import read_pages, read_table

#: Columns of a run's net effect per key that the catalog takes over.
EFFECT = ["title", "price", "old_price", "in_stock", "created_at", "updated_at", "first_ord", "last_ord"]


def run_contents(pages: DataFrame) -> dict[str, list[int]]:
    """Per run, the number of its stored pages and a checksum that doesn't depend on their order.

    Runs are days, so this is a short list however many pages they have.
    """
    sums = (pages.where("run_id IS NOT NULL").select("run_id", "page_id").distinct().groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page_id")).alias("checksum")))
    return {str(r["run_id"]): [r["pages"], r["checksum"]] for r in sums.collect()}


def run_histories(prepared: DataFrame) -> DataFrame:
    """``collapse_history`` of each run separately: key plus run_id."""
    return (collapse_history(prepared.withColumn("category_id", F.struct("run_id", "category_id")))
            .withColumn("run_id", F.col("category_id.run_id"))
            .withColumn("category_id", F.col("category_id.category_id")).select("run_id", *CATALOG_KEY, *EFFECT))


def merge_runs(histories: DataFrame) -> DataFrame:
    """The net effect of several runs, as if they were applied one after the other.

    Title and creation come from the first run that has the key, prices and stock from the latest offer.
    """
    first = F.min_by(F.struct("title", "created_at", "first_ord"), F.struct("run_id", "first_ord"))
    last = F.max_by(F.struct("price", "old_price", "in_stock", "updated_at", "last_ord"), "last_ord")
    return histories.groupBy(*CATALOG_KEY).agg(first.alias("_f"), last.alias("_l")).select(*CATALOG_KEY, "_f.*", "_l.*")


def new_ids(histories: DataFrame, current: DataFrame, last_id: int) -> DataFrame:
    """Ids of the keys that ``current`` lacks, with the first run that has them.

    They follow ``last_id`` in (run, domain, link, category_id) order: the same numbering as
    assigning ids run by run.
    """
    first = histories.groupBy(*CATALOG_KEY).agg(F.min("run_id").alias("first_run"))
    first = first.join(current.select(*CATALOG_KEY).distinct(), CATALOG_KEY, "left_anti")
    return number_rows(first, ["first_run", "domain", "link", "category_id"], F.lit(last_id).cast("bigint"), "id")


def open_catalog(spark: SparkSession, folder: str, work: str, buckets: int | None = None) -> BucketTable:
    """The catalog in ``work``; in a new folder it starts with the stored rows."""
    table = BucketTable(spark, join_path(work, "catalog"), CATALOG_KEY, row="id")
    if table.version() is None:
        stored = cat.with_ords(cat.output_rows(cat.read_catalog(read_table(spark, folder, "catalog_rows"))))
        table.commit(stored, 0, buckets=buckets, notes=lambda rows: {"last_id": cat.max_id(rows), "runs": {}})
    table.settle()  # what a stopped call left
    return table


def runs_to_apply(table: BucketTable, contents: dict[str, list[int]]) -> tuple[list[str], list[str]]:
    """Applied runs that got more pages since, and runs that were not applied yet, in ascending order."""
    applied = table.version()["notes"]["runs"]
    newest = max(map(int, applied), default=-1)
    late = [run for run, seen in contents.items() if int(run) <= newest and seen != applied.get(run, [])[:2]]
    return late, sorted((run for run in contents if int(run) > newest), key=int)


def apply_runs_incremental(spark: SparkSession, folder: str, work: str | None = None,
                           stop_after: int | None = None, buckets: int | None = None) -> DataFrame:
    """The catalog after applying every stored run that was not applied before, in ascending order.

    ``work`` names the job's folder; pass the same folder to resume a stopped job, to apply runs
    that came later, or pages that came late for an applied run.  ``stop_after`` applies at most
    that many new runs in this call.  After late pages the catalog is what one pass over all
    pages gives, but for the numbering of new products: ids given once stay.
    """
    work = work or new_work_dir(spark, "apply_runs_incremental")
    table = open_catalog(spark, folder, work, buckets)
    contents = run_contents(read_table(spark, folder, "shop_pages"))
    late, new = runs_to_apply(table, contents)
    new = new[:stop_after]
    if late or new:
        step = join_path(work, f"step-{uuid.uuid4().hex[:12]}")
        pages = read_pages(spark, folder).where(F.col("run_id").isin([int(r) for r in late + new]))
        offers = sinks.write_and_read(union_sites(pages), join_path(step, "offers"))
        # every run's net effect per key, computed in one pass
        histories = sinks.write_and_read(run_histories(survivors(offers)), join_path(step, "effects"))
        applied = {run: [*contents[run], join_path(step, "effects")] for run in late + new}
    if late:
        apply_late_pages(table, histories, {run: applied[run] for run in late})
    if new:
        notes, current = table.version()["notes"], table.read()
        own = histories.where(F.col("run_id").isin([int(r) for r in new]))
        ids = sinks.write_and_read(new_ids(own, current, notes["last_id"]), join_path(step, "new-ids"))
        last_ids = {r["first_run"]: r["id"] for r in ids.groupBy("first_run").agg(F.max("id").alias("id")).collect()}  # a number for each run
        sinks.write_table(cat.apply_runs(current, own, ids), join_path(step, "changes"))
    for run in new:
        version = table.version()
        notes = version["notes"]
        after = {"last_id": last_ids.get(int(run), notes["last_id"]), "runs": notes["runs"] | {run: applied[run]}}
        table.commit_changes(join_path(step, "changes"), "run_id", int(run), version["number"] + 1, after)
    table.settle()
    return table.read().select(*CATALOG_OUT_COLUMNS)


def apply_late_pages(table: BucketTable, histories: DataFrame, late: dict[str, list]) -> None:
    """Compute anew the products that the ``late`` runs saw, before or with the pages that came late."""
    schema, notes = histories.schema, table.version()["notes"]

    def effects(runs: dict[str, list]) -> DataFrame:
        out = histories.where("false")
        for place in sorted({r[2] for r in runs.values()}):
            own = [int(run) for run, r in runs.items() if r[2] == place]
            out = out.unionByName(table.spark.read.schema(schema).parquet(place).where(F.col("run_id").isin(own)).select(histories.columns))
        return out

    before = {run: seen for run, seen in notes["runs"].items() if run in late}
    keys = effects(before).unionByName(effects(late)).select(*CATALOG_KEY).distinct().checkpoint()
    touched = table.touched(keys)
    merged = merge_runs(effects(notes["runs"] | late).join(keys, CATALOG_KEY, "left_semi")).checkpoint()
    current, first = table.read(touched), table.read(touched, number=0)
    known = current.join(first.select("id"), "id", "left_anti").select(*CATALOG_KEY, "id")
    lacking = merged.join(first, CATALOG_KEY, "left_anti").select(*CATALOG_KEY)
    fresh = cat.assign_ids(lacking.join(known, CATALOG_KEY, "left_anti"), notes["last_id"]).select(*CATALOG_KEY, "id")
    anew = cat.apply_batch(first.join(keys, CATALOG_KEY, "left_semi"), merged, None, new_ids=known.unionByName(fresh))
    rows = current.join(keys, CATALOG_KEY, "left_anti").select(anew.columns).unionByName(anew)
    table.commit(rows, table.version()["number"] + 1, touched,
                 notes=lambda rows: {"last_id": max(notes["last_id"], cat.max_id(rows)), "runs": notes["runs"] | late})
