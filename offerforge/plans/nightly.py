"""Every night's crawl applied to lasting targets: catalog, link lists and document collection.

The targets lie in one folder that is passed again every night.  What a run produced is written
to new files first; committing the catalog then makes the run count for all targets at once.  A
stop at any point leaves either all of a run or nothing of it, and nothing is ever overwritten:
a site's link list is the one of its newest run with offers, and the collection holds every
applied run's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from offerforge.operators import catalog as cat
from offerforge.operators.history import dedupe_offers, ord_col
from offerforge.operators.offers import union_sites
from offerforge.operators.quality import validate
from offerforge.plans import incremental
from offerforge.schemas import CATALOG_KEY, CATALOG_OUT_COLUMNS, OFFERS
from offerforge.session import join_path, new_work_dir
from offerforge.sources import sinks
from offerforge.sources.buckets import BucketTable
from offerforge.sources.tables import read_pages, read_table

REJECTS = StructType([*OFFERS.fields, StructField("reason", StringType())])


class Targets:
    """What the nights so far left in a folder."""

    def __init__(self, table: BucketTable):
        self.table, self.spark = table, table.spark

    def _of_runs(self, name: str, schema: StructType) -> DataFrame:
        """The rows of all applied runs; a run that was read again counts as it was read last."""
        steps: dict[str, list[int]] = {}
        for run, (_, _, effects) in self.table.version()["notes"]["runs"].items():
            steps.setdefault(effects.removesuffix("/effects"), []).append(int(run))
        rows = self.spark.createDataFrame([], schema)
        for step, runs in sorted(steps.items()):
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(join_path(step, name)).where(F.col("run_id").isin(runs)))
        return rows

    def catalog(self) -> DataFrame:
        return self.table.read().select(*CATALOG_OUT_COLUMNS)

    def documents(self) -> DataFrame:
        """Every kept offer of every applied run, whole."""
        return self._of_runs("documents", OFFERS)

    def rejects(self) -> DataFrame:
        """Every rejected offer of every applied run, with its reason."""
        return self._of_runs("rejects", REJECTS)

    def link_lists(self) -> DataFrame:
        """The current link list of each site: (site, link)."""
        links = self.documents().select("site", "run_id", "link")
        newest = links.groupBy("site").agg(F.max("run_id").alias("run_id"))
        return links.join(F.broadcast(newest), ["site", "run_id"]).select("site", "link")  # a row for each site


def apply_nights(spark: SparkSession, folder: str, work: str, runs_at_once: int = 64, stop_after: int | None = None,
                 buckets: int | None = None) -> Targets:
    """Bring the targets in ``work`` up to date with the stored pages of ``folder``.

    On a usual night this is one new run.  Of a backlog, ``runs_at_once`` runs are read together
    and committed as their net effect, which equals applying them one after the other.  Pages that
    came late for an applied run change the targets as if they had come in time, but ids given
    once stay.  ``stop_after`` ends the call after so many commits.
    """
    table = incremental.open_catalog(spark, folder, work, buckets)
    contents = incremental.run_contents(read_table(spark, folder, "shop_pages"))
    late, new = incremental.runs_to_apply(table, contents)
    parts = [(late[at:at + runs_at_once], True) for at in range(0, len(late), runs_at_once)]
    parts += [(new[at:at + runs_at_once], False) for at in range(0, len(new), runs_at_once)]
    for runs, again in parts[:stop_after]:
        step = join_path(work, f"step-{uuid.uuid4().hex[:12]}")
        pages = read_pages(spark, folder).where(F.col("run_id").isin([int(r) for r in runs]))
        checked = validate(sinks.write_and_read(union_sites(pages), join_path(step, "offers")))
        sinks.write_table(checked.where("reason IS NOT NULL"), join_path(step, "rejects"))
        kept = sinks.write_and_read(dedupe_offers(checked.where("reason IS NULL").drop("reason")), join_path(step, "documents"))
        effects = sinks.write_and_read(incremental.run_histories(kept), join_path(step, "effects"), ["run_id"])
        applied = {run: [*contents[run], join_path(step, "effects")] for run in runs}
        if again:
            incremental.apply_late_pages(table, effects, applied)
            continue
        version = table.version()
        notes, touched = version["notes"], table.touched(effects)
        current = table.read(touched)
        ids = incremental.new_ids(effects, current, notes["last_id"]).checkpoint()
        last_id = ids.agg(F.max("id")).first()[0] or notes["last_id"]
        after = {"last_id": last_id, "runs": notes["runs"] | applied}
        table.commit(cat.apply_batch(current, incremental.merge_runs(effects), None, new_ids=ids), version["number"] + 1, touched,
                     notes=lambda rows, after=after: after)
    return Targets(table)


def night_changes(runs: DataFrame, documents: DataFrame, stored: DataFrame) -> DataFrame:
    """What each run changed per site, from all documents and the catalog before the first run.

    ``runs`` has the (run_id, site) to report.  A key's runs are put in order after its offers of
    a run became one row, so a product that is fetched all the time is no hot task.
    """
    o = ord_col()
    seen = documents.groupBy(*CATALOG_KEY, "run_id").agg(F.max(F.struct(o.alias("ord"), F.col("price"))).alias("last"), F.collect_list("site").alias("sites"))
    first = stored.groupBy(*CATALOG_KEY).agg(F.min_by(F.struct("price"), "id").alias("stored"))
    in_order = Window.partitionBy(*CATALOG_KEY).orderBy("run_id")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    steps = seen.join(first, CATALOG_KEY, "left").select(
        "run_id", "sites", "stored", before.alias("before"), after.alias("after"))
    known = F.col("before").isNotNull() | F.col("stored").isNotNull()
    price = F.when(F.col("before").isNotNull(), F.col("before.price")).otherwise(F.col("stored.price"))
    steps = steps.select("run_id", F.explode("sites").alias("site"), known.alias("known"), (known & ~price.eqNullSafe(F.col("after.price"))).alias("repriced"))
    counts = steps.groupBy("run_id", "site").agg(F.count_if(~F.col("known")).alias("inserted"), F.count_if("known").alias("updated"),
                                                 F.count_if("repriced").alias("repriced"), F.count(F.lit(1)).alias("offers"))
    so_far = Window.partitionBy("site").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    none = F.lit(0).cast("bigint")
    return runs.join(counts, ["run_id", "site"], "left").select(
        "run_id", "site", *(F.coalesce(c, none).alias(c) for c in ("inserted", "updated", "repriced")),
        F.coalesce(F.last("offers", ignorenulls=True).over(so_far), none).alias("listed"),
        F.coalesce(F.sum("offers").over(so_far), none).alias("documents"))


def run_nightly(spark: SparkSession, folder: str, work: str | None = None, **options) -> DataFrame:
    """Apply every run that ``work`` lacks and report per run and site what it changed.

    ``inserted`` and ``updated`` count the site's offers whose product was missing from or present in
    the catalog before the run, ``repriced`` those whose price there it changed; ``listed`` and
    ``documents`` are the sizes of the site's link list and document collection after it.
    ``options`` go to :func:`apply_nights`.
    """
    targets = apply_nights(spark, folder, work or new_work_dir(spark, "run_nightly"), **options)
    applied = [int(run) for run in targets.table.version()["notes"]["runs"]]
    runs = read_table(spark, folder, "shop_pages").where(F.col("run_id").isin(applied)).select("run_id", "site").distinct()
    return night_changes(runs, targets.documents(), targets.table.read(number=0))
