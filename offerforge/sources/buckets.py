"""Tables kept in buckets by key, of which a change rewrites only the buckets that it touches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from offerforge.session import join_path, list_numbered

#: A new table gets one bucket for so many rows, and no more than MOST_BUCKETS.
ROWS_PER_BUCKET = 500_000
MOST_BUCKETS = 4096


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class BucketTable:
    """A versioned table under ``path``, in buckets by a hash of ``keys``.

    A version is a small file, ``versions/<number>.json``, that names the folder of every
    bucket's rows.  Committing one writes the changed buckets to a new folder and then puts the
    file in place in one step, so readers see the old version or the new one, nothing is
    overwritten, and what an interrupted commit wrote is never read.  A version can carry
    notes, which are committed with it.  One job writes at a time; an object keeps to the latest
    version that it read or committed.

    A series of versions can share one table of changed rows (:meth:`commit_changes`), so that each
    costs no more than its small file; :meth:`settle` then brings the buckets up to date.  Such
    tables name the column ``row`` that tells their rows apart.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], row: str | None = None):
        self.spark, self.path, self.keys, self.row = spark, path, keys, row
        hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path, self._io = hadoop.fs.Path, hadoop.io.IOUtils
        self._latest: dict | None = None
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        folder = self._path(join_path(self.path, "versions"))
        if not self._fs.exists(folder):
            return []
        names = (f.getPath().getName() for f in self._fs.listStatus(folder))
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def version(self, number: int | None = None) -> dict | None:
        """What a version (by default the latest) says, or None when there is none yet."""
        if number is None:
            if self._latest is None and (known := self.versions()):
                self._latest = self.version(known[-1])
            return self._latest
        file = self._fs.open(self._path(join_path(self.path, "versions", f"{number}.json")))
        try:
            return json.loads(bytes(self._io.readFullyToByteArray(file))) | {"number": number}
        finally:
            file.close()

    def read(self, buckets: list[int] | None = None, number: int | None = None) -> DataFrame:
        """The table, or only some of its buckets."""
        version = self.version(number)
        schema = StructType.fromJson(version["schema"])
        folders = [join_path(self.path, folder) for bucket, folder in version["folders"].items() if buckets is None or int(bucket) in buckets]
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if not version.get("changes"):
            return rows
        changes = self._changes(version)
        if buckets is not None:
            changes = changes.where(bucket_of(self.keys, version["buckets"]).isin(buckets))
        latest = changes.groupBy(self.row).agg(F.max_by(F.struct(*schema.names), version["changes"]["step"]).alias("_r")).select("_r.*")
        return rows.join(latest.select(self.row), self.row, "left_anti").select(*schema.names).unionByName(latest)

    def _changes(self, version: dict) -> DataFrame:
        """The changed rows that count in a version and are not in its buckets yet."""
        changes = version["changes"]
        schema = StructType.fromJson(version["schema"]).add(changes["step"], LongType())
        return self.spark.read.schema(schema).parquet(changes["folder"]).where(F.col(changes["step"]) <= changes["last"])

    def touched(self, *rows: DataFrame) -> list[int]:
        """The buckets in which the keys of ``rows`` lie: numbers, at most one for each bucket."""
        buckets = self.version()["buckets"]
        if buckets == 1:
            return [0]
        return sorted({r[0] for df in rows for r in df.select(bucket_of(self.keys, buckets)).distinct().collect()})

    def commit(self, rows: DataFrame, number: int, touched: list[int] | None = None, buckets: int | None = None,
               notes: Callable[[DataFrame], dict] = lambda written: {}) -> None:
        """Version ``number``: ``rows`` take the place of all rows of the ``touched`` buckets.

        The first version takes all rows and fixes the number of buckets.  ``notes`` gets the rows
        as written.  Changes from :meth:`commit_changes` must be settled before.
        """
        before = self.version()
        if before is None:
            rows = rows.checkpoint() if buckets is None else rows
            buckets = buckets or max(1, min(MOST_BUCKETS, -(-rows.count() // ROWS_PER_BUCKET)))
        else:
            buckets = before["buckets"]
        name = f"rows/{number}-{uuid.uuid4().hex[:12]}"
        folder = join_path(self.path, name)
        rows.withColumn("bucket", bucket_of(self.keys, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        kept = {} if before is None else {b: f for b, f in before["folders"].items() if touched is not None and int(b) not in touched}
        made = {str(b): f"{name}/bucket={b}" for b in list_numbered(self.spark, folder, "bucket")}
        written = self.spark.read.schema(rows.schema).parquet(folder) if made else self.spark.createDataFrame([], rows.schema)
        self._put(number, {"buckets": buckets, "schema": rows.schema.jsonValue(), "folders": kept | made, "notes": notes(written)})

    def commit_changes(self, folder: str, step: str, last: int, number: int, notes: dict) -> None:
        """Version ``number``: the rows in ``folder`` whose ``step`` is at most ``last`` take effect.

        They lie there in the table's columns and the whole number ``step``; the latest step of a row counts.
        """
        before = self.version()
        if before.get("changes") and before["changes"]["folder"] != folder:
            raise RuntimeError(f"{self.path} has other changes that are not settled")
        kept = {name: before[name] for name in ("buckets", "schema", "folders")}
        self._put(number, kept | {"changes": {"folder": folder, "step": step, "last": last}, "notes": notes})

    def settle(self) -> None:
        """Write committed changes into their buckets, as a version with the same rows and notes."""
        version = self.version()
        if version.get("changes"):
            touched = self.touched(self._changes(version))
            self.commit(self.read(touched), version["number"] + 1, touched, notes=lambda rows: version["notes"])

    def _put(self, number: int, content: dict) -> None:
        target = self._path(join_path(self.path, "versions", f"{number}.json"))
        draft = self._path(join_path(self.path, "versions", f"draft-{uuid.uuid4().hex[:12]}"))
        file = self._fs.create(draft, False)
        try:
            file.write(bytearray(json.dumps(content).encode()))
        finally:
            file.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"version {number} of {self.path} exists already")
        self._latest = content | {"number": number}
