"""Small helpers for code that runs inside tasks over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs

from pyspark.sql import DataFrame

from offerforge.session import new_work_dir
from offerforge.sources.sinks import write_and_read


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Everything built on the result reads the same rows, also when an executor is lost and a
    task runs again, and the work behind ``df`` runs only once.
    """
    return write_and_read(df, new_work_dir(df.sparkSession, name))


def open_store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a folder's address and the folder's path inside it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most_bytes`` in each (one row at least).

    Python workers stay for later tasks, so memory that Arrow no longer needs goes back at the end.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        per_row = batch.column(column).nbytes / batch.num_rows
        rows = max(1, min(batch.num_rows, int(most_bytes / max(per_row, 1))))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` from batches sorted by them, one table for each run.

    Only the run being read is held, so a task can hold any number of runs.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for at, value in enumerate(values):
            if value != last:
                if at > start:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], value, at
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
