"""What quality filters remove, alone and together, in every order that they can run in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerforge.llm.tasks import groups

#: The text filters by letter, each with what makes a document fail.
TEXT_FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 distinct words per 100 words",
    "C": "more than 10 letters A to Z per 100 characters",
    "D": "any of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}


def failed_text_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with a boolean column for each of ``TEXT_FILTERS``: true where it fails.

    Words are runs of characters other than space and the ASCII controls 9 to 13, compared with
    their case.  A null text counts as empty.  Texts are compared by their SHA-256.  Rows that
    repeat an id and its text are no copies of each other; a null id counts as the smallest.
    Columns named like a filter are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, *TEXT_FILTERS)]
    rows = docs.select(*others, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split(F.translate("_text", "\t\n\x0b\x0c\r", " " * 5), " "), ""))
    upper = F.length("_text") - F.length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rows = rows.select(
        *others, F.xxhash64(F.col(id_col).isNull(), id_col).alias("_key"), F.unhex(F.sha2("_text", 256)).alias("_digest"),
        (F.size("_words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < 80 * F.size("_words")).alias("B"),
        (100 * upper > 10 * F.length("_text")).alias("C"),
        F.col("_text").rlike(r"[#$%&*|]").alias("D"))
    # joined on text and id together: a text that a third of all rows share is then no hot key
    first = rows.groupBy("_digest").agg(F.min(F.struct(F.col(id_col), "_key")).alias("_first")).select("_digest", "_first._key", F.lit(False).alias("E"))
    return rows.join(first, ["_digest", "_key"], "left").select(*others, "A", "B", "C", "D", F.coalesce("E", F.lit(True)).alias("E"))


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 1, at which each order of filters removes a document with each mask.

    Bit i of a mask says that filter i fails it; a row of ``orders`` lists the filters as they
    run.  This is the min-plus product of the masks (0 where a filter fails, else too large to
    matter) and the filters' places in the orders.  One more than the number of filters means
    never.
    """
    filters = orders.shape[1]
    places = np.argsort(orders, axis=1) + 1
    passed = np.where(masks[:, None] >> np.arange(filters) & 1, 0, filters + 1)
    return np.minimum((passed[:, None, :] + places[None, :, :]).min(axis=2), filters + 1)


def audit(flags: DataFrame, filters: list[str], part_col: str = "part", losses: Iterable[str] = ()) -> DataFrame:
    """For each part, each order of ``filters`` and each step of it: what the filter there does.

    ``flags`` has one row per document, with a boolean column for each filter (true: it fails;
    null: it doesn't).  Documents are first counted by part and by the set of filters that they
    fail, so each part is a few numbers however many documents it has.

    Gives ``part``, ``filter_order`` (names joined), ``step`` (from 1) and the counts ``kept``
    (after the step), ``removed`` (by it), ``redundant`` (failing its filter, but removed
    earlier), ``unique_fails`` (failing no other filter), ``<loss>_lost`` (removed here and true
    in that boolean column) for each of ``losses``, and ``shapley``: what the filter removes,
    summed over all orders.  A null part is the empty string.  No documents give no rows.  The
    number of orders is the factorial of the number of filters, so seven filters are the most.
    """
    losses = list(losses)
    if not 0 < len(filters) <= 7:
        raise ValueError("an audit takes one to seven filters")
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[i] for i in order) for order in orders]
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counted = flags.groupBy(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.cast("bigint").alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), *(F.count_if(F.col(c)).alias(f"{c}_lost") for c in losses))
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in losses), "shapley"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["part"]):
            masks = group["mask"].to_numpy()
            weights = np.stack([group[c].to_numpy() for c in ("documents", *(f"{c}_lost" for c in losses))], axis=1)
            lost = np.zeros((len(orders), len(filters) + 1, weights.shape[1]), np.int64)
            steps = removal_steps(masks, orders)
            np.add.at(lost, (np.arange(len(orders))[None, :], steps - 1), weights[:, None, :])
            lost = lost[:, :-1]
            removed = lost[:, :, 0]
            fails = np.array([weights[masks >> i & 1 == 1, 0].sum() for i in range(len(filters))])
            alone = np.array([weights[masks == 1 << i, 0].sum() for i in range(len(filters))])
            shapley = np.bincount(orders.ravel(), removed.ravel(), len(filters)).astype(np.int64)
            values = [weights[:, 0].sum() - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders],
                      *(lost[:, :, i + 1] for i in range(len(losses))), shapley[orders]]
            n = orders.size
            yield pa.RecordBatch.from_arrays(
                [pa.array([group["part"][0].as_py()] * n, pa.string()), pa.array(np.repeat(names, len(filters)).tolist(), pa.string()),
                 pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32()), *(pa.array(v.ravel(), pa.int64()) for v in values)],
                ["part", "filter_order", "step", *counts])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counts)
    return counted.repartition("part").sortWithinPartitions("part").mapInArrow(run, schema)
