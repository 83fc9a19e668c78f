"""Extension points: user code per stored page, and ordered user stages over offers."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PageFn = Callable[[dict], Iterable[dict]]
Stage = Callable[[DataFrame], DataFrame]


def custom_extractor(pages: DataFrame, fn: PageFn, schema: T.StructType,
                     columns: tuple[str, ...] = ("page_id", "site", "kind", "url", "body")) -> DataFrame:
    """Run ``fn`` on every page (a dict of ``columns``); each call yields any number of
    records matching ``schema``.  Pages move to Python in Arrow batches, one partition at a
    time, so the work is spread like any other scan."""
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [rec for page in pdf.to_dict("records") for rec in fn(page)]
            if out:
                yield pd.DataFrame.from_records(out, columns=names)

    return pages.select(*columns).mapInPandas(run, schema)


_IMG = re.compile(r"""<img\b[^>]*?\bsrc\s*=\s*["']([^"']+)["']""", re.I)

IMAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("image", T.StringType()),
])


def page_images(page: dict) -> Iterator[dict]:
    """Example page hook: every non-inline image source of an HTML page, in page order."""
    body = page.get("body") or ""
    pos = 0
    for m in _IMG.finditer(body):
        src = m.group(1).strip()
        if src and not src.startswith("data:"):
            yield {"page_id": page["page_id"], "site": page["site"], "pos": pos, "image": src}
            pos += 1


def apply_stages(offers: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply user stages in order; each may change columns or drop rows."""
    return functools.reduce(lambda df, stage: df.transform(stage), stages, offers)


def keep_valid(offers: DataFrame) -> DataFrame:
    from offerforge.operators.quality import kept_offers
    return kept_offers(offers)


def tidy_titles(offers: DataFrame) -> DataFrame:
    from offerforge.functions.text import normalize_space
    return offers.withColumn("title", normalize_space(F.col("title")))


def drop_imageless(offers: DataFrame) -> DataFrame:
    return offers.filter(F.size(F.coalesce("images", F.array())) > 0)


DEFAULT_STAGES: list[Stage] = [keep_valid, tidy_titles, drop_imageless]
