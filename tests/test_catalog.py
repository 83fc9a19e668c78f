"""Dedupe, history collapse, id numbering and the catalog upsert on small built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators.history import collapse_history, dedupe_offers
from offerforge.operators.ids import number_rows
from offerforge.schemas import OFFERS

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def offer(page_id, minutes, link, price, run=20261001, site="phonebay", title="t", pos=0, stock=None):
    return (page_id, pos, site, run, T0 + dt.timedelta(minutes=minutes), 1, "phonebay.example", link, title, None,
            str(price), None if price is None else Decimal(price), None, [], [], [], None, site, None, None, stock,
            None)


def test_dedupe_keeps_lowest_ord_even_for_a_hot_link(spark):
    rows = [offer(100 + i, 50 - i % 50, "hot", 1000 + i) for i in range(300)]  # one link, many fetches
    rows += [offer(1, 5, "other", 7), offer(2, 5, "other", 8, run=20261002)]
    out = dedupe_offers(spark.createDataFrame(rows, OFFERS)).collect()
    hot = [r for r in out if r.link == "hot"]
    assert len(hot) == 1
    best = min(rows[:300], key=lambda r: (r[4], r[0], r[1]))
    assert hot[0].page_id == best[0]
    assert sorted(r.run_id for r in out if r.link == "other") == [20261001, 20261002]


def test_collapse_first_and_last(spark):
    rows = [offer(1, 10, "a", 100, title="first"), offer(2, 30, "a", None, title="last", stock=True),
            offer(3, 20, "a", 200, title="mid")]
    (h,) = collapse_history(spark.createDataFrame(rows, OFFERS)).collect()
    assert (h.title, h.price, h.in_stock, h.sightings) == ("first", None, True, 3)
    assert h.created_at == T0 + dt.timedelta(minutes=10) and h.updated_at == T0 + dt.timedelta(minutes=30)
    assert (h.first_ord.page_id, h.last_ord.page_id) == (1, 2)


def test_number_rows_is_a_global_order(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(997)], "k string").repartition(7)
    got = {r.k: r.id for r in number_rows(df, ["k"], F.lit(41), "id", partitions=5).collect()}
    assert got == {f"k{i:04d}": 42 + i for i in range(997)}


def _catalog(spark):
    rows = [(5, 1, "phonebay.example", "a", "old a", Decimal(1), None, True, 1, T0, T0),
            (9, 1, "phonebay.example", "a", "dup a", Decimal(2), None, None, 1, T0, T0),
            (7, 1, "phonebay.example", "b", "old b", Decimal(3), None, False, 1, T0, T0)]
    return spark.createDataFrame(rows, cat.CATALOG_OUT)


def test_upsert_updates_smallest_id_and_numbers_new_keys(spark):
    catalog = _catalog(spark)
    offers = spark.createDataFrame([offer(1, 10, "a", 50, title="new title"), offer(2, 20, "a", None, stock=True),
                                    offer(3, 10, "z", 70, title="z"), offer(4, 10, "c", 80, title="c")], OFFERS)
    out = {r.id: r for r in cat.upsert_offers(catalog, offers).collect()}
    assert out[5].price is None and out[5].in_stock is True and out[5].title == "old a"
    assert out[5].updated_at == T0 + dt.timedelta(minutes=20)
    assert out[9].price == Decimal(2) and out[7].price == Decimal(3)
    assert out[10].link == "c" and out[11].link == "z" and out[11].title == "z"
    applied = spark.createDataFrame([tuple(r) for r in out.values()], cat.CATALOG_OUT)
    again = cat.upsert_offers(applied, offers)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))
