"""Properties of the catalog merge: idempotent, and independent of how offers are batched."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from offerforge.operators import catalog as cat
from offerforge.operators.history import collapse_history
from offerforge.schemas import OFFERS

T0 = dt.datetime(2026, 11, 1)
COLS = ["category_id", "domain", "link", "title", "price", "old_price", "in_stock", "created_at", "updated_at"]

offer_st = st.tuples(
    st.integers(1, 40),              # page id
    st.integers(0, 50),              # minutes after T0
    st.sampled_from(["a", "b", "c", "A", "a?x=1"]),  # link (case and query count)
    st.one_of(st.none(), st.integers(1, 9)),         # price
    st.sampled_from([None, True, False]),
)


def _offers(spark, rows):
    data = [(pid, 0, "s", 1, T0 + dt.timedelta(minutes=m), 1, "shop.example", link, f"t{pid}", None, None,
             None if p is None else Decimal(p), None, [], [], [], None, None, None, None, stock, None)
            for pid, m, link, p, stock in rows]
    return spark.createDataFrame(data, OFFERS).dropDuplicates(["page_id", "pos"])


def _stored(spark):
    return spark.createDataFrame([(3, 1, "shop.example", "a", "stored", Decimal(5), None, True, 1, T0, T0)],
                                 cat.CATALOG_OUT)


def _rows(df, cols=COLS):
    return sorted(map(tuple, df.select(cols).collect()), key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(offer_st, min_size=1, max_size=12, unique_by=lambda r: r[0]), st.integers(1, 3))
def test_batches_in_any_split_equal_one_batch(spark, rows, parts):
    stored = _stored(spark)
    once = cat.upsert_offers(stored, _offers(spark, rows))
    # apply the same offers in ``parts`` batches, in reverse arrival order, replaying the last one
    current = cat.with_ords(cat.output_rows(stored))
    chunks = [rows[i::parts] for i in range(parts)][::-1]
    for chunk in chunks + chunks[-1:]:
        if not chunk:
            continue
        history = collapse_history(_offers(spark, chunk))
        current = cat.apply_batch(current, history, cat.max_id(current), refresh_first=True)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert _rows(current) == _rows(once)


@settings(max_examples=5, deadline=None)
@given(st.lists(offer_st, min_size=1, max_size=10, unique_by=lambda r: r[0]))
def test_upsert_is_idempotent(spark, rows):
    offers = _offers(spark, rows)
    once = cat.upsert_offers(_stored(spark), offers)
    frozen = spark.createDataFrame(once.collect(), once.schema)
    twice = cat.upsert_offers(frozen, offers)
    assert _rows(twice, ["id"] + COLS) == _rows(frozen, ["id"] + COLS)
