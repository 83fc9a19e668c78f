"""Phones across shops, retired products and price records, compared with plain Python over the offers."""

import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerforge.operators import catalog as cat
from offerforge.operators import phones
from offerforge.operators.history import dedupe_offers
from offerforge.operators.quality import kept_offers
from offerforge.plans import jobs
from offerforge.schemas import OFFERS
from offerforge.sources.sinks import write_and_read
from offerforge.sources.tables import read_table
from offerforge.streaming.jobs import stream_record_lows

from .helpers import norm, spark_rows


def form(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().split())


def order(o):
    return o.fetched_at, o.page_id, o.pos


def latest(offers):
    out = {}
    for o in sorted(offers, key=order):
        out[o.domain, o.link] = o
    return list(out.values())


@pytest.fixture(scope="module")
def kept(spark, sf001):
    return write_and_read(kept_offers(jobs.all_site_offers(spark, sf001)), tempfile.mkdtemp(prefix="offerforge-kept-") + "/offers")


@pytest.fixture(scope="module")
def rows(kept):
    return kept.collect()


def test_compare_shops(kept, rows):
    groups = defaultdict(list)
    for o in latest(rows):
        if form(o.title):
            groups[form(o.title)].append(o)
    expected = []
    for model, offers in groups.items():
        best = min(offers, key=lambda o: (o.price, o.domain, o.link))
        expected.append((model, len({o.domain for o in offers}), len(offers), best.price, max(o.price for o in offers), best.domain, best.link, best.fetched_at))
    assert spark_rows(phones.compare_shops(kept)) == sorted((tuple(map(norm, r)) for r in expected), key=repr)


def states(o):
    out = [(s.key, s.value) for s in o.specs if s.key is not None]
    plain = [s.value for s in o.specs if s.key is None]
    if o.site in ("newsshop", "bazaro"):
        out += [t.split(":", 1) for t in plain if t and ":" in t]
    if o.site in ("daymart", "cellhub", "kimdien", "minhan"):
        out += zip(plain[::2], plain[1::2], strict=False)
    return {(form(a), form(v)) for a, v in out if form(a) and form(v)}


def sheets(offers):
    said = defaultdict(lambda: defaultdict(set))
    for o in latest([o for o in offers if o.specs]):
        for attribute, value in states(o) if form(o.title) else ():
            said[form(o.title), attribute][value].add(o.domain)
    out = []
    for (model, attribute), values in said.items():
        best = min(values, key=lambda v: (-len(values[v]), v))
        out.append((model, attribute, best, len(values[best]), len(set().union(*values.values())), len(values)))
    return sorted(out, key=repr)


def made_up_offers(spark):
    """Offers invented for these tests: odd titles, specifications and brands."""
    odd = [
        ("newsshop", "a", "Lumo  X9", None, [(None, "Pin: 5000: mAh"), (None, "no colon"), (None, ": 3"), (None, None)]),
        ("minhan", "b", "LUMO x9 ", "", [(None, "Pin"), (None, "5000: mAh"), (None, "RAM")]),
        ("phonebay", "c", "lumo x9", "  ", [("Pin", "4000 mAh"), ("RAM", None), (None, "flat")]),
        ("phonebay", "d", "  ", None, [("Pin", "1")]),
        ("phonebay", "e", None, None, []),
        ("phonebay", "f", unicodedata.normalize("NFD", "Điện thoại Café+ 3 (Lumo)"), None, None),
        ("phonebay", "g", "Lumos 4 café", None, None),
        ("phonebay", "h", "x", "LUMO", None),
        ("phonebay", "i", "café+ café", "CAFÉ", None),
    ]
    rows = []
    for i, (site, link, title, brand, specs) in enumerate(odd):
        row = dict.fromkeys(OFFERS.fieldNames()) | {"page_id": i, "pos": 0, "site": site, "domain": site, "link": link, "title": title, "brand": brand, "specs": specs}
        rows.append(tuple(row[c] for c in OFFERS.fieldNames()))
    return spark.createDataFrame(rows, OFFERS)


def test_spec_sheets(spark, kept, rows):
    assert spark_rows(phones.spec_sheets(kept)) == sheets(rows)
    made = made_up_offers(spark).withColumn("fetched_at", F.current_timestamp())
    got = spark_rows(phones.spec_sheets(made))
    assert got == sheets(made.collect())
    assert ("lumo x9", "pin", "5000: mah", 2, 3, 2) in got


def test_brands_from_titles(spark, sf001, kept):
    made = made_up_offers(spark)
    categories = spark.createDataFrame([("Lumo",), (" ",), (None,)], "brand string")
    stated = made.select("brand").unionByName(spark.createDataFrame([("Café+",), ("x",)], "brand string"))
    filled = {r.link: (r.brand, r.source) for r in phones.fill_brands(made, phones.known_brands(stated, categories)).collect()}
    assert filled == {"a": ("Lumo", "title"), "b": ("Lumo", "title"), "c": ("Lumo", "title"), "d": (None, None), "e": (None, None),
                      "f": ("Café+", "title"), "g": ("CAFÉ", "title"), "h": ("LUMO", "offer"), "i": ("CAFÉ", "offer")}
    offers = dedupe_offers(kept).collect()
    terms = [r.name for r in read_table(spark, sf001, "shop_terms").collect() if r.kind == "category" and r.parent_id == 15]
    others = [o.brand for o in offers] + [r.brand for r in read_table(spark, sf001, "catalog_rows").collect()]
    known = {}
    for rank, names in ((0, terms), (1, others)):
        for name in names:
            if form(name):
                known[form(name)] = min(known.get(form(name), (2, "")), (rank, name))
    expected = []
    for o in offers:
        brand, source = (o.brand, "offer") if form(o.brand) else (None, None)
        if source is None:
            hits = [(-len(b), m.start(), spelled[1]) for b, spelled in known.items()
                    if (m := re.search(rf"(?<![^\W_]){re.escape(b)}(?![^\W_])", form(o.title)))]
            brand, source = (min(hits)[2], "title") if hits else (None, None)
        expected.append((o.page_id, o.pos, o.site, o.link, o.title, brand, source))
    assert spark_rows(jobs.fill_brands(spark, sf001)) == sorted(expected, key=repr)


def test_products_whose_page_is_gone(spark):
    # made up for this test
    catalog = spark.sql("""SELECT id, 1 AS category_id, domain, link, CAST(1 AS TINYINT) AS status, TIMESTAMP'2026-10-01' AS updated_at FROM VALUES
        (1L, 'p', 'https://p.example/a?b=1&a=2'), (2L, 'p', 'https://p.example/a?b=1&a=2'), (3L, 'p', 'https://p.example/back'),
        (4L, 'giaonhanh.example', 'https://www.giaonhanh.example/x-1.html'), (5L, 'shopvui.example', 'https://shopvui.example/a-i.1.2-i.30.40'),
        (6L, 'p', 'https://p.example/down') AS t(id, domain, link)""")
    pages = spark.sql("""SELECT url, status, CAST(at AS TIMESTAMP) AS fetched_at FROM VALUES
        ('HTTPS://P.example/a?a=2&b=1#x', 404, '2026-10-03'), ('https://p.example/a?a=2&b=1', 410, '2026-10-02'), ('https://p.example/a?a=2&b=1', 404, '2026-09-01'),
        ('https://p.example/back', 404, '2026-09-30'), ('https://api.giaonhanh.example/product/x-1/detail/', 404, '2026-10-05'),
        ('https://shopvui.example/api/v2/item/get?itemid=40&shopid=30', 410, '2026-10-06'), ('https://p.example/down', 503, '2026-10-07'),
        ('https://p.example/down', 404, NULL) AS t(url, status, at)""")
    got = {r.id: (r.status, r.gone_since and r.gone_since.day) for r in cat.retire_products(catalog, pages.unionAll(pages)).collect()}
    assert got == {1: (0, 2), 2: (0, 2), 3: (1, None), 4: (0, 5), 5: (0, 6), 6: (1, None)}


def test_price_records_of_a_stream(spark, sf001, rows):
    products = defaultdict(list)
    for o in rows:
        products[o.domain, o.link].append(o)
    expected = []
    for (domain, link), offers in products.items():
        last, low, high = max(offers, key=order), min(o.price for o in offers), max(o.price for o in offers)
        expected.append((domain, link, last.price, last.fetched_at, low, high, min(o.fetched_at for o in offers if o.price == low), last.price == low < high))
    expected = sorted((tuple(map(norm, r)) for r in expected), key=repr)
    folder, work = (tempfile.mkdtemp(prefix="offerforge-lows-") for _ in range(2))
    pages = read_table(spark, sf001, "shop_pages").orderBy(F.xxhash64("page_id"))
    pages.where("page_id % 3 > 0").coalesce(2).write.parquet(f"{folder}/shop_pages-1.parquet")
    stream_record_lows(spark, folder, work)
    pages.where("page_id % 3 < 2").coalesce(1).write.parquet(f"{folder}/shop_pages-2.parquet")  # some of them again
    assert spark_rows(stream_record_lows(spark, folder, work)) == expected
