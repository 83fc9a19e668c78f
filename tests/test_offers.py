"""Site extractors on small invented pages (markup in each shop's layout)."""

import datetime as dt
import json
from decimal import Decimal

from offerforge.operators.offers import extract_offers, union_sites
from offerforge.schemas import PAGES

T0 = dt.datetime(2026, 9, 1, 1, 0, 0)

# Invented product page in the phonebay layout: unclosed tags, an entity, a row without value.
PHONEBAY = """<html><head><meta name="description" content=" Điện thoại mẫu "></head><body>
<h1 class="fs-dttname">Phone A &amp; case <span>(No.1)</span></h1>
<div class="fs-pr-box x"><p class="fs-dtprice y">12.990.000₫ <del>13.990.000₫</del></p></div>
<div class="fs-dticolor fs-dticolor-img"><ul><li><span title="Đen"></span></li></ul></div>
<div class="easyzoom"><a href="https://img.example.com/1.jpg"><img src=t.jpg></a></div>
<div class="fs-tsright"><ul>
<li><label>RAM</label><span>4 GB</span></li>
<li><label>No value</label></li>
<li><label>Pin</label><span> 3000 mAh </span></li>
</ul></div></body></html>"""

BAZARO_LISTING = ("<html><body><script>window.pageData=" + json.dumps({"mods": {"listItems": [
    {"name": " Phone B ", "description": ["x", "y"], "price": "2990000.00", "originalPrice": None,
     "productUrl": "//www.bazaro.example/products/b.html", "thumbs": [{"image": "i1"}], "brandName": "Lumo",
     "sellerName": "S", "ratingScore": "", "location": "L", "inStock": True, "icons": {"alias": "Mall"}},
    {"name": "Phone C", "description": [], "price": 10, "originalPrice": 12, "productUrl": "//www.bazaro.example/c.html",
     "thumbs": [], "brandName": None, "sellerName": None, "ratingScore": "4.5", "location": None, "inStock": False,
     "icons": []}]}}, ensure_ascii=False) + ";</script></body></html>")

GIAONHANH = json.dumps({"result": {"data": {
    "name": " G ", "short_description": " d ", "final_price": "2990000.00", "cat_path": "g-1.html",
    "media": [{"type": "image", "image": "m1"}, {"type": "video", "image": "v"}],
    "attribute": [{"value": [{"name": "Đỏ"}]}],
    "description": "<div class=\"attrs-block\"><ul><li><strong>RAM</strong><span> 4 GB </span></li>"
                   "<li><strong>.</strong><span>.</span></li><li><strong>Pin</strong><span>5000</span></li></ul></div>"}}})

SHOPVUI_API = json.dumps({"item": {"itemid": 7, "shopid": 9, "name": "Điện thoại X", "description": "d", "price": 100,
                                   "images": ["abc"], "models": [{"name": "Đen", "price": 101}],
                                   "attributes": [{"name": "RAM", "value": "4 GB"}]}})


def _pages(spark, rows):
    full = [(pid, 20260901, site, kind, url, status, T0 + dt.timedelta(seconds=pid), "text/html", None, body)
            for pid, site, kind, url, status, body in rows]
    return spark.createDataFrame(full, PAGES)


def test_phonebay_fields(spark):
    pages = _pages(spark, [(1, "phonebay", "detail", "https://phonebay.example/p1", 200, PHONEBAY)])
    (o,) = extract_offers(pages, ["phonebay"]).collect()
    assert o.title == "Phone A & case"
    assert o.description == "Điện thoại mẫu"
    assert o.price == Decimal("12990000.00") and o.price_raw == "12.990.000₫"
    assert [v.name for v in o.variants] == ["Đen"]
    assert o.images == ["https://img.example.com/1.jpg"]
    assert [(s.key, s.value) for s in o.specs] == [("RAM", "4 GB"), ("Pin", "3000 mAh")]
    assert o.old_price is None and o.domain == "phonebay.example" and o.shop == "phonebay" and o.pos == 0


def test_fields_not_asked_for_run_no_selectors(spark):
    pages = _pages(spark, [(1, "phonebay", "detail", "https://phonebay.example/p1", 200, PHONEBAY),
                           (5, "bazaro", "listing", "https://www.bazaro.example/l?page=2", 200, BAZARO_LISTING),
                           (6, "giaonhanh", "detail", "https://api.giaonhanh.example/product/g-1/detail/", 200, GIAONHANH)])
    whole = extract_offers(pages)
    few = extract_offers(pages, fields=("link", "price"))
    assert few.columns == ["page_id", "pos", "site", "run_id", "fetched_at", "link", "price"]
    assert sorted(few.collect()) == sorted(whole.select(few.columns).collect()) and few.count() == 4
    plans = [extract_offers(pages, ["phonebay"], fields=fields)._jdf.queryExecution().optimizedPlan().toString()
             for fields in (None, ("link", "price"))]
    for selector, runs in {"fs-dtprice": [True, True], "easyzoom": [True, False], "fs-tsright": [True, False]}.items():
        assert [selector in plan for plan in plans] == runs


def test_price_gate_and_status_drop_pages(spark):
    bad = PHONEBAY.replace("12.990.000₫ <del>", "Liên hệ <del>")
    pages = _pages(spark, [(1, "phonebay", "detail", "u1", 200, bad), (2, "phonebay", "detail", "u2", 404, PHONEBAY),
                           (3, "phonebay", "listing", "u3", 200, PHONEBAY)])
    assert extract_offers(pages, ["phonebay"]).count() == 0


def test_bazaro_listing_fills_every_field(spark):
    pages = _pages(spark, [(5, "bazaro", "listing", "https://www.bazaro.example/l?page=2", 200, BAZARO_LISTING)])
    rows = sorted(extract_offers(pages, ["bazaro_listing"]).collect(), key=lambda r: r.pos)
    a, b = rows
    assert (a.pos, a.title, a.description, a.price_raw, a.price) == (0, "Phone B", "x y", "2990000.00",
                                                                     Decimal("2990000.00"))
    assert a.old_price == Decimal("0") and a.link == "https://www.bazaro.example/products/b.html"
    assert (a.rating, a.in_stock, a.shipping, a.brand, a.images) == (None, True, "Mall", "Lumo", ["i1"])
    assert (b.pos, b.old_price, b.rating, b.shipping, b.in_stock) == (1, Decimal("12"), 4.5, None, False)
    assert a.variants == [] and a.specs == []


def test_json_extractors(spark):
    pages = _pages(spark, [
        (6, "giaonhanh", "detail", "https://api.giaonhanh.example/product/g-1/detail/", 200, GIAONHANH),
        (7, "shopvui", "detail", "https://shopvui.example/api/v2/item/get?itemid=7&shopid=9", 200, SHOPVUI_API),
        (8, "giaonhanh", "detail", "https://api.giaonhanh.example/product/bad/detail/", 200, '{"result": {"da'),
    ])
    rows = {r.site: r for r in union_sites(pages).collect()}
    g, s = rows["giaonhanh"], rows["shopvui"]
    assert (g.title, g.description, g.price, g.link) == ("G", "d", Decimal("2990000.00"),
                                                          "https://www.giaonhanh.example/g-1.html")
    assert g.images == ["m1"] and [v.name for v in g.variants] == ["Đỏ"]
    assert [(x.key, x.value) for x in g.specs] == [("RAM", "4 GB")]
    assert s.link == "https://shopvui.example/Điện thoại X-i.9.7"
    assert s.images == ["https://cf.shopvui.example/file/abc"]
    assert [(v.name, v.price) for v in s.variants] == [("Đen", Decimal("101"))]
    assert len(rows) == 2


def test_copies_of_a_page_give_one_offer(spark):
    row = (1, "phonebay", "detail", "https://phonebay.example/p1", 200, PHONEBAY)
    assert union_sites(_pages(spark, [row, row])).count() == 1
