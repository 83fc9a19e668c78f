"""Jobs over a folder of small invented pages, with the values written out."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql.types import StructType

from offerforge import schemas
from offerforge.operators import hooks
from offerforge.operators.offers import extract_offers
from offerforge.plans import jobs

from .test_offers import BAZARO_LISTING, PHONEBAY

T0 = dt.datetime(2026, 9, 1, 1, 0, 0)


def html(body, head=""):
    return f"<html><head>{head}</head><body>{body}</body></html>"


# Pages made up for these tests, in each shop's markup: (site, kind, url, status, body)
PAGES = {
    1: ("hoangphat", "listing", "https://hoangphat.example/dt", 200, html(
        "<div class='mosaic-block'><a href='/a'>A</a><a href=' /b '>B</a></div><div class='mosaic-block'><a href='//m.hoangphat.example/a'>A</a></div>"
        "<div class='paging'><a class='current' href='?p=1'>1</a><a href='/dt?p=2'>2</a><a href='/dt?p=3'>3</a></div>")),
    2: ("phonebay", "listing", "https://phonebay.example/dt?x=1", 200, html(
        "<div class='fs-lpil'><a class='fs-lpil-img' href='https://phonebay.example/p1'>1</a><a href='/other'>no</a></div>"
        "<div class='f-cmtpaging'><ul><li class='active'><a data-page='1'>1</a></li><li><a data-page='2'>2</a></li></ul></div>")),
    3: ("phonebay", "listing", "https://phonebay.example/dt?trang=4&x=1", 200, html(
        "<div class='f-cmtpaging'><ul><li class='active'><a data-page='4'>4</a></li><li><a data-page='5'>5</a></li></ul></div>")),
    4: ("cellhub", "listing", "https://cellhub.example/dt", 200, html("", "<link rel='next' href='/dt?p=2'>")),
    5: ("cellhub", "detail", "https://cellhub.example/p", 200, html("<div class='linked'><div><a href='/p-128gb'>x</a><a href='/q'>y</a></div></div>")),
    6: ("cellhub", "detail", "https://cellhub.example/q", 200, html("<div class='linked'><div><a href='/q'>itself</a></div></div>")),
    7: ("phonebay", "detail", "https://phonebay.example/p1", 200, PHONEBAY),
    8: ("phonebay", "detail", "https://phonebay.example/p9", 404, "<html></html>"),
    9: ("bazaro", "listing", "https://www.bazaro.example/phones?page=1", 200, BAZARO_LISTING),
    10: ("bazaro", "listing", "https://www.bazaro.example/phones?page=2", 200, html("<script>window.pageData={\"mods\": {\"list</script>")),
    11: ("giaonhanh", "listing", "https://api.giaonhanh.example/l?p=1", 200, json.dumps({"result": {"data": [], "meta_data": {"total_page": 1}}})),
    12: ("shopvui", "listing", "https://shopvui.example/api/v2/search_items/?newest=0", 200, json.dumps({"items": [{"itemid": 1, "shopid": 2}, {"itemid": 3, "shopid": 2}]})),
    13: ("nhanghi", "detail", "https://www.nhanghi.example/rooms/7", 200, html(
        "<div itemprop='name'><div><h1><span>Room 7</span></h1></div></div><div class='_doc79r'>500.000₫</div><meta itemprop='ratingValue' content='4.8'>"
        "<div class='_iq8x9is'><span>Clean</span><div><span><i aria-label='4 of 5'></i></span></div></div>"
        "<div class='_iq8x9is'><span>Quiet</span><div><span><i aria-label='3 of 5'></i></span></div></div>"
        "<div class='_iq8x9is'><span>Clean</span><div><span><i aria-label='5 of 5'></i></span></div></div>"
        "<div class='_6z3til'><p class='_czm8crp'><span>Near the lake</span></p></div>")),
    14: ("nhanghi", "detail", "https://www.nhanghi.example/rooms/7/reviews?page=10", 200, html(
        "<div id='reviews'><section><div></div><div><p style='margin-top: 16px;'><div><b dir='ltr'>last</b></div></p></div></section></div>")),
    15: ("nhanghi", "detail", "https://www.nhanghi.example/rooms/7/reviews?page=2", 200, html(
        "<div id='reviews'><section><div></div><div><div style='margin-top: 16px;'><div><b dir='ltr'>good</b><b dir='ltr'> fine </b></div></div></div></section></div>")),
    16: ("nhanghi", "detail", "https://www.nhanghi.example/rooms/7/reviews?page=3", 200, html("")),
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="offerforge-small-pages-")
    rows = [(i, 20260901, site, kind, url, status, T0 + dt.timedelta(minutes=i), "text/html", None, body) for i, (site, kind, url, status, body) in PAGES.items()]
    tables = {
        "shop_pages": (rows + rows[:3], schemas.PAGES),
        "catalog_rows": ([(i, 1, "t", "d", "[]", "[]", None, None, "[]", link, None, None, None, domain, None, None, None, 1, T0, T0)
                          for i, link, domain in [(5, "https://phonebay.example/p1", "PhoneBay.example"), (3, "https://phonebay.example/p1", "phonebay.example"),
                                                  (9, "https://phonebay.example/P1", "phonebay.example")]], schemas.CATALOG_ROWS),
        "visited_requests": ([("shopvui", "i.2.3", T0), ("phonebay", "https://phonebay.example/p1", T0), ("phonebay", "https://hoangphat.example/a", T0)], schemas.VISITED),
        "shop_terms": ([(15, "category", "Smartphone", 0), (40, "category", "Lumo", 70), (31, "category", "Lumo", 15), (30, "category", "Lumo", 15), (50, "tag", "Other", 0)],
                       schemas.SHOP_TERMS),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_product_links(spark, folder):
    assert rows(jobs.product_links(spark, folder), "page_id", "pos", "dst") == [
        (1, 0, "https://hoangphat.example/a"), (1, 1, "https://hoangphat.example/b"), (1, 2, "https://m.hoangphat.example/a"), (2, 0, "https://phonebay.example/p1")]
    assert rows(jobs.unseen_links(spark, folder), "site", "url") == [
        ("hoangphat", "https://hoangphat.example/a"), ("hoangphat", "https://hoangphat.example/b"), ("hoangphat", "https://m.hoangphat.example/a")]


def test_next_pages_and_variants(spark, folder):
    assert rows(jobs.next_page_links(spark, folder), "page_id", "pos", "dst") == [
        (1, 0, "https://hoangphat.example/dt?p=2"), (1, 1, "https://hoangphat.example/dt?p=3"), (2, 0, "https://phonebay.example/dt?x=1&trang=2"),
        (3, 0, "https://phonebay.example/dt?trang=5&x=1"), (4, 0, "https://cellhub.example/dt?p=2")]
    assert rows(jobs.variant_links(spark, folder), "page_id", "dst") == [(5, "https://cellhub.example/p-128gb")]


def test_sorted_links_of_each_page(spark, folder):
    found = {r.page_id: r.links for r in jobs.sorted_unique_links(spark, folder).collect()}
    assert found[2] == ["https://phonebay.example/other", "https://phonebay.example/p1"] and found[4] == []
    assert all(links == sorted(set(links)) for links in found.values())


def test_listing_counts(spark, folder):
    assert rows(jobs.listing_counts(spark, folder), "page_id", "n") == [(1, 3), (10, None), (11, 0), (12, 2), (2, 1), (3, 0), (4, 0), (9, 2)]


def test_visited_requests(spark, folder):
    assert rows(jobs.mark_visited(spark, folder), "site", "visit_id", "status") == [
        ("hoangphat", "https://hoangphat.example/a", "new"), ("hoangphat", "https://hoangphat.example/b", "new"), ("hoangphat", "https://m.hoangphat.example/a", "new"),
        ("phonebay", "https://phonebay.example/p1", "old"), ("shopvui", "i.2.1", "new"), ("shopvui", "i.2.3", "old")]


def test_matches_ignore_the_case_of_domains_only(spark, folder):
    found = {r.link: (r.action, r.catalog_id, r.stored_rows) for r in jobs.match_catalog(spark, folder).collect()}
    assert found["https://phonebay.example/p1"] == ("update", 3, 2)
    assert {v for k, v in found.items() if "bazaro" in k} == {("insert", None, 0)}


def test_lodging_and_reviews(spark, folder):
    (reviews,) = jobs.collect_reviews(spark, folder).collect()
    assert (reviews.link, reviews.pages) == ("https://www.nhanghi.example/rooms/7", 3)
    assert reviews.reviews[:2] == [["good", " fine "], []]  # pages 2, 3 and then 10
    (room,) = jobs.lodging_listings(spark, folder).collect()
    assert (room.name, room.price_night, room.rating, room.property_type) == (["Room 7"], "500.000₫", "4.8", None)
    assert room.rating_split == {"Clean": "5 of 5", "Quiet": "3 of 5"} and room.neighborhood == ["Near the lake"]
    assert room.reviews == [[], *reviews.reviews]


def test_terms_and_payloads(spark, folder):
    assert rows(jobs.resolve_categories(spark, folder), "brand", "term_id", "created") == [("Lumo", 30, False)]
    assert rows(jobs.resolve_tags(spark, folder), "brand", "term_id", "created") == [("Lumo", 51, True)]
    found = {r.name: r for r in jobs.storefront_payload(spark, folder).collect()}
    b, c, a = found["Phone B"], found["Phone C"], found["Phone A & case"]
    assert (b.regular_price, b.sale_price, b.category_ids, b.tag_ids, b.stock_status) == ("0", "2990000", [15, 30], [0], "instock")
    assert (c.regular_price, c.sale_price, c.category_ids, c.stock_status) == ("12", "10", [15, 0], "outofstock")
    assert (a.description, a.swatch, a.stock_status, a.external_url) == ("RAM: 4 GB \n Pin: 3000 mAh", "Đen", "outofstock", "https://phonebay.example/p1")
    product = json.loads(a.payload)
    assert product["type"] == "external" and product["images"] == [{"src": "https://img.example.com/1.jpg"}]
    assert {m["key"] for m in product["meta_data"]} == {"brand", "shop", "rates", "external_url", "domain", "swatch"}
    basic = {r.name: r for r in jobs.storefront_payload_basic(spark, folder).collect()}
    assert (basic["Phone B"].category_ids, basic["Phone B"].tag_names) == ([70], ["Lumo", "S"])
    assert basic["Phone A & case"].description == "RAM: 4 GB Pin: 3000 mAh" and [tuple(m) for m in basic["Phone A & case"].meta] == [("RAM", "4 GB"), ("Pin", "3000 mAh")]
    assert "sale_price" not in json.loads(basic["Phone B"].payload)


def test_pages_of_offers_without_images(spark, folder):
    assert rows(jobs.quarantine_imageless(spark, folder), "page_id", "pos", "file_name", "body") == [(9, 1, "c.html", BAZARO_LISTING)]


def test_digits_only(spark):
    bodies = {1: "12990000", 2: "12.990", 3: "١٢"}
    pages = [(i, 20260901, "phonebay", "detail", f"https://phonebay.example/{i}", 200, T0, "text/html", None,
              html(f"<div class='fs-pr-box'><p class='fs-dtprice'>{price}</p></div>")) for i, price in bodies.items()]
    out = tempfile.mkdtemp(prefix="offerforge-digits-")
    spark.createDataFrame(pages, schemas.PAGES).write.parquet(f"{out}/shop_pages.parquet")
    assert rows(jobs.filter_digits(spark, out), "page_id", "price_raw", "digits_only") == [(1, "12990000", "12990000"), (2, "12.990", None), (3, "١٢", None)]


def test_full_specifications_of_rendered_pages(spark):
    spec = "".join(f"<div class='kIo6pj'><label>{k}</label>{v}</div>" for k, v in [("Danh Mục", "<a>Phones</a>"), ("RAM", "<div>4 GB</div>"), ("Kho hàng", "<div>9</div>"), ("Empty", "")])
    body = html(f"<div class='_2aZyWI'>{spec}<div class='_2u0jt9'><span> About it </span></div></div>")
    page = (1, 20260901, "shopvui", "detail", "https://shopvui.example/x-i.1.2", 200, T0, "text/html", None, body.replace("<body>", "<body><div class='items-center'><div class='_3n5NQx'>₫1.000.000 - ₫2.000.000</div></div>"))
    found = extract_offers(spark.createDataFrame([page], schemas.PAGES), ["shopvui_html_full"]).collect()
    assert [([(s.key, s.value) for s in o.specs], o.description) for o in found] == [([("Danh Mục", "Phones"), ("RAM", "4 GB"), ("Kho hàng", "9")], "About it")]


def test_user_hooks(spark, folder):
    def titles(page):
        for word in (page["url"] or "").split("/")[3:]:
            yield {"page_id": page["page_id"], "word": word}

    pages = spark.read.parquet(f"{folder}/shop_pages.parquet").where("page_id IN (5, 13)")
    found = hooks.custom_extractor(pages, titles, StructType.fromDDL("page_id bigint, word string"))
    assert rows(found, "page_id", "word") == [(13, "7"), (13, "rooms"), (5, "p")]
    staged = hooks.apply_stages(spark.range(5), [lambda df: df.where("id > 1"), lambda df: df.selectExpr("id * 10 AS id"), lambda df: df.where("id < 40")])
    assert rows(staged, "id") == [(20,), (30,)]


def made(spark, pages):
    out = tempfile.mkdtemp(prefix="offerforge-made-")
    spark.createDataFrame(pages, schemas.PAGES).write.parquet(f"{out}/shop_pages.parquet")
    return out


def test_requests_to_send_again(spark):
    def response(i, url, status, minute, body="<html></html>", site="phonebay"):
        return (i, 20260901, site, "detail", url, status, minute and T0 + dt.timedelta(minutes=minute), "text/html", None, body)

    pages = [response(1, "https://x.example/a?b=1&a=2", 500, 1), response(2, "https://x.example/a?a=2&b=1", 503, 2), response(2, "https://x.example/a?a=2&b=1", 503, 2),
             response(3, "https://x.example/ok", 500, 1), response(4, "https://x.example/ok", 200, 2), response(5, "https://x.example/gone", 404, 1),
             response(6, "https://x.example/again", 503, 1), response(7, "https://x.example/again", 200, 2), response(8, "https://x.example/again", 504, 3),
             response(9, "https://api.x.example/j", 200, 5, '{"result": {"da', "giaonhanh"), response(10, "https://x.example/early", 500, None), response(11, "https://x.example/early", 301, 1)]
    assert rows(jobs.retry_requests(spark, made(spark, pages)), "url", "last_page_id", "reason", "failures") == [
        ("https://api.x.example/j", 9, "bad_json", 1), ("https://x.example/a?a=2&b=1", 2, "http_503", 2), ("https://x.example/again", 8, "http_504", 1)]


def test_coverage_of_fields(spark):
    def page(i, run, body, status=200):
        return (i, run, "phonebay", "detail", f"https://phonebay.example/{i}", status, T0, "text/html", None, body)

    without = PHONEBAY.replace("easyzoom", "other")
    folder = made(spark, [page(1, 1, PHONEBAY), page(2, 1, without), page(2, 1, without), page(3, 2, "", 301), page(4, 3, without)])
    found = {(r.run_id, r.field): (r.offers, r.filled, r.share, r.previous_share) for r in jobs.extraction_coverage(spark, folder).collect()}
    assert len(found) == 3 * 13
    assert [found[run, "images"] for run in (1, 2, 3)] == [(2, 1, 0.5, None), (0, 0, None, 0.5), (1, 0, 0.0, 0.5)]
    assert found[3, "title"] == (1, 1, 1.0, 1.0) and found[3, "brand"] == (1, 0, 0.0, 0.0)
