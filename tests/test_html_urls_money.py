"""Column functions: HTML tidy, URL resolution and canonical forms, price checks."""

import xml.etree.ElementTree as ET
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerforge.functions import html
from offerforge.functions.html import PAGES_AT_ONCE, _Known, _TreeWriter, each_page, html_to_xml, tidy_html, tidy_parts
from offerforge.functions.money import digits, digits_only, loose_price_text, parse_money, strict_price_text
from offerforge.functions.urls import canonical_url, page_number, resolve_url, set_query_param, visit_id

# Pieces of invented, deliberately broken markup.
FRAGMENTS = ["<div class='a b'>", "</div>", "<p>", "</p>", "<li>", "<ul>", "</ul>", "<br>", "<img src=x>",
             "<td>", "<tr>", "<table>", "</table>", "<script>var s='</p>';</script>", "&amp;", "&nbsp;",
             "&bogus;", "<a href=\"?q=1&x\">", "</a>", "<x:y z:w=1>", "<!-- c -->", "<!DOCTYPE html>",
             "text", "\x01", "đ₫", "<html>", "</html>", "<body>", "</body>", "<span title='\"q\"'>", "<",
             ">", "<h1>", "<h2>", "<option>", "<dd>", "<div/>", "<p a=1 a=2>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_tidy_always_gives_well_formed_xml(parts):
    out = html_to_xml("".join(parts))
    ET.fromstring(out)


def test_tidy_closes_implied_elements():
    xml = html_to_xml("<ul><li>a<li>b</ul><div><p>x<p>y</div><table><tr><td>1<td>2</table>")
    root = ET.fromstring(xml)
    assert [li.text for li in root.iter("li")] == ["a", "b"]
    assert [p.text for p in root.iter("p")] == ["x", "y"]
    assert [td.text for td in root.iter("td")] == ["1", "2"]
    assert root.find(".//tbody") is None


def test_tidy_decodes_entities_and_keeps_script_text():
    root = ET.fromstring(html_to_xml("<h1>A &amp; B&nbsp;C</h1><script>var s=\"</p></div>\";</script>"))
    assert root.find(".//h1").text == "A & B\xa0C"
    assert root.find(".//script").text == 'var s="</p></div>";'


RFC_BASE = "http://a/b/c/d;p?q"
RFC_REFS = ["#", "?", "g?", "g#", "g?#", "//x.example/a?#", "g:h", "g", "./g", "g/", "/g", "//g", "?y", "g?y", "#s", "g#s", "g?y#s", ";x", "g;x", "g;x?y#s", ".",
            "./", "..", "../", "../g", "../..", "../../", "../../g", "../../../g", "/./g", "/../g", "g.", ".g",
            "g..", "..g", "./../g", "./g/.", "g/./h", "g/../h", "g;x=1/./y", "g;x=1/../y", "g?y/./x", "g#s/../x"]


def test_resolve_matches_rfc_examples(spark):
    df = spark.createDataFrame([(RFC_BASE, r) for r in RFC_REFS], "b string, r string")
    got = {r.r: r.u for r in df.select("r", resolve_url(F.col("b"), F.col("r")).alias("u")).collect()}
    assert got == {r: urljoin(RFC_BASE, r) for r in RFC_REFS}


def test_resolve_keeps_case_spaces_accents(spark):
    base = "https://shopvui.example/dien-thoai-bst0000"
    refs = ["/Điện thoại A-i.1.2", "//CDN.x/img.jpg", "HTTPS://X.example/a b?q#f"]
    df = spark.createDataFrame([(base, r) for r in refs], "b string, r string")
    got = [r.u for r in df.select(resolve_url(F.col("b"), F.col("r")).alias("u")).collect()]
    assert got == ["https://shopvui.example/Điện thoại A-i.1.2", "https://CDN.x/img.jpg", "HTTPS://X.example/a b?q#f"]


def test_canonical_forms(spark):
    df = spark.createDataFrame([("/a?x=1&y=2",), ("/a?y=2&x=1#top",), ("/a?x=2",), ("HTTPS://Shop.Example/P?b&&a",)],
                               "u string")
    rows = df.select(canonical_url(F.col("u")).alias("c"), canonical_url(F.col("u"), False).alias("n")).collect()
    assert [r.c for r in rows] == ["/a?x=1&y=2", "/a?x=1&y=2", "/a?x=2", "https://shop.example/P?a&b"]
    assert {r.n for r in rows[:3]} == {"/a"}


def test_page_number_param_and_visit_id(spark):
    df = spark.createDataFrame([
        ("https://p.example/l?trang=4",), ("https://p.example/l?sort=x&page=12#f",), ("https://p.example/l",),
        ("https://shopvui.example/api/v2/item/get?itemid=7&shopid=9",)], "u string")
    rows = df.select(page_number(F.col("u")).alias("n"), visit_id(F.col("u")).alias("v"),
                     set_query_param(F.col("u"), "trang", F.lit("5")).alias("s")).collect()
    assert [r.n for r in rows] == [4, 12, None, None]
    assert rows[3].v == "i.9.7" and rows[0].v == "https://p.example/l?trang=4"
    assert [r.s for r in rows[:3]] == ["https://p.example/l?trang=5", "https://p.example/l?sort=x&page=12&trang=5#f",
                                       "https://p.example/l?trang=5"]


def test_price_checks(spark):
    texts = ["12.990.000₫", "12990000", "₫1.290.000", "0₫", "Liên hệ", "", "12,990,000đ", "12.990.000 VNĐ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_price_text(F.col("t")).alias("s"), loose_price_text(F.col("t")).alias("l"),
                     digits(F.col("t")).alias("d"), parse_money(F.col("t")).alias("p"),
                     digits_only(F.col("t")).alias("o")).collect()
    assert [r.s for r in rows] == [True, False, False, True, False, False, True, True, False]
    assert [r.l for r in rows] == [True, True, True, False, False, False, True, True, False]
    assert [r.d for r in rows][:5] == ["12990000", "12990000", "1290000", "0", ""]
    assert [None if r.p is None else int(r.p) for r in rows][:5] == [12990000, 12990000, 1290000, 0, None]
    assert [r.o for r in rows][:3] == [None, "12990000", None]


def test_few_large_pages_are_strings_at_once():
    pages = ["x" * PAGES_AT_ONCE, None, "", "y" * PAGES_AT_ONCE] * 3
    found = list(each_page([pa.array(pages), pa.array([], pa.string())], len, pa.int64()))
    assert max(len(part) for part in found) <= 2
    assert pa.chunked_array(found).to_pylist() == [None if page is None else len(page) for page in pages]


def test_pages_keep_their_rows_when_tidied_in_parts(spark):
    pages = spark.range(0, 3000, 1, 1).select("id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("<p>"), F.col("id"), F.repeat(F.lit("z"), 2000))).alias("body"))
    found = pages.select("id", F.xpath_string(tidy_html(F.col("body")), F.lit("//p")).alias("text")).collect()
    assert [r.text for r in found] == [f"{i}{'z' * 2000}" if i % 7 else None for i in range(3000)]


def test_tidied_pages_leave_in_small_batches():
    page = "<p>" + "x" * PAGES_AT_ONCE
    for tidy, row in ((html._tidy, page), (html._tidy_parts, [None, page])):
        found = list(tidy.func(iter([pa.array([row] * 4)])))
        assert [len(part) for part in found] == [1] * 4
        assert all(part.to_pylist() == [[None, html_to_xml(page)] if isinstance(row, list) else html_to_xml(page)] for part in found)


def test_parts_of_a_page_are_tidied_as_by_themselves(spark):
    pages = spark.createDataFrame([("<p>a<p>b", "<li>c"), (None, "<b>d"), ("e<br>", None), (None, None)], "body string, part string")
    found = pages.select(tidy_parts(F.col("body"), F.col("part")).alias("tidy"), "body", "part").collect()
    assert [r.tidy for r in found] == [[html_to_xml(r.body), html_to_xml(r.part)] for r in found]


def test_plain_tags_are_read_without_the_standard_parser_and_come_out_the_same(monkeypatch):
    class Standard(_TreeWriter):
        parse_starttag = HTMLParser.parse_starttag

    # invented markup, some of it deliberately broken
    page = ('<html><head><title>A &amp; B</title><script>if (a<b) "</p>"</script></head><body class="x">\n'
            '<ul><li id="1">é<li class="x" class="y" xmlns:q="z">&lt;b&gt;</ul><p>a<p data-a="&quot;>"\n title="&#1;t">b<div>c</div>'
            "<a href='q'>1<a href=r>2<BR/><img src=\"s\"/><td>3<tr><td>4</table><x:y>5</x:y><!-- <p> --><option>6<option>7 < 8 </body></html>")
    for text in (page, *(page[at:] for at in range(0, len(page), 7)), *(page[:at] for at in range(0, len(page), 7))):
        writer = Standard(_Known())
        writer.feed(text)
        writer.close()
        assert html_to_xml(text) == writer.result()

    seen, standard = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: seen.append(i) or standard(self, i))
    assert html_to_xml("<div class='odd'>" + '<p class="a">b</p>' * 100).count("<p") == 100
    assert seen == [0]
