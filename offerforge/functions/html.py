"""HTML to well-formed XML, and XPath helpers over the result.

Spark's built-in ``xpath*`` functions need well-formed XML, and shop pages are not: tags are
left open, void elements are not closed, scripts hold markup-like text.  ``tidy_html`` turns a
page into XML once per page (an Arrow UDF around the standard library's ``html.parser``); every selector then runs JVM-side with ``xpath`` / ``xpath_string``.

The tree follows the usual HTML rules that matter for selectors: void elements close at once,
a new ``li`` closes the open ``li`` of its list, block elements close an open ``p``, cells and
rows close open cells and rows, and an end tag closes everything opened after its element.
No ``tbody`` is inserted.  Entities are decoded, comments and doctype dropped, namespaces and
characters that XML forbids removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content.
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre section summary table ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that stop the search for an open <p>, <li>, <a> or cell.
SCOPE = frozenset("applet caption html table td th marquee object template button".split())
LIST_SCOPE = SCOPE | {"ol", "ul"}
TABLE_SCOPE = frozenset({"html", "table", "template"})
# Start tags that can close elements opened before.
CLOSING = CLOSES_P | frozenset("td th tr thead tbody tfoot option a".split())

_BAD_XML_CHARS = re.compile(r"[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")
_NAME_OK = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
_NAME_FIX = re.compile(r"[^A-Za-z0-9_.\-]")

# Text and the end tag or start tag after it, written the plain way that nearly all tags are.
_PLAIN = re.compile(r'''([^<]*+)<(?:/([a-z][a-z0-9]*+)|([a-z][a-z0-9]*+)((?:[ \n\t]++[a-z][a-z0-9\-]*+="[^"]*+")*+))>''')
_PLAIN_ATTRIBUTE = re.compile(r'''([a-z][a-z0-9\-]*+)="([^"]*+)"''')


def _xml_name(name: str) -> str | None:
    if _NAME_OK.match(name):
        return name
    fixed = _NAME_FIX.sub("_", name)
    if not fixed or not (fixed[0].isalpha() or fixed[0] == "_"):
        fixed = "_" + fixed
    return fixed if _NAME_OK.match(fixed) else None


def _text(s: str) -> str:
    if not s.isprintable():  # a fast check: printable characters are fine in XML
        s = _BAD_XML_CHARS.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _attr(s: str) -> str:
    return _text(s).replace('"', "&quot;")


def _attributes(attrs: Iterable[tuple[str, str | None]]) -> str:
    """Attributes as XML text; of those with the same name, the first counts."""
    parts, seen = [], set()
    for key, value in attrs:
        key = _xml_name(key) if key else None
        if key is None or key in seen or key.startswith("xmlns"):
            continue
        seen.add(key)
        parts.append(' %s="%s"' % (key, _attr(value if value is not None else "")))
    return "".join(parts)


def _plain_attributes(text: str) -> str:
    return _attributes((key, unescape(value)) for key, value in _PLAIN_ATTRIBUTE.findall(text))


class _Known(dict):
    """XML text of short attributes, such as classes, which recur from page to page."""

    def __missing__(self, text: str) -> str:
        if len(self) >= 4096:
            self.clear()
        value = self[text] = _plain_attributes(text)
        return value


class _TreeWriter(HTMLParser):
    """Streams an HTML document into XML text with an explicit stack of open elements.

    Plainly written tags and the text between them are read by one pattern, which is several times
    faster; everything else is left to the parser of the standard library.
    """

    def __init__(self, known: _Known) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.out: list[str] = []
        self.stack: list[str] = []

    # -- stack helpers -------------------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            self.out.append("</%s>" % self.stack.pop())

    def _find(self, names, boundaries) -> int:
        if not any(name in self.stack for name in names):
            return -1
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i]
            if tag in names:
                return i
            if tag in boundaries:
                return -1
        return -1

    def _ensure_root(self) -> None:
        # the root is opened once and only closed at the end, so the result has one root
        if not self.stack:
            self.out.append("<html>")
            self.stack.append("html")

    # -- reading -----------------------------------------------------------------------------
    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def parse_starttag(self, i):
        start = i
        while plain := _PLAIN.match(self.rawdata, i):
            text, end, name, attributes = plain.groups()
            if text:
                self.handle_data(unescape(text))
            i = plain.end()
            if end:
                self.handle_endtag(end)
                continue
            self._open(name, self.known[attributes] if len(attributes) < 100 else _plain_attributes(attributes))
            if name in self.CDATA_CONTENT_ELEMENTS:
                self.set_cdata_mode(name)
                break
        return i if i > start else super().parse_starttag(i)

    # -- parser callbacks ------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        name = _xml_name(tag)
        if name is not None:
            self._open(name, _attributes(attrs))

    def _open(self, name: str, attributes: str) -> None:
        if name == "html":
            if self.stack:
                return
            self.stack.append("html")
            self.out.append("<html>")
            return
        if name in ("head", "body") and name in self.stack:
            return
        self._ensure_root()
        if name in CLOSING:
            self._close_before(name)
        if name in VOID:
            self.out.append(f"<{name}{attributes}/>")
        else:
            self.out.append(f"<{name}{attributes}>")
            self.stack.append(name)

    def _close_before(self, name: str) -> None:
        """Close the elements that a start tag ends."""
        if name in CLOSES_P:
            i = self._find(("p",), SCOPE)
            if i >= 0:
                self._pop_to(i)
        if name == "li":
            i = self._find(("li",), LIST_SCOPE)
            if i >= 0:
                self._pop_to(i)
        elif name in ("dd", "dt"):
            i = self._find(("dd", "dt"), SCOPE | {"dl"})
            if i >= 0:
                self._pop_to(i)
        elif name in ("td", "th"):
            i = self._find(("td", "th"), TABLE_SCOPE | {"tr"})
            if i >= 0:
                self._pop_to(i)
        elif name == "tr":
            i = self._find(("tr",), TABLE_SCOPE | {"thead", "tbody", "tfoot"})
            if i >= 0:
                self._pop_to(i)
        elif name in ("thead", "tbody", "tfoot"):
            i = self._find(("thead", "tbody", "tfoot"), TABLE_SCOPE)
            if i >= 0:
                self._pop_to(i)
        elif name in HEADINGS and self.stack[-1] in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        elif name == "option" and self.stack[-1] == "option":
            self._pop_to(len(self.stack) - 1)
        elif name == "a":
            i = self._find(("a",), SCOPE)
            if i >= 0:
                self._pop_to(i)

    def handle_startendtag(self, tag, attrs):
        # a self-closing slash on a non-void element is ignored, as browsers do
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        name = _xml_name(tag)
        if name is None or name in ("html", "body"):
            return
        if name == "br":
            self.handle_starttag("br", [])
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i] == name:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if not self.stack:
            if not data.strip():
                return
            self._ensure_root()
        self.out.append(_text(data))

    def handle_comment(self, data):
        pass

    def handle_decl(self, decl):
        pass

    def handle_pi(self, data):
        pass

    def unknown_decl(self, data):
        pass

    def result(self) -> str:
        self._pop_to(0)
        if not self.out:
            return "<html/>"
        return "".join(self.out)


def html_to_xml(html: str | None, known: _Known | None = None) -> str | None:
    """One page of HTML as well-formed XML text; None for None input or a parser failure.

    ``known`` keeps short attributes from one page to the next.
    """
    if html is None:
        return None
    writer = _TreeWriter(_Known() if known is None else known)
    try:
        writer.feed(html)
        writer.close()
        return writer.result()
    except Exception:
        return None


#: Bytes of pages that a task holds as Python strings at once.
PAGES_AT_ONCE = 1 << 20


def each_page(batches: Iterable[pa.Array], work: Callable, dtype: pa.DataType) -> Iterator[pa.Array]:
    """``work`` done on every page that is not null.

    Spark hands over thousands of pages at a time.  They stay in Arrow's form, and only about
    ``PAGES_AT_ONCE`` bytes of them, one page at least, are Python strings at the same time.
    """
    for batch in batches:
        rows = max(1, len(batch) * PAGES_AT_ONCE // max(batch.nbytes, 1))
        for at in range(0, len(batch), rows):
            pages = batch.slice(at, rows).to_pylist()
            yield pa.array([None if page is None else work(page) for page in pages], dtype)


@F.arrow_udf(T.StringType())
def _tidy_udf(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = _Known()
    yield from each_page(pages, lambda page: html_to_xml(page, known), pa.string())


@F.arrow_udf(T.ArrayType(T.StringType()))
def _tidy_parts_udf(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = _Known()
    yield from each_page(pages, lambda parts: [html_to_xml(part, known) for part in parts], pa.list_(pa.string()))


# Marked nondeterministic so that Catalyst evaluates them once per row even when several
# projections and filters read their output; filter pages on stored columns *before* calling them.
_tidy, _tidy_parts = _tidy_udf.asNondeterministic(), _tidy_parts_udf.asNondeterministic()


def tidy_html(body: Column) -> Column:
    """Column of well-formed XML for an HTML body column (null stays null)."""
    return _tidy(body)


def tidy_parts(*parts: Column) -> Column:
    """Array of well-formed XML for several HTML columns of a page, which go through Python together."""
    return _tidy_parts(F.array(*parts))


# -- XPath notation helpers -----------------------------------------------------------------

def has_class(word: str) -> str:
    """XPath predicate body: the class attribute holds ``word`` as a whole word."""
    return f"contains(concat(' ', normalize-space(@class), ' '), ' {word} ')"


def xp_all(xml: Column, path: str) -> Column:
    """All matches of ``path`` (text or attribute nodes) in document order; [] when none."""
    return F.xpath(xml, F.lit(path))


def xp_first(xml: Column, path: str) -> Column:
    """String value of the first match of ``path``; '' when none."""
    return F.xpath_string(xml, F.lit(path))


def xp_pairs(xml: Column, row: str, key: str, value: str) -> Column:
    """(key, value) text pairs of the ``row`` elements that have both parts, in page order.

    ``key`` and ``value`` are child paths relative to a row; for each kept row the first text
    of each is taken, so the two XPath results line up element by element.
    """
    kept = f"{row}[{key}/text() and {value}/text()]"
    keys = F.xpath(xml, F.lit(f"{kept}/{first_text_step(key)}"))
    values = F.xpath(xml, F.lit(f"{kept}/{first_text_step(value)}"))
    return F.arrays_zip(keys.alias("key"), values.alias("value"))


def first_text_step(path: str) -> str:
    """Relative path to the first text node reached by ``path``: one node per row.

    ``a/b`` becomes ``a[b/text()][1]/b[text()][1]/text()[1]``: at each step the first element
    that leads to text, which is the document-order first of ``a/b/text()``.
    """
    steps = path.split("/")
    out = []
    for i, step in enumerate(steps):
        rest = "/".join(steps[i + 1:] + ["text()"])
        out.append(f"{step}[{rest}][1]")
    return "/".join(out) + "/text()[1]"


def element_texts(xml: Column, tag: str | None = None, classes: Iterable[str] = ()) -> Column:
    """The text inside each element named ``tag`` or carrying one of ``classes`` as a whole
    word, nested elements included, in document order (null stays null)."""
    wanted = frozenset(classes)

    def texts(page: str) -> list[str]:
        return ["".join(e.itertext()) for e in ElementTree.fromstring(page).iter()
                if e.tag == tag or wanted.intersection(e.get("class", "").split())]

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def texts_udf(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from each_page(pages, texts, pa.list_(pa.string()))

    return texts_udf(xml)
