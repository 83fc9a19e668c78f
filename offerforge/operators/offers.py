"""Offer extraction: stored shop responses to one common offer table.

Each site has a profile that maps a page (its tidied XML, raw body, URL and parsed JSON) to an
array of offer structs; a detail page gives one offer or none (failed price gate, unreadable
JSON), a listing with embedded data gives one per element.  ``extract_offers`` evaluates all
profiles in one projection: pages are scanned once, each HTML page is tidied once, a
``CASE site`` picks the profile, and ``posexplode`` turns the array into rows with ``pos``.
Nothing is shuffled until copies of a stored page are merged on (page_id, pos).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerforge.functions.html import first_text_step, has_class, tidy_html, tidy_parts, xp_all, xp_first
from offerforge.functions.money import (
    loose_price_text,
    parse_money,
    range_low,
    strict_price_text,
)
from offerforge.functions.text import join_text, normalize_space, strip
from offerforge.schemas import OFFER_COLUMNS, OFFER_FIELDS, PAGE_KEYS, PRICE

META = "//meta[@name='description']/@content"
SITE_DOMAINS = {
    # site code -> value of the offer's domain column
    "daymart": "daymart.example",
    "cellhub": "cellhub.example",
    "phonebay": "phonebay.example",
    "namstore": "namstore.example",
    "kimdien": "kimdien.example",
    "minhan": "minhan.example",
    "newsshop": "shop.newsdaily.example",
    "bazaro": "bazaro.example",
    "giaonhanh": "giaonhanh.example",
    "shopvui": "shopvui.example",
}
# Keys of rendered shopvui spec rows that are shop metadata, not specifications.
SHOPVUI_SPEC_BLOCKLIST = ["Danh Mục", "Kho hàng", "Gửi từ"]


SEP = "\u001f"  # joins first-match values in one XPath result; XML text cannot hold it


class Page:
    """What a profile reads from one page.

    ``first``/``all``/``pairs`` (and the ``frag_`` forms, over an HTML fragment held in the
    page's JSON) record the XPath paths a profile needs and return columns that refer to
    their precomputed results: all first-match paths of a profile are answered by one
    ``xpath_string(concat(...))`` call, and each list path by one ``xpath`` call, computed in
    a projection of their own so that no selector runs twice on a page.  With ``fields``, offers
    get only these; selectors that serve no other field then drop out of the plan.
    """

    def __init__(self, name: str, fields: tuple[str, ...] | None = None) -> None:
        self.name = name
        self.fields = fields
        self.firsts: list[str] = []
        self.lists: list[tuple[str, str]] = []  # (source column, path)
        self.body = F.col("body")
        self.url = F.col("url")
        self.js = F.col("_js")

    def first(self, path: str) -> Column:
        if path not in self.firsts:
            self.firsts.append(path)
        return F.coalesce(F.get(F.col(self.firsts_col), self.firsts.index(path)), F.lit(""))

    def _list(self, source: str, path: str) -> Column:
        key = (source, path)
        if key not in self.lists:
            self.lists.append(key)
        # a page without a body has no matches: [] rather than null
        return F.coalesce(F.col(self.list_col(self.lists.index(key))), F.array().cast("array<string>"))

    def all(self, path: str) -> Column:
        return self._list("_xml", path)

    def frag_all(self, path: str) -> Column:
        return self._list("_frag_xml", path)

    def pairs(self, row: str, key: str, value: str, source: str = "_xml") -> Column:
        kept = f"{row}[{key}/text() and {value}/text()]"
        keys = self._list(source, f"{kept}/{first_text_step(key)}")
        values = self._list(source, f"{kept}/{first_text_step(value)}")
        return F.arrays_zip(keys.alias("key"), values.alias("value"))

    def frag_pairs(self, row: str, key: str, value: str) -> Column:
        return self.pairs(row, key, value, source="_frag_xml")

    def offer(self, **fields) -> Column:
        """One offer struct in table order; fields not given or not asked for are typed nulls."""
        return offer(**{name: value for name, value in fields.items() if self.fields is None or name in self.fields})

    @property
    def firsts_col(self) -> str:
        return f"_f_{self.name}"

    def list_col(self, i: int) -> str:
        return f"_l_{self.name}_{i}"

    def selector_columns(self, cond: Column) -> list[Column]:
        """The precomputed selector results, evaluated only on this profile's pages."""
        cols = []
        if self.firsts:
            parts = [f"string({p})" for p in self.firsts]
            expr = parts[0] if len(parts) == 1 else "concat(" + f", '{SEP}', ".join(parts) + ")"
            cols.append(F.when(cond, F.split(xp_first(F.col("_xml"), expr), SEP, -1)).alias(self.firsts_col))
        for i, (source, path) in enumerate(self.lists):
            cols.append(F.when(cond, xp_all(F.col(source), path)).alias(self.list_col(i)))
        return cols


def _cast_field(name: str, value) -> Column:
    dtype = OFFER_FIELDS[name].dataType
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast(dtype).alias(name)


def offer(**fields) -> Column:
    """One offer struct in table order; fields not given are typed nulls."""
    unknown = set(fields) - set(OFFER_FIELDS.fieldNames())
    if unknown:
        raise ValueError(f"unknown offer fields {sorted(unknown)}")
    return F.struct(*[_cast_field(f.name, fields.get(f.name)) for f in OFFER_FIELDS.fields])


def _names(arr: Column) -> Column:
    """Texts -> variants with a null price."""
    return F.transform(arr, lambda x: F.struct(x.alias("name"), F.lit(None).cast(PRICE).alias("price")))


def _flat_specs(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("value")))


def _stripped_pairs(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: F.struct(strip(p["key"]).alias("key"), strip(p["value"]).alias("value")))


OFFER_ARRAY = T.ArrayType(OFFER_FIELDS)


def _no_offers() -> Column:
    return F.array().cast(OFFER_ARRAY)


def _one(gate: Column, value: Column) -> Column:
    return F.when(gate, F.array(value)).otherwise(_no_offers())


def _jget(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _jarr(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def _site_common(site: str) -> dict:
    return {"category_id": 1, "domain": SITE_DOMAINS[site], "shop": site}


# -- HTML detail profiles ----------------------------------------------------------------------

def phonebay_price(p: Page) -> Column:
    return strip(p.first(f"//div[{has_class('fs-pr-box')}]/p[{has_class('fs-dtprice')}]/text()"))


def phonebay(p: Page) -> Column:
    price_raw = phonebay_price(p)
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("phonebay"),
        link=p.url,
        title=strip(p.first("//h1[@class='fs-dttname']/text()")),
        description=strip(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='fs-dticolor fs-dticolor-img']/ul/li/span/@title")),
        images=p.all("//div[@class='easyzoom']/a/@href"),
        specs=_stripped_pairs(p.pairs("//div[@class='fs-tsright']/ul/li", "label", "span")),
    ))


DAYMART_MEDIA = r"^\s*var productJsonMedias\s*=\s*(\[.*?\]);"


def daymart_price(p: Page) -> Column:
    return strip(p.first(
        "//div[@class='product-detail__price']/div[@class='product-detail__price-info']"
               "/div[@class='price-info__sale']/text()"))


def daymart(p: Page) -> Column:
    price_raw = daymart_price(p)
    script = p.first("//div[@class='col-sm-6 product-detail__info-block']/script/text()")
    media = F.try_parse_json(F.regexp_extract(script, DAYMART_MEDIA, 1))
    images = F.filter(F.transform(_jarr(media, "$"), lambda m: _jget(m, "$.zoomUrl", "string")),
                      lambda u: u.isNotNull())
    desc_p = "//div[@class='short-des__content']/ul/li/p"
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("daymart"),
        link=strip(p.first("//link[@rel='canonical']/@href")),
        title=strip(p.first("//div[@class='product-detail__title']/h1/text()")),
        description=join_text(p.all(f"{desc_p}/text() | {desc_p}/span/text()")),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='product-variant__list']/a//text()")),
        images=images,
        specs=_flat_specs(p.all("//div[@class='product-specs__table']/table/tbody/tr/td/text()")),
    ))


CELLHUB_SPEC_LINE = r"(?U)\w[^\n]*"
QUOTED = r"""['"]([^'"]*)['"]"""


def cellhub_price(p: Page) -> Column:
    sale = strip(p.first(f"//p[{has_class('special-price')}]/span/text()"))
    regular = strip(p.first(f"//span[{has_class('regular-price')}]/span/text()"))
    return F.when(sale == "", regular).otherwise(sale)


def cellhub(p: Page) -> Column:
    price_raw = cellhub_price(p)
    gallery = p.all("//div[@class='product-image']/div[@class='product-image-gallery']/img/@src"
                            " | //div[@class='product-img-box left']/img/@src")
    clicks = p.all("//div[@id='product-more-images']/div[@class='lt-product-more-image']/a/@onclick")
    script_imgs = F.filter(F.transform(clicks, lambda c: F.regexp_extract(c, QUOTED, 1)), lambda u: u != "")
    cells = p.all("//table[@id='tskt']/tr/*/text()")
    lines = F.filter(F.transform(cells, lambda c: F.regexp_extract(c, CELLHUB_SPEC_LINE, 0)),
                     lambda s: F.length(s) >= 2)
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("cellhub"),
        link=p.url,
        title=strip(p.first("//h1/text()")),
        description=strip(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//label[@class='opt-label']/span/text()")),
        images=F.when(F.size(gallery) > 0, gallery).otherwise(script_imgs),
        specs=_flat_specs(lines),
    ))


def namstore_price(p: Page) -> Column:
    return strip(p.first(f"//h3[{has_class('price')}]/font/font[@class='numberprice']/text()"))


def namstore(p: Page) -> Column:
    price_raw = namstore_price(p)
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("namstore"),
        link=p.url,
        title=strip(p.first("//h2[@class='title']/text()")),
        description=strip(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='picker-color row']/ul/li/div//text()")),
        images=p.all(f"//div[@class='gallery']/div[{has_class('item')}]/@data-src"),
        specs=_stripped_pairs(p.pairs("//div[@class='content-body']/div", "label", "p")),
    ))


def kimdien_price(p: Page) -> Column:
    return strip(p.first(
        "//div[@class='product_info_price_value-final']/span[@class='nk-price-final']/text()"))


def kimdien(p: Page) -> Column:
    price_raw = kimdien_price(p)
    colors = (f"//div[@class='product_pick_color']/div[{has_class('prco_content')}]"
              "/div[contains(@class, 'color color_cover')]/a//text()")
    total = "//div[@class='nk-product-total']"
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("kimdien"),
        link=p.url,
        title=strip(p.first("//h1[@class='product_info_name']/text()")),
        description=strip(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all(colors)),
        images=p.all(f"{total}/ul/li/img/@data-full | {total}/li/img/@data-full"),
        specs=_flat_specs(p.all("//table[@class='productSpecification_table']/tbody/tr/td/text()")),
    ))


MINHAN_CONFIG = r"var configuration = (\{.*?\});"


def minhan_price(p: Page) -> Column:
    return strip(p.first("//span[@id='span-price']/text()"))


def minhan(p: Page) -> Column:
    price_raw = minhan_price(p)
    conf = F.try_parse_json(F.regexp_extract(p.body, MINHAN_CONFIG, 1))
    colors = F.transform(_jarr(conf, "$.configurable_options[0].values"), lambda v: _jget(v, "$.label", "string"))
    conf_imgs = F.transform(_jarr(conf, "$.configurable_products[0].images"),
                            lambda v: _jget(v, "$.medium_url", "string"))
    zoom = p.all("//img[@class='product-magiczoom']/@src")
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("minhan"),
        link=p.url,
        title=strip(p.first("//h1[@class='item-name']/span/text()")),
        description=join_text(p.all("//div[@class='top-feature-item bullet-wrap']/p/text()")),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(colors),
        images=F.when(F.size(conf_imgs) > 0, conf_imgs).otherwise(zoom),
        specs=_flat_specs(p.all("//table[@id='chi-tiet']/tbody/tr/td/text()")),
    ))


def newsshop_price(p: Page) -> Column:
    return strip(p.first("//span[@class='price-current price_sp_detail']/text()"))


def newsshop(p: Page) -> Column:
    price_raw = newsshop_price(p)
    lines = p.all("//div[@class='box-body box-information']/text()")
    return _one(strict_price_text(price_raw), p.offer(
        **_site_common("newsshop"),
        link=p.url,
        title=normalize_space(p.first("//h1[@class='product-title clearfix']/text()")),
        description=normalize_space(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='similar-products']/span/@rel")),
        images=p.all("//div[@id='images_pro']/a/@href"),
        specs=_flat_specs(F.transform(lines, strip)),
    ))


def hoangphat_price(p: Page) -> Column:
    return strip(p.first(f"//div[{has_class('product-price')}]/p/span/text()"))


def hoangphat(p: Page) -> Column:
    """No price gate, one image, and no category, shop or domain (rejected later)."""
    price_raw = hoangphat_price(p)
    image = p.first("//meta[@itemprop='image']/@content")
    return F.array(p.offer(
        link=p.url,
        title=strip(p.first("//title/text()")),
        description=strip(p.first(META)),
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='list-color']/ul/li/a[@class='color-quad']/span/text()")),
        images=F.when(image == "", F.array()).otherwise(F.array(image)),
        specs=_stripped_pairs(p.pairs(f"//div[{has_class('simple-prop')}]/p", "label", "span/a")),
    ))


SHOPVUI_STYLE_URL = r"""url\(\s*['"]?([^'")]*)['"]?\s*\)"""


def shopvui_price(p: Page) -> Column:
    return strip(range_low(p.first(f"//div[{has_class('items-center')}]/div[@class='_3n5NQx']/text()")))


def _shopvui_html(p: Page, full: bool) -> Column:
    price_raw = shopvui_price(p)
    styles = p.all("//div[@class='_2MDwq_']/div[@class='ZPN9uD']/div[@class='_3ZDC1p']/div/@style")
    specs = _stripped_pairs(p.pairs("//div[@class='_2aZyWI']/div[@class='kIo6pj']", "label",
                                     "*[self::a or self::div]"))
    if full:
        description = strip(p.first("//div[@class='_2aZyWI']/div[@class='_2u0jt9']/span/text()"))
    else:
        description = strip(p.first(META))
        blocked = F.array(*[F.lit(w) for w in SHOPVUI_SPEC_BLOCKLIST])
        specs = F.filter(specs, lambda s: ~F.exists(blocked, lambda w: s["key"].contains(w)))
    return _one(loose_price_text(price_raw), p.offer(
        **_site_common("shopvui"),
        link=p.url,
        title=strip(p.first("//div[@class='qaNIZv']/text()")),
        description=description,
        price_raw=price_raw,
        price=parse_money(price_raw),
        variants=_names(p.all("//div[@class='flex items-center crl7WW']/button/text()")),
        images=F.transform(styles, lambda s: F.regexp_extract(s, SHOPVUI_STYLE_URL, 1)),
        specs=specs,
    ))


def shopvui_html(p: Page) -> Column:
    return _shopvui_html(p, full=False)


def shopvui_html_full(p: Page) -> Column:
    return _shopvui_html(p, full=True)


# -- profiles that read embedded or whole-body JSON --------------------------------------------

BAZARO_APP_RUN = r"app\.run\((.*?)\);\n"
BAZARO_PAGE_DATA = r"(?s)window\.pageData=(.*?);</script>"


def bazaro_detail(p: Page) -> Column:
    f = F.try_variant_get(p.js, "$.data.root.fields", "variant")
    gallery = F.filter(_jarr(f, "$.skuGalleries['0']"), lambda g: _jget(g, "$.type", "string") == "img")
    sale = "$.skuInfos['0'].price.salePrice.value"
    return _one(f.isNotNull() & ~F.is_variant_null(f), p.offer(
        **_site_common("bazaro") | {"shop": _jget(f, "$.seller.name", "string")},
        link=p.url,
        title=strip(p.first("//span[@class='breadcrumb_item_text']/span/text()")),
        description=strip(p.first(META)),
        rating=F.coalesce(_jget(f, "$.seller.rate", "double"), F.lit(0.0)),
        brand=_jget(f, "$.product.brand.name", "string"),
        images=F.transform(gallery, lambda g: F.concat(F.lit("https:"), _jget(g, "$.src", "string"))),
        variants=_names(F.transform(_jarr(f, "$.productOption.skuBase.properties[0].values"),
                                    lambda v: _jget(v, "$.name", "string"))),
        specs=_flat_specs(F.coalesce(p.frag_all("//li/text()"), F.array().cast("array<string>"))),
        price_raw=_jget(f, sale, "string"),
        price=_jget(f, sale, "decimal(18,2)"),
        old_price=_jget(f, "$.skuInfos['0'].price.originalPrice.value", "decimal(18,2)"),
    ))


def bazaro_listing(p: Page) -> Column:
    """Every element of the embedded page data; the only profile that fills all fields."""
    items = _jarr(p.js, "$.mods.listItems")

    def one(x: Column) -> Column:
        return p.offer(
            category_id=1,
            domain=SITE_DOMAINS["bazaro"],
            link=F.concat(F.lit("https:"), _jget(x, "$.productUrl", "string")),
            title=strip(_jget(x, "$.name", "string")),
            description=F.array_join(_jget(x, "$.description", "array<string>"), " "),
            price_raw=_jget(x, "$.price", "string"),
            price=_jget(x, "$.price", "decimal(18,2)"),
            old_price=F.coalesce(_jget(x, "$.originalPrice", "decimal(18,2)"), F.lit(0).cast(PRICE)),
            variants=F.array(),
            specs=F.array(),
            images=F.transform(_jarr(x, "$.thumbs"), lambda t: _jget(t, "$.image", "string")),
            brand=_jget(x, "$.brandName", "string"),
            shop=_jget(x, "$.sellerName", "string"),
            rating=_jget(x, "$.ratingScore", "double"),
            location=_jget(x, "$.location", "string"),
            in_stock=_jget(x, "$.inStock", "boolean"),
            shipping=F.when(F.schema_of_variant(_jget(x, "$.icons", "variant")).startswith("OBJECT"),
                            _jget(x, "$.icons.alias", "string")),
        )

    return F.when(p.js.isNotNull(), F.transform(items, one)).otherwise(_no_offers())


def giaonhanh(p: Page) -> Column:
    d = F.try_variant_get(p.js, "$.result.data", "variant")
    media = F.filter(_jarr(d, "$.media"), lambda m: _jget(m, "$.type", "string") == "image")
    rows = _stripped_pairs(p.frag_pairs("//div[@class='attrs-block']/ul/li", "strong", "span"))
    stop = F.array_position(F.transform(rows, lambda r: (r["key"] == ".") | (r["value"] == ".")), True)
    specs = F.when(stop > 0, F.slice(rows, 1, stop - 1)).otherwise(rows)
    return _one(p.js.isNotNull(), p.offer(
        **_site_common("giaonhanh"),
        link=F.concat(F.lit("https://www.giaonhanh.example/"), _jget(d, "$.cat_path", "string")),
        title=strip(_jget(d, "$.name", "string")),
        description=strip(_jget(d, "$.short_description", "string")),
        price_raw=_jget(d, "$.final_price", "string"),
        price=_jget(d, "$.final_price", "decimal(18,2)"),
        images=F.transform(media, lambda m: _jget(m, "$.image", "string")),
        variants=_names(F.transform(_jarr(d, "$.attribute[0].value"), lambda v: _jget(v, "$.name", "string"))),
        specs=F.coalesce(specs, F.array()),
    ))


def shopvui_api(p: Page) -> Column:
    i = F.try_variant_get(p.js, "$.item", "variant")
    title = strip(_jget(i, "$.name", "string"))
    return _one(i.isNotNull() & ~F.is_variant_null(i), p.offer(
        **_site_common("shopvui"),
        link=F.concat(F.lit("https://shopvui.example/"), title, F.lit("-i."),
                      _jget(i, "$.shopid", "string"), F.lit("."), _jget(i, "$.itemid", "string")),
        title=title,
        description=strip(_jget(i, "$.description", "string")),
        price_raw=_jget(i, "$.price", "string"),
        price=_jget(i, "$.price", "decimal(18,2)"),
        variants=F.transform(_jarr(i, "$.models"), lambda m: F.struct(
            _jget(m, "$.name", "string").alias("name"), _jget(m, "$.price", "decimal(18,2)").alias("price"))),
        images=F.transform(_jarr(i, "$.images"),
                           lambda x: F.concat(F.lit("https://cf.shopvui.example/file/"), _jget(x, "$", "string"))),
        specs=F.transform(_jarr(i, "$.attributes"), lambda a: F.struct(
            _jget(a, "$.name", "string").alias("key"), _jget(a, "$.value", "string").alias("value"))),
    ))


# -- which pages each profile reads ------------------------------------------------------------

Profile = Callable[[Page], Column]

def API() -> Column:
    return F.col("url").contains("/api/")


def DETAIL() -> Column:
    return F.col("kind") == "detail"


def LISTING() -> Column:
    return F.col("kind").isin("start", "listing")


def ITEM_API() -> Column:
    return F.col("url").contains("/api/v2/item/get")


class Branch:
    """A profile with the pages it reads and the inputs it needs."""

    def __init__(self, name: str, site: str, pages: Callable[[], Column], profile: Profile,
                 html: bool = False, json: Callable[[], Column] | None = None,
                 fragment: Callable[[Column], Column] | None = None):
        self.name, self.site, self.pages, self.profile = name, site, pages, profile
        self.html, self.json, self.fragment = html, json, fragment


def _html_branch(site: str, profile: Profile) -> Branch:
    return Branch(site, site, DETAIL, profile, html=True)


BRANCHES: dict[str, Branch] = {b.name: b for b in [
    _html_branch("phonebay", phonebay),
    _html_branch("daymart", daymart),
    _html_branch("cellhub", cellhub),
    _html_branch("namstore", namstore),
    _html_branch("kimdien", kimdien),
    _html_branch("minhan", minhan),
    _html_branch("newsshop", newsshop),
    _html_branch("hoangphat", hoangphat),
    Branch("shopvui_html", "shopvui", lambda: DETAIL() & ~API(), shopvui_html, html=True),
    Branch("shopvui_api", "shopvui", lambda: DETAIL() & ITEM_API(), shopvui_api, json=lambda: F.col("body")),
    Branch("bazaro_detail", "bazaro", DETAIL, bazaro_detail, html=True,
           json=lambda: F.regexp_extract(F.col("body"), BAZARO_APP_RUN, 1),
           fragment=lambda js: F.try_variant_get(js, "$.data.root.fields.product.highlights", "string")),
    Branch("bazaro_listing", "bazaro", LISTING, bazaro_listing,
           json=lambda: F.regexp_extract(F.col("body"), BAZARO_PAGE_DATA, 1)),
    Branch("giaonhanh", "giaonhanh", DETAIL, giaonhanh, json=lambda: F.col("body"),
           fragment=lambda js: F.try_variant_get(js, "$.result.data.description", "string")),
]}
# The parked fuller variant of the rendered shopvui extractor; not part of the site union.
VARIANT_BRANCHES = {
    "shopvui_html_full": Branch("shopvui_html_full", "shopvui", lambda: DETAIL() & ~API(), shopvui_html_full,
                                html=True),
}
UNION_BRANCHES = list(BRANCHES)


def _nonempty_json(text: Column) -> Column:
    return F.when(text != "", text)


def extract_pages(pages: DataFrame, branches: Iterable[str] = tuple(UNION_BRANCHES), keep_body: bool = False,
                  json_needed: Callable[[], Column] | None = None,
                  json_scope: Callable[[], Column] | None = None,
                  fields: tuple[str, ...] | None = None) -> DataFrame:
    """Page-level extraction in one pass over ``pages``: each 2xx page the profiles read, with
    ``offers`` (its array of offer structs, empty when its gate fails or its JSON is
    unreadable).

    With ``json_needed`` (the JSON text each page's extractor needs, null when none) the same
    pass also flags ``bad_json`` for every page in ``json_scope`` whose JSON is missing or not
    valid, so unreadable pages are found without reading bodies again.  With ``fields``, the other
    fields of the offers are null and cost no selectors.
    """
    plan = _profile_columns(tuple(branches), json_needed, json_scope, fields)
    chosen, conds, any_page = plan["chosen"], plan["conds"], plan["any_page"]
    sel = pages.filter(F.col("status").between(200, 299) & any_page)

    cols = [F.col(c) for c in ("page_id", "site", "kind", "run_id", "fetched_at", "url", "body")]
    sel = sel.select(*cols, plan["js"].alias("_js"), plan["bad"].alias("bad_json"))
    sel = sel.select(*cols, "_js", "bad_json", plan["tidy"].alias("_tidy"))
    sel = sel.select(*cols, "_js", "bad_json", plan["xml"].alias("_xml"), plan["frag"].alias("_frag_xml"))
    extra = ["body"] if keep_body else []
    sel = sel.select("page_id", "site", "kind", "run_id", "fetched_at", "url", "body", "_js", "bad_json",
                     *plan["selectors"])
    return sel.select("page_id", "site", "kind", "run_id", "fetched_at", "url", *extra,
                      plan["offers"].alias("offers"), "bad_json")


def _case(values: list[tuple[Column, Column]], default: Column | None = None) -> Column:
    expr = None
    for cond, value in values:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


_PLANS: dict = {}


def _profile_columns(branches: tuple[str, ...], json_needed, json_scope, fields: tuple[str, ...] | None = None) -> dict:
    """The column expressions of the chosen profiles.

    They depend only on column names, not on the input DataFrame, and building them takes
    thousands of calls into the JVM, so they are built once per Spark context and reused.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    jsc = getattr(sc, "_jsc", None)
    key = (id(jsc), branches, json_needed, json_scope, fields)
    cached = _PLANS.get(key) if jsc is not None else None
    if cached is not None and cached["jsc"] is jsc:
        return cached
    chosen = [BRANCHES.get(b) or VARIANT_BRANCHES[b] for b in branches]
    conds = [(F.col("site") == b.site) & b.pages() for b in chosen]
    any_page = conds[0]
    for c in conds[1:]:
        any_page = any_page | c
    if json_scope is not None:
        any_page = any_page | json_scope()
    needs_html = None
    for c in [c for c, b in zip(conds, chosen) if b.html]:
        needs_html = c if needs_html is None else needs_html | c
    json_pairs = [(c, _nonempty_json(b.json())) for c, b in zip(conds, chosen) if b.json is not None]
    if json_needed is not None:
        text = json_needed()
        bad = text.isNotNull() & ((F.coalesce(text, F.lit("")) == "") | F.try_parse_json(text).isNull())
    else:
        bad = F.lit(None).cast("boolean")
    # only specifications are read from fragments
    frag_pairs = [(c, b.fragment(F.col("_js"))) for c, b in zip(conds, chosen)
                  if b.fragment is not None and (fields is None or "specs" in fields)]
    profiles = []
    for c, b in zip(conds, chosen):
        page = Page(b.name, fields)
        profiles.append((c, b.profile(page), page))
    html = [F.when(needs_html, F.col("body"))] if needs_html is not None else []
    fragment = [_case(frag_pairs)] if frag_pairs else []
    no_xml = F.lit(None).cast("string")
    plan = {
        "jsc": jsc,
        "chosen": chosen,
        "conds": conds,
        "any_page": any_page,
        "js": F.try_parse_json(_case(json_pairs)) if json_pairs else F.lit(None).cast("variant"),
        "bad": bad,
        "tidy": tidy_parts(*html, *fragment) if html or fragment else F.lit(None).cast("array<string>"),
        "xml": F.col("_tidy")[0] if html else no_xml,
        "frag": F.col("_tidy")[len(html)] if fragment else no_xml,
        "selectors": [col for c, _, page in profiles for col in page.selector_columns(c)],
        "offers": _case([(c, offers) for c, offers, _ in profiles], _no_offers()),
    }
    if jsc is not None:
        _PLANS[key] = plan
    return plan


def offers_from_pages(results: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per offer of page-level results, with its position on the page."""
    extra = ["body"] if keep_body else []
    # the outer form: a plain posexplode makes the optimizer add a size(offers) > 0 filter
    # below it, which would evaluate every selector of the page a second time
    exploded = results.select("page_id", "site", "run_id", "fetched_at", *extra,
                              F.posexplode_outer("offers").alias("pos", "o")).filter(F.col("pos").isNotNull())
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "site", "run_id", "fetched_at", "o.*", *extra
    ).select(*OFFER_COLUMNS, *extra)


def extract_offers(pages: DataFrame, branches: Iterable[str] = tuple(UNION_BRANCHES),
                   keep_body: bool = False, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Offers of the given profiles, one pass over ``pages``.

    Returns the offer columns with (page_id, pos), plus the page ``body`` when ``keep_body``;
    a page stored twice gives its offers twice (see ``union_sites`` for the merged table).  With
    ``fields``, only these follow the page's columns, and nothing else is looked up on the pages.
    """
    offers = offers_from_pages(extract_pages(pages, branches, keep_body, fields=fields), keep_body)
    return offers if fields is None else offers.select(*PAGE_KEYS, *fields, *(["body"] if keep_body else []))


def offers_of(pages: DataFrame, branch: str) -> DataFrame:
    """One profile's offers, each stored page once."""
    return extract_offers(pages, [branch]).dropDuplicates(["page_id", "pos"])


def union_sites(pages: DataFrame) -> DataFrame:
    """All sites' offers in one table, one row per (page_id, pos).

    Copies of a stored page are exact, so they give identical offers; merging on the offer
    key shuffles offers (small) instead of page bodies (large).
    """
    return extract_offers(pages, UNION_BRANCHES).dropDuplicates(["page_id", "pos"])


# Display price text of each HTML product profile, before any gate.
PRICE_TEXT = {
    "phonebay": phonebay_price,
    "daymart": daymart_price,
    "cellhub": cellhub_price,
    "namstore": namstore_price,
    "kimdien": kimdien_price,
    "minhan": minhan_price,
    "newsshop": newsshop_price,
    "hoangphat": hoangphat_price,
    "shopvui": shopvui_price,
}


def extract_price_text(pages: DataFrame) -> DataFrame:
    """``pages`` (HTML product pages of the sites above) with their ``price_raw``."""
    tidy = pages.withColumn("_xml", tidy_html(F.col("body")))
    expr, selectors = None, []
    for site, fn in PRICE_TEXT.items():
        cond = F.col("site") == site
        page = Page(site)
        value = fn(page)
        selectors += page.selector_columns(cond)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    tidy = tidy.select(*pages.columns, *selectors)
    return tidy.withColumn("price_raw", F.coalesce(expr, F.lit(""))).select(*pages.columns, "price_raw")
