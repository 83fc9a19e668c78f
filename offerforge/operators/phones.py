"""Phones across shops: the same phone by its title, its prices, specification sheet and brand."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offerforge.operators.history import ord_col
from offerforge.operators.joins import small_side

#: Shops whose specifications are texts of the form "name: value".
COLON_SPECS = ["newsshop", "bazaro"]
#: Shops whose specifications are names and values in turn.
ALTERNATING_SPECS = ["daymart", "cellhub", "kimdien", "minhan"]
#: A run of letters and digits, or any other character but white space.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()).split()), na_action="ignore")


def model_form(text: Column) -> Column:
    """Text as titles are compared: composed, lower-cased, one space for each run of white space."""
    return _composed(text)


def current_offers(kept: DataFrame) -> DataFrame:
    """The latest offer of each (domain, link)."""
    rest = [c for c in kept.columns if c not in ("domain", "link")]
    return kept.groupBy("domain", "link").agg(F.max_by(F.struct(*rest), ord_col()).alias("o")).select("domain", "link", "o.*")


def with_model(offers: DataFrame) -> DataFrame:
    """Offers with their title's ``model`` form; those with a blank title go."""
    return offers.withColumn("model", model_form(F.col("title"))).where("model != ''")


def compare_shops(kept: DataFrame) -> DataFrame:
    """Per phone, the range of its current prices over all shops and the cheapest offer.

    Of equally cheap offers that with the smallest (domain, link) counts.
    """
    now = with_model(current_offers(kept.select("page_id", "pos", "fetched_at", "domain", "link", "title", "price")))
    best = F.min_by(F.struct("domain", "link", "fetched_at"), F.struct("price", "domain", "link")).alias("best")
    out = now.groupBy("model").agg(F.countDistinct("domain").alias("shops"), F.count(F.lit(1)).alias("offers"),
                                   F.min("price").alias("low_price"), F.max("price").alias("high_price"), best)
    return out.select("model", "shops", "offers", "low_price", "high_price", F.col("best.domain").alias("best_domain"),
                      F.col("best.link").alias("best_link"), F.col("best.fetched_at").alias("best_seen_at"))


def stated_specs() -> Column:
    """What an offer's specifications state, as an array of (name, value), by the way its shop lists them."""
    keyed = F.filter("specs", lambda s: s["key"].isNotNull())
    plain = F.transform(F.filter("specs", lambda s: s["key"].isNull()), lambda s: s["value"])

    def pair(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    def at_colon(text: Column) -> Column:
        return pair(F.regexp_extract(text, r"^([^:]*):", 1), F.regexp_extract(text, r"(?s)^[^:]*:(.*)$", 1))

    in_turn = F.transform(F.sequence(F.lit(0), F.floor(F.size(plain) / 2).cast("int")), lambda i: pair(F.get(plain, 2 * i), F.get(plain, 2 * i + 1)))
    unkeyed = F.when(F.col("site").isin(COLON_SPECS), F.transform(plain, at_colon)).when(F.col("site").isin(ALTERNATING_SPECS), in_turn)
    return F.concat(F.transform(keyed, lambda s: pair(s["key"], s["value"])), F.coalesce(unkeyed, F.array().cast("array<struct<name:string,value:string>>")))


def spec_sheets(kept: DataFrame) -> DataFrame:
    """One specification sheet per phone: of each attribute the value that most shops state.

    The latest offer with specifications of each (domain, link) counts.  On ties the smallest value wins.
    """
    listed = kept.where(F.size("specs") > 0).select("page_id", "pos", "fetched_at", "site", "domain", "link", "title", "specs")
    stated = with_model(current_offers(listed)).select("model", "domain", F.explode_outer(stated_specs()).alias("s"))
    stated = stated.select("model", "domain", model_form(F.col("s.name")).alias("attribute"), model_form(F.col("s.value")).alias("value"))
    # a set of shops is as short as the list of shops
    values = stated.where("attribute != '' AND value != ''").groupBy("model", "attribute", "value").agg(F.collect_set("domain").alias("by"))
    best = F.min_by(F.struct("value", F.size("by").cast("bigint").alias("shops")), F.struct(-F.size("by"), "value")).alias("best")
    return values.groupBy("model", "attribute").agg(best, F.size(F.array_distinct(F.flatten(F.collect_list("by")))).cast("bigint").alias("all_shops"),
                                                    F.count(F.lit(1)).alias("choices")).select(
        "model", "attribute", "best.value", "best.shops", "all_shops", "choices")


def known_brands(stated: DataFrame, categories: DataFrame) -> DataFrame:
    """Brands by their compared form, each in one spelling: a category's name first, else the smallest.

    Both tables have a column ``brand``.
    """
    names = categories.select("brand", F.lit(0).alias("rank")).unionByName(stated.select("brand", F.lit(1).alias("rank"))).distinct()
    names = names.withColumn("form", model_form(F.col("brand"))).where("form != ''")
    return names.groupBy("form").agg(F.min_by("brand", F.struct("rank", "brand")).alias("brand"))


def fill_brands(offers: DataFrame, brands: DataFrame) -> DataFrame:
    """Every offer with its stated brand or, lacking one, the brand that its title names.

    ``brands`` comes from :func:`known_brands`.  A title names a brand that stands in it between
    characters that are no letters or digits; the longest counts, then the first.  Titles meet only
    the brands that begin with one of their words, and each different title is looked at once.
    """
    has_brand = F.coalesce(F.col("brand").rlike(r"(?U)\S"), F.lit(False))
    titles = offers.where(~has_brand & F.col("title").isNotNull()).select("title").distinct().withColumn("form", model_form(F.col("title")))
    words = titles.select("title", "form", F.explode_outer(F.array_distinct(F.regexp_extract_all("form", F.lit(TOKEN), F.lit(0)))).alias("word"))
    escaped = F.regexp_replace("form", r"([^\p{L}\p{N}\s])", r"\\$1")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), escaped, F.lit(r"(?![\p{L}\p{N}])"))
    by_word = brands.select(F.regexp_extract("form", TOKEN, 0).alias("word"), "brand", pattern.alias("pattern"), F.length("form").alias("length"))
    found = words.join(small_side(by_word), "word").withColumn("at", F.regexp_instr("form", F.col("pattern"))).where("at > 0")
    named = found.groupBy("title").agg(F.min_by("brand", F.struct(-F.col("length"), "at")).alias("named"))
    out = offers.join(named, "title", "left")
    brand = F.when(has_brand, F.col("brand")).otherwise(F.col("named"))
    source = F.when(has_brand, "offer").when(F.col("named").isNotNull(), "title")
    return out.select("page_id", "pos", "site", "link", "title", brand.alias("brand"), source.alias("source"))
