"""Per-site link filters: regular-expression rules and allowed or denied domains.

The rules are a configuration table, usually a few rows per site.  A small one becomes one
literal alternation per site inside a ``CASE site`` expression, so that every link is tested
with precompiled patterns and nothing is shuffled.  A larger one is joined on the site; both
ways keep the same links.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.functions.urls import host

#: Rule tables of up to this many rows are written into the plan.
MOST_INLINE = 10_000


def _alternation(url: Column, patterns: list[str]) -> Column:
    return url.rlike("|".join(f"(?:{p})" for p in patterns))


def _host_in(h: Column, domains: list[str]) -> Column:
    out = F.lit(False)
    for d in sorted({d.lower() for d in domains}):
        out = out | (h == d) | h.endswith("." + d)
    return out


def _inline(links: DataFrame, rules: DataFrame, allow: str, matches: Callable[[list[str]], Column]) -> DataFrame:
    by_site: dict[str, dict[str, list[str]]] = {}
    for row in rules.orderBy("site", "rule", "pattern").collect():
        by_site.setdefault(row["site"], {}).setdefault(row["rule"], []).append(row["pattern"])
    kept = F.when(F.lit(False), F.lit(True))
    for site, kinds in by_site.items():
        ok = F.lit(True)
        for rule, patterns in kinds.items():
            ok = ok & (matches(patterns) if rule == allow else ~matches(patterns))
        kept = kept.when(F.col("site") == site, F.coalesce(ok, F.lit(False)))
    return links.filter(kept.otherwise(True))


def _joined(links: DataFrame, rules: DataFrame, allow: str, match: Column) -> DataFrame:
    rules = rules.select(F.col("site").alias("_site"), "rule", F.col("pattern").alias("_pattern"))
    allowed, denied = rules.where(F.col("rule") == allow), rules.where(F.col("rule") != allow)
    same = F.col("site") == F.col("_site")
    kept = links.join(denied, same & F.coalesce(match, F.lit(True)), "left_anti")
    free = kept.join(allowed.select("_site").distinct(), same, "left_anti")
    return kept.join(allowed, same & match, "left_semi").unionByName(free)


def _rules(rules: DataFrame, kinds: list[str]) -> DataFrame:
    return rules.filter(F.col("rule").isin(kinds)).select("site", "rule", "pattern").dropna().distinct()


def filter_link_rules(links: DataFrame, rules: DataFrame, url_col: str = "dst", most_inline: int = MOST_INLINE) -> DataFrame:
    """Links whose URL matches an allow pattern of their site (or the site has none) and no
    deny pattern.  Patterns are searched anywhere, case-sensitive, used as written."""
    picked, url = _rules(rules, ["allow", "deny"]), F.col(url_col)
    if picked.count() <= most_inline:
        return _inline(links, picked, "allow", lambda patterns: _alternation(url, patterns))
    return _joined(links, picked, "allow", F.rlike(url, F.col("_pattern")))


def filter_domains(links: DataFrame, rules: DataFrame, url_col: str = "dst", most_inline: int = MOST_INLINE) -> DataFrame:
    """Links whose host is an allowed domain of their site or a subdomain of one (every host
    when the site lists none), and not a denied one."""
    picked, h = _rules(rules, ["allow_domain", "deny_domain"]), host(F.col(url_col))
    if picked.count() <= most_inline:
        return _inline(links, picked, "allow_domain", lambda domains: _host_in(h, domains))
    domain = F.lower("_pattern")
    return _joined(links, picked, "allow_domain", (h == domain) | h.endswith(F.concat(F.lit("."), domain)))
