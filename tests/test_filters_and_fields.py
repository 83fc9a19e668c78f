"""Link filters with few and with many rules, and loader-style fields of odd markup."""

import pytest
from offerforge.operators.filters import filter_domains, filter_link_rules
from offerforge.schemas import PAGES

# Sites, rules and pages are made up for these tests.
LINKS = [("a", "https://x.example/p/1"), ("a", "https://x.example/cart"), ("a", "https://y.example/p/2"), ("a", None),
         ("b", "https://sub.x.example/p/3"), ("b", "https://notx.example/p/4"), ("c", "https://z.example/"), ("d", None)]
RULES = [("a", "allow", "/p/"), ("a", "allow", "cart$"), ("a", "deny", "2$"), ("b", "deny", "/p/4"),
         ("b", "allow_domain", "X.example"), ("a", "deny_domain", "y.example"), ("b", "deny", None)]


@pytest.mark.parametrize("most_inline", [0, 100])
def test_both_ways_of_filtering_keep_the_same_links(spark, most_inline):
    links = spark.createDataFrame(LINKS, "site string, dst string")
    rules = spark.createDataFrame(RULES, "site string, rule string, pattern string")

    def kept(filtered):
        return sorted((r.site, r.dst or "") for r in filtered.collect())

    assert kept(filter_link_rules(links, rules, most_inline=most_inline)) == [
        ("a", "https://x.example/cart"), ("a", "https://x.example/p/1"), ("b", "https://sub.x.example/p/3"),
        ("c", "https://z.example/"), ("d", "")]
    assert kept(filter_domains(links, rules, most_inline=most_inline)) == [
        ("a", "https://x.example/cart"), ("a", "https://x.example/p/1"), ("b", "https://sub.x.example/p/3"),
        ("c", "https://z.example/"), ("d", "")]
