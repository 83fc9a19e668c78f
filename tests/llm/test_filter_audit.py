import random
import re
from itertools import permutations

from offerforge.llm.filter_audit import audit, failed_text_filters


def fails(rows):
    """The filters that each row fails, by plain loops."""
    out = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((other or "") == text and (-1 if j is None else j) < (-1 if i is None else i) for j, other, *_ in rows)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text), smaller]
        out.append({f for f, failed in zip("ABCDE", tests, strict=True) if failed})
    return out


def brute_force(rows):
    failed, out, removed_by = fails(rows), {}, {}
    parts = {row[2] or "" for row in rows}
    for part in parts:
        own = [(f, row[3], row[4]) for f, row in zip(failed, rows, strict=True) if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                redundant = sum(name in d[0] for d in own) - len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(d[0] == {name} for d in own),
                                          sum(bool(d[1]) for d in gone), sum(bool(d[2]) for d in gone)]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    return {(part, order, step, *counts, removed_by[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def test_counts_equal_brute_force(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for i in range(200):
        text = r.choice([" ", "\n", "\t ", "\x0b"]).join(r.choices(words[:r.choice([60, 900])], k=r.choice([3, 99, 100, 150])))
        text = r.choice([str, str.upper, lambda t: t + " a|b", lambda t: " " + t + " É\xa0Ä\x85 x"])(text)
        rows.append((i, text, r.choice(["en", "de", "", None]), r.choice([True, False, None]), r.choice([True, False])))
    rows += [(1000 + i, rows[r.randrange(200)][1], "en", None, True) for i in range(60)]
    rows += [(2000, None, "en", True, True), (2001, "", "xx", True, True), (None, "", "en", True, False), (2000, None, "en", True, True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, good boolean, toxic boolean").repartition(4)
    found = [tuple(x) for x in audit(failed_text_filters(docs), list("ABCDE"), "lang", ["good", "toxic"]).collect()]
    assert len(found) == 600 * 4
    assert set(found) == brute_force(rows)


def test_columns_of_other_names_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", "kept", 5)], "doc_id bigint, text string, removed string, A int")
    flags = failed_text_filters(docs)
    assert sorted(flags.columns) == ["A", "B", "C", "D", "E", "doc_id", "removed"]
    assert audit(flags, ["A", "B"], "removed").count() == 4
    assert audit(flags.where("false"), ["A"], "removed").count() == 0
