import random

from offerforge.llm.line_chunks import remove_repeated_chunks


def lines(prefix, n):
    return [f"{prefix} line {i} with some words" for i in range(n)]


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = lines("shared", 30)
    rows = [(i, "\n".join(lines(f"own{i}", i % 7 + 1) + passage + lines(f"tail{i}", i % 3)), i) for i in range(1, 40)]
    rows += [(100, None, 0), (101, "", 0), (102, "one line", 0), (103, "one line", 0), (None, "\n".join(passage), 0), (7, rows[6][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines int")
    found = remove_repeated_chunks(docs).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r for r in found}
    original = {r[0]: r[1] for r in rows}
    assert texts[None].text == original[None]  # the smallest id keeps the passage
    for i in range(1, 40):
        own = [x for x in original[i].split("\n") if "shared" not in x]
        left = texts[i].text.split("\n")
        assert [x for x in left if "shared" not in x] == own
        assert texts[i].lines_removed == original[i].count("\n") + 1 - len(left) >= 20
    assert sum(r.doc_id == 7 for r in found) == 2 and len({r.text for r in found if r.doc_id == 7}) == 1
    assert [texts[i].text for i in (100, 101, 102, 103)] == [None, "", "one line", "one line"]


def test_first_copy_inside_one_document_stays(spark):
    passage = lines("again", 12)
    docs = spark.createDataFrame([(1, "\n".join(passage * 3))], "doc_id bigint, text string")
    left = remove_repeated_chunks(docs).first().text.split("\n")
    assert left[:12] == passage and len(left) < 30


def test_short_passages_go_whatever_stands_around_them(spark):
    rows, expected = [], {}
    for n in range(2, 7):
        for k in range(20):
            before, after = lines(f"before {n} {k}", k % 5), lines(f"after {n} {k}", k % 4)
            passage = lines(f"shared {n}", n)
            rows.append((100 * n + k, "\n".join(before + passage + after)))
            expected[100 * n + k] = ("\n".join(before + after if k else passage), n if k else 0)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_chunks(docs).collect()} == expected


def test_blank_lines_make_no_passage(spark):
    texts = ["a\n\n\nb", "c\n\n\nd", "x\na\n\n\nb\ny", "a\n\n", "same\nsame\nsame", "e\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert found == dict(enumerate(texts)) | {2: "x\ny"}


def brute_force(texts):
    """The texts without repeated passages, by plain loops over all pairs of neighbouring lines."""
    first, chunks = {}, []
    for i, text in sorted(texts.items()):
        lines = text.split("\n")
        full = [n for n, line in enumerate(lines) if any(c.isalnum() for c in line)]
        for a, b in zip(full, full[1:], strict=False):
            chunk = tuple(lines[a:b + 1])
            chunks.append((i, a, b, chunk))
            first.setdefault(chunk, (i, a, b))
    again = {c for i, a, b, c in chunks if first[c] != (i, a, b)}
    kept = {(i, n) for c in again for i, a, b in [first[c]] for n in range(a, b + 1)}
    gone = {(i, n) for i, a, b, c in chunks if first[c][0] != i or a > first[c][2] for n in range(a, b + 1)} - kept
    return {i: "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in texts.items()}


def test_texts_equal_brute_force(spark):
    r = random.Random(6)
    stock = [f"line {i}" for i in range(60)] + ["", "}", "  )", " "]
    passages = [r.choices(stock, k=r.randrange(2, 9)) for _ in range(12)]
    texts = {i: "\n".join(sum((r.choice([r.choice(passages), [f"own {i} {k}"], [r.choice(stock)]]) for k in range(r.randrange(1, 9))), [])) for i in range(250)}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id bigint, text string, _removed int, doc1 int").repartition(4)
    found = remove_repeated_chunks(docs).collect()
    assert {r.doc_id: r.text for r in found} == brute_force(texts) != texts
    assert all((r["_removed"], r.doc1) == (1, 2) for r in found)


def test_shared_closing_brackets_stay(spark):
    texts = {1: "def a(x) {\n  if (x) {\n    f(x)\n  }\n}", 2: "def b(y) {\n  while (y) {\n    g(y)\n  }\n}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()} == texts


def test_of_overlapping_passages_each_stays_whole_somewhere(spark):
    docs = spark.createDataFrame([(1, "x\ny"), (2, "x\ny\nz"), (3, "w\ny\nz")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()} == {1: "x\ny", 2: "y\nz", 3: "w"}


def test_a_very_long_text(spark):
    passage = lines("shared", 3)
    docs = spark.createDataFrame([(1, "\n".join(passage)), (2, "\n".join(lines("own", 30_000) + passage))], "doc_id bigint, text string")
    assert {r.doc_id: r.lines_removed for r in remove_repeated_chunks(docs).collect()} == {1: 0, 2: 3}


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id string, text string")).count() == 0
