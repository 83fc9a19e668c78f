import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np

from offerforge.llm import jaccard
from offerforge.llm.components import components
from offerforge.llm.jaccard import near_duplicates, rare_links, shingle_sets, signatures


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", plain)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in texts}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for a, b in combinations([i for i in sorted(texts) if sets[i]], 2):
        if min(len(sets[a]), len(sets[b])) * 4 >= 3 * max(len(sets[a]), len(sets[b])):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                a, b = sorted((root(a), root(b)))
                part[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}


def test_components_equal_brute_force(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts, passage = {}, r.choices(words, k=60)
    for size in (1, 2, 4, 5, 6, 8, 9, 12, 20, 31, 33, 50, 70, 130, 260, 600, 1500):
        for _ in range(6):
            base = r.choices(words, k=size)
            for copy in range(6):
                text = list(base)
                for _ in range(r.randrange(0, max(1, size // 30) + 1)):
                    text[r.randrange(size)] = r.choice(words)
                text = text[:max(1, size - r.randrange(0, 1 + size // 12))] + r.choices(words, k=r.randrange(0, 1 + size // 12))
                texts[len(texts)] = " ".join(text).upper() if copy == 3 else "\n ".join(text)
    for _ in range(150):  # documents that share only a passage, or hardly more than it
        texts[len(texts)] = " ".join(passage + r.choices(words, k=r.choice([3, 9, 15, 60])))
    texts |= {len(texts): None, len(texts) + 1: "", len(texts) + 2: " \n\t", len(texts) + 3: "Ä ä É"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, size string").repartition(5)
    assert found(docs) == brute_force(texts)


def test_stored_documents_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert found(docs) == brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_pairs_at_the_threshold_share_signatures():
    for seed in range(3000):
        r = np.random.default_rng(seed)
        both = r.integers(0, 1 << 64, int(r.choice([44, 63, 127, 255, 510, 1020])), np.uint64)
        part = both[:-(-3 * len(both) // 4)]
        assert len(np.intersect1d(signatures(np.sort(part)), signatures(np.sort(both)))) > 1


def test_a_passage_in_all_documents_makes_no_group(spark):
    r = np.random.default_rng(1)
    passage = r.integers(0, 1 << 62, 150)
    rows = [(i, np.concatenate([passage, r.integers(0, 1 << 62, 100)]).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[i][1][:-20]) for i in range(30)]
    links = rare_links(spark.createDataFrame(rows, "id bigint, shingles array<bigint>"))
    assert {tuple(x) for x in links.collect()} == {(i, 1000 + i) for i in range(30)}


def test_groups_of_many_tiles_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 16)
    monkeypatch.setattr(jaccard, "SHARED", 3)
    r = random.Random(3)
    texts, text = {}, [f"w{i}" for i in range(80)]
    for i in range(300):  # each text differs from the one before in a word: a long chain of links
        if i % 60 == 0:
            text = [f"w{k}" for k in range(40)] + [f"v{i}-{k}" for k in range(60)]
        text[r.randrange(100)] = f"x{i}"
        texts[i] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert found(docs) == brute_force(texts)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (2, "A B"), (None, None)], "doc_id bigint, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id) == [(2, 2), (3, 2), (3, 2)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None, None]
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (3000, 2999)]
    rows = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)} | {3000: 2999, 2999: 2999}
    assert {r.node: r.component for r in rows} == expected


def test_hashing_many_texts_takes_little_memory():
    texts = [f"word{i} ".encode() * 100 for i in range(4000)]
    shingle_sets(texts[:1])
    tracemalloc.start()
    shingle_sets(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 << 20
