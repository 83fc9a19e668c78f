import math
import random

from offerforge.llm import hard_negatives
from offerforge.llm.hard_negatives import mine


def brute_force(rows, is_anchor, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for a in filter(is_anchor, rows):
        score = {i: sum(x * y for x, y in zip(rows[a][1], v, strict=False)) for i, (_, v) in rows.items() if i != a}
        ordered = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ordered if rows[i][0] == rows[a][0]][:positives]:
            inside = [i for i in ordered if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(inside[:negatives], 1)}
    return out


def made_rows(count, size=6):
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = r.choice(centres)
        rows.append((i, r.randrange(3), [round(c + r.gauss(0, 0.4), 1) for c in centre]))  # few digits: many ties
    return rows


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)  # several passes
    rows = made_rows(400)
    rows += [(1000, None, [1.0] * 6), (1005, 1, None), (1010, 1, [1.0, None, 1.0]), (1015, 1, [float("nan")] * 6), (1020, 2, [float("inf")] * 6),
             (None, 1, [1.0] * 6), (1025, 2, []), (1030, 1, [2.0]), (1035, 1, [1.0] * 9), (1040, 7, [0.5] * 6), (1045, 0, [0.0] * 6)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, label int, embedding array<float>, score string").repartition(5)
    vectors = vectors.unionByName(vectors.where("vec_id = 5"))
    single = [(i, label, None if v is None else [None if x is None else spark_float(x) for x in v]) for i, label, v in rows]
    found = [tuple(r) for r in mine(vectors, "vec_id % 5 = 0").collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == brute_force(single, lambda i: i % 5 == 0)


def spark_float(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_large_components_are_exact(spark):
    rows = [(i, i % 2, [1e6 + i, 3e6 - i]) for i in range(20)] + [(20, 0, [6e5, 2e6]), (21, 1, [6.1e5, 2e6])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    assert {tuple(r) for r in mine(vectors, "vec_id < 4").collect()} == brute_force(rows, lambda i: i < 4) != set()


def test_no_anchors(spark):
    vectors = spark.createDataFrame(made_rows(10), "vec_id bigint, label int, embedding array<double>")
    assert mine(vectors, "vec_id < 0").count() == 0 == mine(vectors.where("false"), "true").count()
