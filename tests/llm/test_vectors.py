import numpy as np
import pytest

from offerforge.llm.near_vectors import near_duplicates
from offerforge.llm import vector_search
from offerforge.llm.vector_search import fit, nearest

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 16, [1.0, None] * 8, [NAN] + [1.0] * 15, [INF] + [1.0] * 15]


def table(spark, x, labels):
    rows = [(i, [float(v) for v in r], labels[i], "x") for i, r in enumerate(x)]
    rows += [(10_000 + 20 * i, v, 1, "x") for i, v in enumerate(ODD)] + [(None, [1.0] * 16, 1, "x")]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, id string")


def test_nearest_recall_and_exact_scores(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal((3000, 16)) * random.uniform(0.5, 2, (3000, 1))
    x[100:400] = x[100]  # a large group of equal vectors
    x = x.astype(np.float32).astype(float)
    found = nearest(table(spark, x, [1] * 3000), "vec_id % 50 = 0", k=10).toPandas()
    hits = 0
    for q in range(0, 3000, 50):
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        score = x @ x[q]
        score[q] = -INF
        assert own.score.to_numpy() == pytest.approx(score[own.vec_id.to_numpy()], abs=1e-12)
        assert (np.diff(own.score) <= 0).all()
        hits += (own.score.to_numpy() >= np.sort(score)[-10] - 1e-9).sum()
    assert hits / (60 * 10) >= 0.9
    same = found[found.query_id == 150].sort_values("rank")
    if same.score.nunique() == 1:
        assert list(same.vec_id) == list(range(100, 110))


def test_recall_on_stored_embeddings_with_many_lists(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST", 64)
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [r for r in vectors.select("vec_id", "embedding").collect() if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = nearest(vectors, "vec_id % 20 = 0").toPandas().groupby("query_id")
    hits = []
    for at in np.flatnonzero((ids % 20 == 0) & x.any(axis=1)):
        score = np.where(ids == ids[at], -INF, x @ x[at])
        own = found.get_group(ids[at])
        assert list(own["rank"]) == list(range(1, 21)) and own.vec_id.is_unique
        hits.append((own.score.to_numpy() >= np.sort(score)[-20] - 1e-9).mean())
    assert np.mean(hits) >= 0.9


def test_lists_grow_with_the_table_and_equal_vectors_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST", 16)
    random = np.random.default_rng(4)
    x = random.standard_normal((6400, 8)).tolist()
    lists = [fit(spark.createDataFrame(list(enumerate(x[:n])), "id bigint, vector array<double>"), 3)[0].lists for n in (400, 1600, 6400)]
    assert lists == [25, 100, 400]
    copies = spark.range(4000).selectExpr("id AS vec_id", "IF(id < 3990, array(1D, 2D), array(0.5D, CAST(id AS DOUBLE) / 4000)) AS embedding")
    monkeypatch.setattr(vector_search, "LIST", 1024)
    seen = {}
    monkeypatch.setattr(vector_search, "stored", lambda df, name, put=vector_search.stored: seen.setdefault(name, put(df, name)))
    found = nearest(copies, "vec_id % 2 = 0", k=3)
    assert (seen["different-vectors"].count(), seen["queries"].count()) == (14, 6)
    got = {q: [] for q in range(0, 4000, 2)}
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert all(got[q] == [i for i in range(4) if i != q][:3] for q in got)


def test_nearest_with_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest(few, "vec_id % 20 = 0", k=5).collect()}
    assert found == {(0, 1): 3, (0, 2): 20, (20, 1): 3, (20, 2): 0}
    assert nearest(few.where("false"), "vec_id % 20 = 0").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(2)
    x = random.standard_normal((1500, 16))
    for start, size, noise in ((0, 30, 0.02), (100, 200, 0.05), (400, 40, 0.0), (500, 60, 0.11)):
        x[start:start + size] = x[start] + noise * random.standard_normal((size, 16))
    x = x.astype(np.float32).astype(float)
    labels = [None if i % 97 == 0 else 1 + (i % 11 == 0) for i in range(1500)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    known = np.array([0 if v is None else v for v in labels])
    linked = (unit @ unit.T >= 0.98) & (known[:, None] == known[None, :]) & (known > 0)[:, None]
    np.fill_diagonal(linked, False)
    parts = np.arange(1500)
    for _ in range(1500):
        new = np.minimum(parts, np.where(linked, parts[None, :], 1500).min(axis=1))
        if (new == parts).all():
            break
        parts = new
    found = near_duplicates(table(spark, x, labels), 0.98).collect()
    assert len(found) == 1500 + len(ODD) + 1
    for r in found:
        expected = (linked[r.vec_id].sum(), parts[r.vec_id]) if r.vec_id is not None and r.vec_id < 1500 else (0, r.vec_id)
        assert (r.n_links, r.component_id) == expected, r
        assert r.kept == (r.vec_id == r.component_id)
