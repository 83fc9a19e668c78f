from collections import Counter

from offerforge.llm.sharding import deal


def test_shards_match_the_mixture(spark):
    sources = ["big"] * 3000 + ["mid"] * 800 + ["small"] * 80 + [None] * 40 + ["one"]
    docs = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sources)], "doc_id bigint, source string, shard string")
    rows = deal(docs, shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for k in range(8):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sizes[k]))
    for source, n in Counter(sources).items():
        own = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(own[k] - n / 8) <= 1.01 for k in range(8)), source
    again = deal(docs.repartition(13), shards=8)
    assert sorted(again.collect()) == sorted(rows, key=lambda r: r) or {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_few_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id bigint, source string")
    assert sorted((r.shard, r.slot) for r in deal(docs, 8).collect()) == [(0, 0), (2, 0), (5, 0)]
    assert deal(docs.where("false"), 8).count() == 0


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(i, "a", i, -i) for i in range(30)], "doc_id bigint, source string, _group int, _rank int")
    assert all((r["_group"], r["_rank"]) == (r.doc_id, -r.doc_id) for r in deal(docs, 4).collect())
