"""Tables in buckets: versions, changes of single buckets, interrupted commits."""

import tempfile

import pytest

from offerforge.sources.buckets import BucketTable


def made(spark, rows):
    return spark.createDataFrame(rows, "link string, price int")


def test_a_commit_rewrites_only_the_buckets_it_touches(spark):
    table = BucketTable(spark, tempfile.mkdtemp(prefix="offerforge-buckets-"), ["link"])
    assert table.version() is None
    table.commit(made(spark, [(f"l{i}", i) for i in range(200)]), 0, buckets=16, notes=lambda rows: {"rows": rows.count()})
    before = table.version()
    change = made(spark, [("l7", -7), ("new", 1)])
    touched = table.touched(change)
    assert 1 <= len(touched) <= 2
    rest = table.read(touched).join(change, "link", "left_anti")
    table.commit(rest.unionByName(change), 1, touched)
    after = table.version()
    assert {int(b) for b, folder in after["folders"].items() if folder != before["folders"].get(b)} == set(touched)
    assert {tuple(r) for r in table.read().collect()} == {(f"l{i}", -7 if i == 7 else i) for i in range(200)} | {("new", 1)}
    assert table.read(number=0).count() == before["notes"]["rows"] == 200  # the version before is still there


def test_a_version_is_committed_once(spark):
    table = BucketTable(spark, tempfile.mkdtemp(prefix="offerforge-buckets-"), ["link"])
    table.commit(made(spark, [("a", 1)]), 0)
    with pytest.raises(RuntimeError):
        table.commit(made(spark, [("a", 2)]), 0, [0])
    assert table.read().first().price == 1


def test_empty_tables_and_emptied_buckets(spark):
    table = BucketTable(spark, tempfile.mkdtemp(prefix="offerforge-buckets-"), ["link"])
    table.commit(made(spark, []), 0, buckets=4)
    assert table.read().count() == 0 == table.read([1]).count()
    table.commit(made(spark, [("a", 1)]), 1, table.touched(made(spark, [("a", 1)])))
    table.commit(made(spark, []), 2, table.touched(made(spark, [("a", 1)])))
    assert table.read(number=1).count() == 1 and table.read().count() == 0
