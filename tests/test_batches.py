"""Batches count once, whole or not at all; ingests follow their conflict policy."""

import pytest

from lobbylens.sources.batches import BatchTable, ConcurrentWriteError, SnapshotTable
from lobbylens.sources.sinks import ExistingRecordError, apply_conflict_policy

SCHEMA = "k string, n long"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_count_once(spark, scratch):
    table = BatchTable(spark, scratch)
    assert rows(table.read(SCHEMA)) == []
    one = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    assert table.commit("2024/01 %20", one)
    assert not table.commit("2024/01 %20", one)
    assert table.commit("next", one.where("n = 2"))
    assert rows(BatchTable(spark, scratch).read(SCHEMA)) == [("a", 1), ("b", 2), ("b", 2)]


def test_second_writer_of_a_batch_is_refused(spark, scratch, monkeypatch):
    # Both writers look before either has committed.
    table = BatchTable(spark, scratch)
    monkeypatch.setattr(table, "has", lambda name: False)
    assert table.commit("b", spark.createDataFrame([("first", 1)], SCHEMA))
    assert not table.commit("b", spark.createDataFrame([("second", 1)], SCHEMA))
    assert rows(table.read(SCHEMA)) == [("first", 1)]


def test_run_that_dies_before_its_commit_leaves_nothing(spark, scratch):
    table = BatchTable(spark, scratch)
    broken = spark.createDataFrame([("a", 1), ("b", 0)], SCHEMA).selectExpr("k", "assert_true(n > 0) IS NULL AS ok", "n")
    with pytest.raises(Exception, match="is not true"):
        table.commit("b", broken)
    assert rows(table.read(SCHEMA)) == []
    assert table.commit("b", spark.createDataFrame([("a", 1)], SCHEMA))


def test_snapshots_replace_each_other(spark, scratch):
    table = SnapshotTable(spark, scratch)
    assert table.version() == 0
    for n in range(1, 12):
        assert table.replace(spark.createDataFrame([("01", n)], SCHEMA), n - 1, ["k"]) == n
    assert table.version() == 11
    assert {(r.k, r.n) for r in table.read(11, SCHEMA).collect()} == {("01", 11)}
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.createDataFrame([("x", 0)], SCHEMA), 10)


def test_conflict_policies(spark):
    old = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA)
    new = spark.createDataFrame([("b", 2), ("c", 2)], SCHEMA)
    merge = lambda policy: rows(apply_conflict_policy(old, new, ["k"], policy))
    assert merge("skip") == [("a", 1), ("b", 1), ("c", 2)]
    assert merge("replace") == [("a", 1), ("b", 2), ("c", 2)]
    with pytest.raises(ExistingRecordError):
        merge("error")
