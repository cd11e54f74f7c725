"""Versioned tables: whole changes, earlier states, and several writers."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tokoflow.sources.versions import PART, VersionedTable, merge_rows, noted_once


def numbers(spark, first, last, shift=0):
    return spark.range(first, last).select("id", (F.col("id") + shift).alias("value"), (F.col("id") % 4).alias(PART))


def rows(frame):
    return normalize(frame.collect())


def test_a_version_stays_as_it_was(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    assert not table.exists()
    first = table.replace(numbers(spark, 0, 8))
    reader = table.read()
    table.change(lambda base: (numbers(spark, 0, 8, shift=100).filter(f"{PART} = 1"), [1]))
    assert rows(reader) == rows(table.read(first)) == [(i, i) for i in range(8)]
    assert rows(table.read()) == [(i, i + 100 * (i % 4 == 1)) for i in range(8)]
    assert rows(table.read(parts=[1, 9])) == [(1, 101), (5, 105)]
    table.restore(first.number)
    assert table.latest().number == 3 and rows(table.read()) == [(i, i) for i in range(8)]


def test_a_stopped_change_is_not_seen(spark, tmp_path):
    class Stopping(VersionedTable):
        def publish(self, version):
            raise KeyboardInterrupt

    table = VersionedTable(spark, f"{tmp_path}/t")
    table.replace(numbers(spark, 0, 8))
    with pytest.raises(KeyboardInterrupt):
        Stopping(spark, table.path).append(numbers(spark, 8, 20))
    assert len(os.listdir(f"{table.path}/data")) == 2
    assert table.latest().number == 1 and table.read().count() == 8


def test_a_change_beside_another_writer_is_built_again(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.replace(numbers(spark, 0, 4))
    built = []

    def doubled(base):
        built.append(base.number)
        if len(built) == 1:
            table.append(numbers(spark, 4, 6))
        return table.read(base, with_part=True).withColumn("value", F.col("value") * 2), None

    table.change(doubled)
    assert built == [1, 2]
    assert rows(table.read()) == [(i, 2 * i) for i in range(6)]


def test_merge_replaces_equal_keys_and_null_is_one(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    columns = f"k long, v string, {PART} long"
    merge_rows(table, spark.createDataFrame([(1, "a", 1), (None, "b", 0), (2, "c", 0)], columns), ["k"])
    merge_rows(table, spark.createDataFrame([(None, "B", 0), (5, "e", 1)], columns), ["k"])
    merge_rows(table, spark.createDataFrame([], columns), ["k"])
    assert table.latest().number == 2
    assert rows(table.read()) == rows(spark.createDataFrame([(1, "a"), (None, "B"), (2, "c"), (5, "e")], "k long, v string"))


def test_compaction_keeps_repeated_rows(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    for _ in range(5):
        table.append(numbers(spark, 0, 40).repartition(3), {"writer": 7})
    before = table.latest()
    table.compact()
    after = table.latest()
    assert table.data_files(after) < table.data_files(before) and after.notes == {"writer": 7}
    assert rows(table.read(after)) == rows(table.read(before))
    assert table.compact() == after  # nothing left to do
    assert table.latest().since(after).parts == {}


def test_what_is_noted_once_stays(spark, tmp_path):
    assert noted_once(spark, f"{tmp_path}/notes", "3", lambda: {"product": 1}) == {"product": 1}
    assert noted_once(spark, f"{tmp_path}/notes", "3", lambda: {"product": 2}) == {"product": 1}
