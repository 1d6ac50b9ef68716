"""Tables that streams append to over and over; the rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.sources import tables
from fiscalflow.sources.tables import VersionedTable


def batch(spark, number: int):
    return spark.createDataFrame([(number, f"m{number % 3}"), (number, "m0"), (7, "same")], "k int, month string")


def test_a_long_chain_is_folded_without_being_asked(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LONGEST_CHAIN", 5)
    store, expected = VersionedTable(spark, str(tmp_path)), []
    for number in range(14):
        store.append(batch(spark, number), tag=f"batch-{number}", partition_by=("month",))
        store.compact_when_long()
        expected += map(tuple, batch(spark, number).collect())
        assert len(store._chain(store.current_version())) <= 5
    assert sorted(map(tuple, store.read().collect())) == sorted(expected)
    # A batch from before the compaction is still known, so a replay adds nothing.
    assert all(store.find_tag(f"batch-{number}") for number in range(14)) and store.find_tag("batch-14") is None


def test_files_depend_on_the_rows_not_on_the_batches(spark, tmp_path):
    counts = []
    for batches in (3, 12):
        store = VersionedTable(spark, str(tmp_path / str(batches)))
        for number in range(batches):
            store.append(spark.range(24).where(F.col("id") % batches == number).withColumn("month", F.col("id") % 2), partition_by=("month",))
        reader, before = store.read(), store.pieces()
        store.compact()
        counts.append(store.pieces())
        assert before >= batches and store.read().count() == reader.count() == 24
        store.append(spark.range(1).withColumn("month", F.lit(5).cast("long")), partition_by=("month",))
        assert store.read().count() == 25
    assert counts == [2, 2]


def test_a_failed_compaction_leaves_the_table(spark, tmp_path, monkeypatch):
    store = VersionedTable(spark, str(tmp_path))
    for number in range(2):
        store.append(batch(spark, number))
    whole, read = store.current_version(), store.read
    broken = F.when(F.col("k") == 7, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("k")).cast("int")
    monkeypatch.setattr(store, "read", lambda: read().withColumn("k", broken))
    with pytest.raises(Exception, match="made up for the test"):
        store.compact()
    monkeypatch.undo()
    assert store.current_version() == whole and store.read().count() == 6
