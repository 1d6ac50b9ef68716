"""Reports of missing items against a walk through the lots; the lots are made up for the test."""

from __future__ import annotations

import random

import pytest

from fiscalflow.streaming import missing_items

SCHEMA = "chave_acesso string, arquivo string"


def expected(lots: list[tuple[set, set]], wait: int) -> dict[str, int]:
    found, first = {}, {}
    for k, (headers, _) in enumerate(lots):
        for key in headers:
            first.setdefault(key, k)
    for key, k in first.items():
        if not any(key in items for _, items in lots[: k + wait + 1]):
            found[key] = k
    return found


@pytest.mark.parametrize("wait", [0, 1, 2])
def test_reports_come_in_time_and_once(spark, tmp_path, wait):
    chosen = random.Random(wait)
    keys = [f"3524{month:02d}{k:038d}" for month in (1, 2) for k in range(15)] + ["odd key"]
    lots = [(set(chosen.sample(keys, 8)), set(chosen.sample(keys, 5))) for _ in range(6)]
    folders = [str(tmp_path / name) for name in ("headers", "items", "root", "checkpoint")]
    for begin in range(0, 6, 2):
        for side in (1, 0):
            rows = [(key, f"lot{k}/x.csv") for k in range(begin, begin + 2) for key in lots[k][side]]
            spark.createDataFrame(rows + rows[:2] + [(None, f"lot{begin}/x.csv")], SCHEMA).write.mode("append").parquet(folders[side])
        missing_items.run(spark, *folders, wait)
        # The newest lot may still be landing; all whose wait ended before it are reported.
        due = {key: k for key, k in expected(lots, wait).items() if k + wait < begin + 1}
        reported = [(row["chave_acesso"], row["lote"]) for row in missing_items.MissingItems(spark, folders[2], wait).read().collect()]
        assert sorted(reported) == sorted((key, f"lot{k}") for key, k in due.items())
    final = missing_items.close(spark, folders[2], wait).collect()
    assert sorted(map(tuple, final)) == sorted((key, f"lot{k}") for key, k in expected(lots, wait).items())
    missing_items.run(spark, *folders, wait)
    assert missing_items.close(spark, folders[2], wait).count() == len(final)


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    store = missing_items.MissingItems(spark, str(tmp_path), 0)
    batch = spark.createDataFrame([("k", "a", False), ("k", "b", True), ("l", "b", False)], "chave_acesso string, lote string, item boolean")
    for _ in range(2):
        store.add(batch, "batch-1")
    assert sorted(map(tuple, store.read().collect())) == [("k", "a")]
    assert store.arrived.read().count() == 3


def test_no_lot_at_all(spark, tmp_path):
    assert missing_items.close(spark, str(tmp_path)).count() == 0
