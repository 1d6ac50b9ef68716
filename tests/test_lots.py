"""Monthly lots merged into the store, against a walk through the lots and the state computed at once."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fiscalflow.plans import invoices, lots
from fiscalflow.sources.keyed import KeyedTable
from fiscalflow.sources.tables import read_table


def files(root) -> set[str]:
    return {str(path) for path in Path(root).rglob("*.parquet") if "_merging" not in str(path)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lots_match_a_walk_and_the_current_state(spark, sf001, odd, folder, tmp_path):
    data_dir, root = sf001 if folder == "sf0.01" else odd, str(tmp_path / "state")
    found = [tuple(row) for row in lots.merge_monthly_lots(spark, data_dir, root).collect()]
    rows = read_table(spark, data_dir, "nf_headers").select("arquivo", "chave_acesso", "data_hora_evento").collect()
    times: dict[str, dict[str, datetime]] = {}
    for row in rows:
        lot, at = times.setdefault(row["arquivo"].split("/")[0], {}), datetime.strptime(row["data_hora_evento"], "%d/%m/%Y %H:%M:%S")
        lot[row["chave_acesso"]] = max(at, lot.get(row["chave_acesso"], at))
    stored, expected = {}, []
    for name in sorted(times):
        new = {key for key in times[name] if key not in stored}
        later = {key for key, at in times[name].items() if key in stored and at > stored[key]}
        stored |= {key: times[name][key] for key in new | later}
        expected.append((name, len(new), len(later), len(times[name]) - len(new | later), len(stored)))
    assert found == expected
    state = lots.invoice_state(spark, root)
    current = invoices.latest_invoice_events(spark, data_dir).select(*lots.STATE_COLUMNS)
    assert sorted(map(tuple, state.read().select(*lots.STATE_COLUMNS).collect()), key=str) == sorted(map(tuple, current.collect()), key=str)

    # Merging the last lot again changes no file and no version.
    before, version = files(root), state.version()
    last = read_table(spark, data_dir, "nf_headers").where(F.col("arquivo").startswith(found[-1][0]))
    (again,) = lots.merge_lots(last, state)
    assert again[1:3] == (0, 0) and again[4] == found[-1][4]
    assert files(root) == before and state.version() == version


SCHEMA = "k string, at int, v string"


def store(spark, root) -> KeyedTable:
    return KeyedTable(spark, str(root), "k", "at", lambda key: F.substring(key, 1, 1))


def test_a_merge_rewrites_only_changed_parts(spark, tmp_path):
    table = store(spark, tmp_path)
    merged = table.merge(spark.createDataFrame([("a1", 1, "x"), ("a2", None, "x"), ("b1", 1, "x"), ("c1", 1, "x")], SCHEMA))
    assert (merged.new, merged.replaced, merged.ignored, merged.stored) == (4, 0, 0, 4)
    old = table.read()
    paths = set(old.inputFiles())
    merged = table.merge(spark.createDataFrame([("a1", 1, "y"), ("a2", 0, "y"), ("b1", None, "y"), ("d1", 1, "y")], SCHEMA))
    assert (merged.new, merged.replaced, merged.ignored, merged.stored) == (1, 1, 2, 5)
    assert sorted(map(tuple, table.read().collect())) == [("a1", 1, "x"), ("a2", 0, "y"), ("b1", 1, "x"), ("c1", 1, "x"), ("d1", 1, "y")]
    kept = paths & set(table.read().inputFiles())
    assert {path.split("_part=")[1][0] for path in kept} == {"b", "c"}
    # A reader of the version before still has its files.
    assert old.count() == 4


def test_a_failed_merge_leaves_the_table(spark, tmp_path):
    table = store(spark, tmp_path)
    table.merge(spark.createDataFrame([("a1", 1, "x")], SCHEMA))
    broken = spark.createDataFrame([("a1", 2, "y")], SCHEMA).withColumn("v", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        table.merge(broken)
    assert table.version() == 1 and table.read().collect()[0]["v"] == "x"


def test_empty_batches_and_tables(spark, tmp_path):
    table = store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.merge(spark.createDataFrame([], SCHEMA)).stored == 0 and table.version() == 0
