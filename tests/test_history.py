"""The registry's history, read at several moments, against the edits applied up to then."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import registry as reg
from fiscalflow.plans import registry as plans


def rows(frame, known: int) -> list[str]:
    """Rows as text; ids that edits gave out are left open."""
    return sorted(str((row["id"] if row["id"] <= known else "new", *row[1:])) for row in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_moment_equals_the_edits_up_to_it(spark, sf001, odd, folder, tmp_path):
    data_dir = sf001 if folder == "sf0.01" else odd
    stored, edits = plans.registry(spark, data_dir), plans.edits(spark, data_dir)
    history = plans.registry_history(spark, data_dir, str(tmp_path))
    assert history.columns == reg.HISTORY_COLUMNS
    known = stored.agg(F.max("id")).first()[0]
    moments = [row["edited_at"] for row in edits.select("edited_at").orderBy("edited_at").collect()]
    for moment in (moments[0] - timedelta(days=1), moments[len(moments) // 3], moments[-1]):
        until = edits.where(F.col("edited_at") <= F.lit(moment))
        expected, _ = reg.apply_registry_edits(stored, until)
        assert rows(plans.registry_as_of(spark, str(tmp_path), moment), known) == rows(expected.select(*reg.schemas.REGISTRY_COLUMNS), known)


def test_states_of_one_moment_are_kept(spark):
    at = "timestamp_ntz'2025-07-01 10:00:00'"
    stored = spark.sql("select 1L id, 'a' tipo_despesa, '' cnpj, '2025-01-01' data_emissao, '1.00' valor_total, 'PENDENTE' status, 'h' imagem_hash")
    edit = "select {} edit_id, '{}' action, {} id, 'b' tipo_despesa, null cnpj, null data_emissao, 2.0D valor_total, 'x' status, {} imagem_hash, {} edited_at"
    edits = spark.sql(" union all ".join([
        edit.format("1L", "update", "1L", "cast(null as string)", at), edit.format("2L", "delete", "1L", "null", at),
        edit.format("3L", "add", "null", "'h'", at), edit.format("4L", "delete", "1L", "null", at),
    ]))
    found = reg.registry_history(stored, reg.decide_edits(stored, edits)).orderBy("id", F.col("edit_id").asc_nulls_first()).collect()
    assert [(row["edit_id"], row["valido_de"] is None, row["valido_ate"] is None, row["imagem_hash"]) for row in found] == [
        (None, True, False, "h"), (1, False, False, "h"), (3, False, True, "h"),
    ]
    assert found[1]["valido_de"] == found[1]["valido_ate"]
