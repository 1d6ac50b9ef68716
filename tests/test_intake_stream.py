"""Uploads that come again: under another type, after a delete, and in a replayed batch. All are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fiscalflow.operators import documents as ops
from fiscalflow.operators import registry as reg
from fiscalflow.plans import intake
from fiscalflow.streaming import intake as stream

XML = b"<NFe><infNFe><emit><CNPJ>11222333000181</CNPJ></emit></infNFe></NFe>"
STORED = "id long, tipo_despesa string, cnpj string, data_emissao string, valor_total string, status string, imagem_hash string"


def uploads(spark, *rows):
    """Uploads of ``(id, mime, content)`` that arrive in order of their ids."""
    return spark.createDataFrame(
        [(number, f"u{number}", mime, bytearray(content), dt.datetime(2025, 1, 1, 0, number), '{"cnpj": "1"}') for number, mime, content in rows], stream.UPLOAD_SCHEMA
    )


def refuse(*_):
    raise AssertionError("the extractor must not be called again")


def outcomes(frame) -> dict[int, str]:
    return {row["upload_id"]: row["motivo"] for row in frame.collect()}


def test_an_unsupported_type_blocks_no_later_upload(spark, tmp_path):
    rows = [(1, "text/plain", XML), (2, "text/xml", XML), (3, "text/xml", XML), (4, "text/plain", XML)]
    expected = {1: "tipo_nao_suportado", 2: "registrado", 3: "duplicado", 4: "tipo_nao_suportado"}
    empty = spark.createDataFrame([], STORED)
    at_once = intake.decide_intake(spark, uploads(spark, *rows), empty, ops.replay_recorded_reply, str(tmp_path / "work"), extra=("reply",))
    assert outcomes(at_once) == expected
    store = stream.IntakeStore(spark, str(tmp_path / "store"))
    store.initialise(empty)
    for number, row in enumerate(rows):
        store.process_batch(uploads(spark, row), number, ops.replay_recorded_reply, ("reply",))
    assert outcomes(stream.intake_results(spark, str(tmp_path / "store"))[0]) == expected


def test_a_replayed_batch_and_a_deleted_row(spark, tmp_path):
    store = stream.IntakeStore(spark, str(tmp_path))
    store.initialise(spark.createDataFrame([], STORED))
    scan = uploads(spark, (1, "image/png", b"scan"))
    store.process_batch(scan, 0, ops.replay_recorded_reply, ("reply",))
    store.process_batch(scan, 0, refuse, ("reply",))
    assert store.registry.read().count() == store.outcomes.read().count() == 1
    store.process_batch(uploads(spark, (2, "image/png", b"scan")), 1, refuse, ("reply",))
    kept, _ = reg.delete_invoices(store.registry.read(), spark.sql("select 'delete' action, 1L id"))
    store.registry.replace(kept)
    store.process_batch(uploads(spark, (3, "image/png", b"scan")), 2, ops.replay_recorded_reply, ("reply",))
    assert outcomes(store.outcomes.read()) == {1: "registrado", 2: "duplicado", 3: "registrado"}


@pytest.mark.parametrize("fresh", [False, True], ids=["same checkpoint", "new checkpoint"])
def test_upload_ids_outlive_the_checkpoint(spark, tmp_path, fresh):
    landing = tmp_path / "landing"
    landing.mkdir()
    for number in range(2):
        (landing / f"{number}.xml").write_bytes(XML.replace(b"<NFe>", b"<NFe>" + b" " * number))
        checkpoint = str(tmp_path / (f"checkpoint{number}" if fresh else "checkpoint"))
        stream.start_intake_file_stream(spark, str(landing), str(tmp_path / "root"), checkpoint, spark.createDataFrame([], STORED), refuse).awaitTermination()
    found = stream.intake_results(spark, str(tmp_path / "root"))[0].collect()
    assert len({row["upload_id"] for row in found}) == len(found) == (3 if fresh else 2)
    assert sum(row["motivo"] == "registrado" for row in found) == 2
