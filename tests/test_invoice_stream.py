"""A landed file of invoices made up for the test."""

from __future__ import annotations

from fiscalflow import schemas
from fiscalflow.streaming import invoices as stream


def test_several_tasks_write_the_rows_of_one_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    lines = [",".join(label for label, _ in schemas.HEADER_LABELS)] + [f"{k:044d}" + "," * (len(schemas.HEADER_LABELS) - 1) for k in range(500)]
    (tmp_path / "landing" / "1_Cabecalho.csv").write_text("\n".join(lines) + "\n")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        stream.run_invoice_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.set(key, before)
    headers, _ = stream.invoice_tables(spark, str(tmp_path / "tables"))
    assert headers.count() == headers.select("chave_acesso").distinct().count() == 500
    assert len(headers.inputFiles()) > 1
