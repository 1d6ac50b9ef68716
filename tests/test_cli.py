"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from fiscalflow.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "invoices.revenue_by_state" in listed and "benefits.meal_voucher_roster" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "revenue")
    assert main(["revenue_by_state", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/nf_headers.parquet").select("uf_emitente").distinct().count()
