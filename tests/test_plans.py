"""Physical plans: column functions stay in the JVM, no query builds a
cartesian product, scans read only the columns they need, and key filters
reach the Parquet reader."""

from __future__ import annotations

import pytest

from fiscalflow.plans import benefits, documents, invoices, registry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    invoices.latest_invoice_events,
    invoices.header_item_reconciliation,
    invoices.avg_item_value_by_city,
    invoices.invalid_issuer_cnpjs,
    benefits.roster,
    benefits.roster_exclusions,
    documents.decode_documents,
    documents.extract_nfe_fields,
    documents.classify_expenses,
    documents.fingerprint_documents,
    registry.validate_invoices,
    registry.format_currency,
    registry.convert_dates,
    registry.validate_cnpj,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_cartesian(spark, sf001, tmp_path, job):
    kwargs = {"out_dir": str(tmp_path / "o")} if job is registry.validate_invoices else {}
    plan = plan_of(job(spark, sf001, **kwargs))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(invoices.revenue_by_state(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "uf_emitente" in schema and "valor_nota_fiscal" in schema
    assert "razao_social_emitente" not in schema and "arquivo" not in schema


def test_key_filter_reaches_parquet(spark, sf001):
    from fiscalflow.operators import invoices as ops

    key = "35240100157158000170550010000000091784964266"
    df = ops.count_invoice_items(invoices.headers(spark, sf001), invoices.items(spark, sf001), key)
    plan = plan_of(df)
    assert plan.count("PushedFilters: [IsNotNull(chave_acesso), EqualTo(chave_acesso") >= 2
    assert df.collect()[0].Quantidade_Itens >= 0
    missing = ops.count_invoice_items(invoices.headers(spark, sf001), invoices.items(spark, sf001), "0" * 44).collect()
    assert [(r.chave_acesso, r.Quantidade_Itens) for r in missing] == [("0" * 44, 0)]


def scans(df, table: str) -> int:
    return sum("FileScan parquet" in line and f"{table}.parquet" in line for line in plan_of(df).splitlines())


def test_one_scan_is_enough(spark, sf001):
    assert scans(invoices.distinct_issuers_approx(spark, sf001), "nf_items") == 1
    changes = benefits.roster_changes(spark, sf001)
    assert {scans(changes, table) for table in ("hr_employees", "hr_leaves", "hr_terminations", "hr_abroad")} == {1}


def test_no_window_over_the_issuers_of_a_recipient(spark, sf001):
    assert "Window" not in plan_of(invoices.supplier_concentration(spark, sf001))


def test_matching_reads_the_event_fields_it_needs(spark, sf001):
    scan = next(line for line in plan_of(registry.match_registry_invoices(spark, sf001)).splitlines() if "nf_headers" in line and "ReadSchema" in line)
    assert "cnpj_destinatario" not in scan.split("ReadSchema")[1] and "municipio_emitente" not in scan.split("ReadSchema")[1]
