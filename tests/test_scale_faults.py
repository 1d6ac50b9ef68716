"""Rows beyond a range sample, odd XML and odd replies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.functions.documents import nfe_fields, parse_reply
from fiscalflow.functions.values import decimal_text
from fiscalflow.operators.ids import with_row_index
from fiscalflow.operators.invoices import distinct_issuers_approx
from fiscalflow.operators.tables import run_read_only_sql


def test_positions_are_unique_beyond_the_range_sample(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "1")
    try:
        rows = spark.range(0, 5000, 1, 16).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("extra"))
        found = with_row_index(rows, ["k"]).orderBy("k").collect()
    finally:
        spark.conf.unset(key)
    assert [row["_idx"] for row in found] == list(range(5000))


@pytest.mark.parametrize("text, ok", [
    ("<NFe><infNFe/></NFe><!-- end -->", True),
    ("<?xml version='1.0'?><?style a?><NFe><infNFe/></NFe>", True),
    ("<!DOCTYPE NFe><NFe><infNFe/></NFe>", True),
    ("<NFe/>", True),
    ("<NFe><infNFe><![CDATA[<NFe>]]></infNFe></NFe>", True),
    ("<NFe><infNFe><![CDATA[<!--]]></infNFe></NFe><!-- end -->", True),
    ("<NFe><infNFe><![CDATA[</NFe>]]></infNFe>", False),
    ("<NFe><infNFe/></NFe><NFe><infNFe/></NFe>", False),
    ("<NFe><infNFe></NFe>", False),
])
def test_xml_around_and_beside_the_root(spark, text, ok):
    row = spark.range(1).select(nfe_fields(F.encode(F.lit(text), "UTF-8"))["ok"].alias("ok")).first()
    assert row["ok"] is ok


def test_odd_replies_fail_alone():
    assert parse_reply("{}")["ok"] is False
    assert parse_reply('{"cnpj": "\\ud83d"}')["ok"] is False
    assert parse_reply('{"valor":' + "[" * 100_000 + "]" * 100_000 + "}")["ok"] is False
    assert parse_reply('{"valor":[1.50,{"a":2}]}')["valor"] == '[1.50,{"a":2}]'


def test_few_issuers_are_counted_exactly(spark):
    rows = spark.range(20_000).select((F.col("id") % 2000).cast("string").alias("uf_emitente"), F.col("id").cast("string").alias("cpf_cnpj_emitente"))
    assert distinct_issuers_approx(rows).filter("emitentes <> 10").count() == 0


def test_line_breaks_and_comments(spark):
    assert spark.range(1).select(decimal_text(F.lit("12\n"), 18, 2).alias("v")).first()["v"] is None
    assert run_read_only_sql(spark, "SELECT 1 AS one -- the first", {}).first()["one"] == 1


def test_reconciliation_reads_three_header_columns(spark, sf001):
    from fiscalflow.plans import invoices

    plan = invoices.header_item_reconciliation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "nf_headers" in line and "ReadSchema" in line)
    assert scan.split("ReadSchema: struct<")[1].count(":") == 3
