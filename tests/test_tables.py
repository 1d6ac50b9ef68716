"""Stored tables keep their previous version when a write fails, and ad-hoc
SQL runs queries only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.plans import tables
from fiscalflow.sources.tables import VersionedTable, VersionedTables


def failing(df):
    """Rows that make the write fail part way (a made-up bad value)."""
    return df.withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"))
    store.replace(spark.range(5).withColumn("x", F.col("id")))
    with pytest.raises(Exception):
        store.replace(failing(spark.range(10)))
    assert sorted(r.id for r in store.read().collect()) == [0, 1, 2, 3, 4]
    # A job may replace the table it reads.
    store.replace(store.read().filter("id % 2 = 0"))
    assert sorted(r.id for r in store.read().collect()) == [0, 2, 4]


def test_failed_multi_table_load_keeps_previous_tables(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "w"))
    store.publish({"a": spark.range(3), "b": spark.range(2)})
    with pytest.raises(Exception):
        store.publish({"a": spark.range(9), "b": failing(spark.range(10))})
    assert store.read("a").count() == 3 and store.read("b").count() == 2


def test_appends_and_tags(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "ap"))
    store.replace(spark.range(2))
    assert store.append_counted(spark.range(3)) == 3
    store.append(spark.range(1), tag="batch-7")
    assert store.find_tag("batch-7") is not None and store.find_tag("batch-8") is None
    assert store.read().count() == 6
    store.compact()
    assert store.read().count() == 6


@pytest.mark.parametrize(
    "command",
    [
        "INSERT INTO nf_headers SELECT * FROM nf_headers",
        "CREATE TABLE copia AS SELECT * FROM nf_headers",
        "WITH x AS (SELECT 1) INSERT INTO nf_headers SELECT * FROM nf_headers",
        "DROP VIEW nf_headers",
    ],
)
def test_sql_refuses_commands(spark, sf001, command):
    with pytest.raises(Exception):
        tables.sql_query(spark, sf001, command)
    assert spark.table("nf_headers").count() > 0


def test_sql_runs_queries_with_parameters(spark, sf001):
    q = "SELECT COUNT(*) AS n FROM nf_headers WHERE uf_emitente = :uf"
    assert tables.sql_query(spark, sf001, q, {"uf": "SP"}).collect()[0].n > 0


def test_read_document_files(spark, tmp_path):
    from fiscalflow.operators import documents
    from fiscalflow.sources.documents import read_document_files

    folder = tmp_path / "uploads"
    (folder / "a").mkdir(parents=True)
    # Made-up uploads: a tiny NF-e, a "scan" and a text file.
    (folder / "a" / "nota.XML").write_bytes(b"<NFe><infNFe><emit><CNPJ>11222333000181</CNPJ></emit></infNFe></NFe>")
    (folder / "cupom.jpg").write_bytes(b"\xff\xd8\xff\xe0 made-up")
    (folder / "leia.txt").write_bytes(b"texto")
    docs = read_document_files(spark, str(folder))
    rows = {r.path.rsplit("/", 1)[1]: r for r in documents.read_documents(docs).collect()}
    assert {k: r.kind for k, r in rows.items()} == {"nota.XML": "xml", "cupom.jpg": "image", "leia.txt": "rejected"}
    assert sorted(r.upload_id for r in rows.values()) == [0, 1, 2]
    fields = documents.extract_nfe_fields(docs).collect()
    assert [(f.ok, f.cnpj) for f in fields] == [(True, "11222333000181")]
