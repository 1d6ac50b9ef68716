"""Copies of the invoice tables without private persons; the ids and names of the built rows are made up for the test."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import sharing
from fiscalflow.plans import invoices

KEY, ISSUER, RECIPIENT = "chave_acesso", "cpf_cnpj_emitente", "cnpj_destinatario"


@pytest.mark.parametrize("secret", ["s", "ç" * 50])
def test_keyed_hash_is_hmac(spark, secret):
    texts = ["", "12345678901", "é"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", sharing.keyed_hash(F.col("t"), secret)).collect()
    assert {tuple(row) for row in rows} == {(text, hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()) for text in texts}


COLUMNS = [KEY, ISSUER, "razao_social_emitente", "inscricao_estadual_emitente", RECIPIENT, "nome_destinatario", "numero"]
SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)


def test_persons_are_replaced_and_joins_stay(spark):
    company = "11222333000181"
    headers = spark.createDataFrame([
        ("k1", company, "A", "1", "123.456.789-01", "Ana", "1"),
        ("k2", "12345678901", "Ana", "2", company, "A", "2"),
        ("k3", "11.222.333/0001-81", "A", "3", None, "Eva", "3"),
        ("k3", "11.222.333/0001-81", "A", "3", None, "Eva", "3"),
        ("k4", None, "?", "4", "", "Eva", None),
    ], SCHEMA)
    items = spark.createDataFrame([("k1", company, "A", "1", None, None, "1"), ("k2", None, "Ana", "2", "98765432109", "Rui", "2"), ("k3", company, "A", "3", None, None, "3")], SCHEMA)
    mixed = sharing.mixed_keys(headers, items)
    assert [row[KEY] for row in mixed.collect()] == ["k2"]
    a, b, c, c2, d = sharing.anonymize(headers, mixed, "made-up secret").orderBy(F.col("numero").asc_nulls_last()).collect()
    x, y, z = sharing.anonymize(items, mixed, "made-up secret").orderBy("numero").collect()
    person = a[RECIPIENT]
    assert tuple(a) == ("k1", company, "A", "1", person, None, "1") and any(map(str.isalpha, person))
    assert tuple(b) == (y[KEY], person, None, None, company, "A", "2") and y[KEY] != "k2"
    assert tuple(c) == tuple(c2) == ("k3", "11.222.333/0001-81", "A", "3", None, None, "3")
    assert tuple(d)[:4] == ("k4", None, None, None) and d[RECIPIENT] not in ("", person, None) and d["nome_destinatario"] is None
    assert x[KEY] == "k1" and z[KEY] == "k3" and y[RECIPIENT] not in (person, "98765432109")
    other = sharing.anonymize(headers, mixed, "another made-up secret").where("numero = '1'").first()
    assert other[RECIPIENT] != person


def test_copies_join_as_the_tables_do(spark, odd, tmp_path):
    copy = invoices.anonymize_invoices(spark, odd, "made-up secret", str(tmp_path / "out"))
    headers, items, lines = invoices.headers(spark, odd), invoices.items(spark, odd), spark.read.parquet(str(tmp_path / "out/itens"))
    assert copy.columns == headers.columns and lines.columns == items.columns
    assert copy.join(lines, KEY).count() == headers.join(items, KEY).count()
    for before, after in ((headers, copy), (items, lines)):
        for name in (KEY, ISSUER, RECIPIENT):
            assert before.agg(F.count(name), F.countDistinct(name)).first() == after.agg(F.count(name), F.countDistinct(name)).first()
        persons = before.where(F.length(RECIPIENT) == 11).select(RECIPIENT).distinct()
        assert persons.count() and not persons.join(after, RECIPIENT).count()
