"""Items of NF-e documents; all documents are made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from fiscalflow.functions.documents import NFE_ITEM_FIELDS
from fiscalflow.plans import documents
from fiscalflow.sources.tables import VersionedTables

HEAD = "<ide><dhEmi>2025-01-15T12:00:00-03:00</dhEmi></ide><emit><CNPJ>00012345000119</CNPJ></emit>"
TOTAL = "<total><ICMSTot><vProd>99.00</vProd><vNF>99.00</vNF></ICMSTot></total>"


def nfe(items: str = "", around: str = "{}") -> str:
    return around.format(f"<NFe><infNFe>{HEAD}{items}{TOTAL}</infNFe></NFe>")


ONE = "<det nItem='1'><prod><cProd> 007 </cProd><xProd><![CDATA[Café <b>]]></xProd><NCM>09012100</NCM><CFOP>5102</CFOP>" \
      "<qCom>2</qCom><uCom>KG</uCom><vUnCom>1.23456789015</vUnCom><vProd>2.475</vProd></prod></det>"
ROW = (1, "007", "Café <b>", "09012100", "5102", Decimal("2.0000"), "KG", Decimal("1.2345678902"), Decimal("2.48"))
NOTHING = (None,) * 8


def load(spark, tmp_path, uploads: list[tuple]):
    rows = [(number, f"{number}.xml", mime, text if isinstance(text, bytes) else text.encode(), datetime(2025, 1, day)) for number, day, mime, text in uploads]
    schema = "upload_id long, path string, mime string, content binary, arrived_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "intake_docs.parquet"))
    items = documents.load_nfe_documents(spark, str(tmp_path), str(tmp_path / "out"))
    return sorted(map(tuple, items.collect())), VersionedTables(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("items, expected", [
    ("", []),
    (ONE, [ROW]),
    (ONE + ONE, [ROW, ROW]),
    ("<det/>", [(None, *NOTHING)]),
    ("<det nItem='x'><prod><qCom>2,5</qCom><vProd/><uCom> </uCom></prod></det>", [(None, *NOTHING)]),
    ("<total><det nItem='9'/></total>" + ONE, [ROW]),
    ("<det nItem='2'><imposto><prod><cProd>8</cProd></prod></imposto></det>", [(2, *NOTHING)]),
    ("<n:det xmlns:n='urn:n' nItem='3'><n:prod><n:uCom>UN</n:uCom></n:prod></n:det>", [(3, *NOTHING[:5], "UN", None, None)]),
])
def test_items_of_a_document(spark, tmp_path, items, expected):
    found, store = load(spark, tmp_path, [(5, 1, "text/xml", b"\xef\xbb\xbf" + nfe(items, "<nfeProc xmlns='urn:x'>{}</nfeProc>").encode())])
    issued = datetime(2025, 1, 15).date()
    assert found == [(5, at, "00012345000119", issued, *row) for at, row in enumerate(expected, 1)]
    (invoice,) = store.read("notas").drop("imagem_hash").collect()
    assert tuple(invoice) == (5, "00012345000119", issued, Decimal("99.00"))
    assert store.read("itens").columns[5:] == [*NFE_ITEM_FIELDS.values()]


def test_each_content_counts_once(spark, tmp_path):
    uploads = [(1, 3, "text/xml", nfe(ONE)), (2, 2, "text/xml", nfe(ONE)), (3, 2, "application/xml", nfe(ONE)), (4, 1, "text/plain", nfe(ONE)),
               (6, 1, "text/xml", "<NFe><infNFe>"), (7, 1, "text/xml", "<other/>"), (8, 1, "text/xml", nfe())]
    found, store = load(spark, tmp_path, uploads)
    assert [row[:2] for row in found] == [(2, 1)]
    assert sorted(row["upload_id"] for row in store.read("notas").collect()) == [2, 8]
    assert sorted(row["upload_id"] for row in store.read("rejeitados").collect()) == [6, 7]
    assert load(spark, tmp_path, [*uploads, (9, 9, "text/xml", nfe(ONE))])[0] == found


def test_same_documents_as_the_invoice_fields(spark, odd):
    fields = {row["upload_id"]: row for row in documents.extract_nfe_fields(spark, odd).collect()}
    for row in documents.load_nfe_documents(spark, odd).collect():
        assert fields[row["upload_id"]]["ok"] and fields[row["upload_id"]]["cnpj"] == row["cnpj_emitente"]
