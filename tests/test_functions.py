"""Column functions on small made-up values, and document parsing against
plain-Python versions over the stored uploads."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalflow.functions import documents as doc_fns
from fiscalflow.functions.fiscal import br_to_iso, format_brl, is_valid_cnpj, iso_to_br
from fiscalflow.functions.text import normalize_label, normalize_labels
from fiscalflow.functions.values import decimal_text, export_timestamp, is_valid_br_date
from fiscalflow.operators import benefits, documents, registry
from fiscalflow.sources.tables import read_table


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_labels():
    assert normalize_label("TÍTULO DO CARGO") == "titulo_do_cargo"
    assert normalize_label("Unnamed: 3") == "unnamed_3"
    assert normalize_label("Base sindicato x valor") == "base_sindicato_x_valor"
    assert normalize_label("DESCRIÇÃO DO PRODUTO/SERVIÇO") == "descricao_do_produtoservico"
    assert normalize_label("CPF/CNPJ Emitente") == "cpfcnpj_emitente"
    assert normalize_labels(["VALOR TOTAL", "", " Valor Total", "valor total"]) == [
        "valor_total", "unnamed_1", "valor_total_2", "valor_total_3",
    ]
    names = normalize_labels(["A B", "a_b", "a_b_2"])
    assert len(set(names)) == 3
    assert normalize_labels(normalize_labels(["X Y", "Ç"])) == normalize_labels(["X Y", "Ç"])


def test_fingerprint_and_decode(spark):
    df = spark.createDataFrame(
        [(b"a",), (bytes([0x61, 0xFF, 0x62]),), (b"",), ("\ufeffok".encode(),), ("x\ufffdy".encode(),),
         (bytes([0xED, 0xA0, 0x80, 0x41]),), (bytes([0xC0, 0xAF, 0x42]),), ("é€😀".encode() + b"\xf0\x9f",)],
        "c binary",
    )
    out = df.select(doc_fns.fingerprint(F.col("c")), doc_fns.decode_utf8_dropping_invalid(F.col("c"))).collect()
    assert out[0][0] == "0cc175b9c0f1b6a831c399e269772661"
    assert [r[1] for r in out] == ["a", "ab", "", "\ufeffok", "x\ufffdy", "A", "B", "é€😀"]


def test_cnpj(spark):
    vals = ["11.222.333/0001-81", "11222333000181", "11222333000182", "00000000000000", "11111111111111",
            "9129292900022", None, "abc"]
    assert one_col(spark, vals, is_valid_cnpj) == [True, True, False, False, False, False, False, False]


def test_dates(spark):
    vals = ["29/02/2024", "31/02/2025", "1/2/2025", "00/01/2025", "01/01/0099", "2024-01-31", " 01/01/2024", None]
    assert one_col(spark, vals, is_valid_br_date) == [True, False, False, False, False, False, False, False]
    assert one_col(spark, ["05/01/2025", "31/02/2025"], br_to_iso) == ["2025-01-05", None]
    assert one_col(spark, ["2024-01-31T23:30:00-03:00", "2024-02-30", "2024-01-31"], iso_to_br) == [
        "31/01/2024", None, "31/01/2024"]


def test_export_timestamps_and_numbers(spark):
    ts = one_col(spark, ["09/01/2024 11:43:36", "2024-01-31T23:30:00-03:00", "31/02/2024 10:00:00", "", None], export_timestamp)
    assert ts == [dt.datetime(2024, 1, 9, 11, 43, 36), dt.datetime(2024, 1, 31, 23, 30), None, None, None]
    dec = one_col(spark, ["12.345", "-0.005", "1,5", "1e3", " 1.0", "7"], lambda c: decimal_text(c, 18, 2))
    assert dec == [Decimal("12.35"), Decimal("-0.01"), None, None, None, Decimal("7.00")]


def test_return_dates(spark):
    vals = ["retorno de férias + licença em 11/06", "  Retorno em 10/05 ", "retorno em 28/13", "sem previsão de retorno", None]
    assert one_col(spark, vals, lambda c: benefits.return_date(c, 2025)) == [
        dt.date(2025, 6, 11), dt.date(2025, 5, 10), None, None, None]


def test_categories(spark):
    vals = ["10 L Diesel S10", "plano TIM", "timbre", "Energia elétrica e telefonia", "ALIMENTAÇÃO", None]
    assert one_col(spark, vals, doc_fns.classify_expense) == [
        "Combustível", "Telefone", "", "Energia", "Alimentação", ""]


def test_currency(spark):
    vals = [Decimal("1234567.5"), Decimal("-3.1"), Decimal("0.005"), Decimal("-0.001"), None]
    out = one_col(spark, vals, format_brl, "decimal(20,4)")
    assert out == ["R$\u00a01.234.567,50", "-R$\u00a03,10", "R$\u00a00,01", "R$\u00a00,00", None]


def test_paginate(spark):
    df = spark.createDataFrame([(i, f"c{i}", "d", "v", "t", "s") for i in range(25)],
                               "id long, cnpj string, data_emissao string, valor_total string, tipo_despesa string, status string")
    page = registry.paginate(df, 2, 10).collect()
    assert [r.id for r in sorted(page, key=lambda r: r.id)] == list(range(10, 20))
    assert {r.total for r in page} == {25}
    assert registry.paginate(df, 4, 10).count() == 0
    assert sorted(r.id for p in range(1, 4) for r in registry.paginate(df, p, 10).collect()) == list(range(25))
    deep = registry.TOP_N_PAGE_LIMIT
    try:
        registry.TOP_N_PAGE_LIMIT = 0
        assert sorted(r.id for r in registry.paginate(df, 2, 10).collect()) == list(range(10, 20))
        assert sorted(r.id for p in range(1, 4) for r in registry.paginate(df, p, 10).collect()) == list(range(25))
    finally:
        registry.TOP_N_PAGE_LIMIT = deep


REPLIES = [
    ('Aqui está:\n```json\n{"valor": 12.50, "cnpj": "1"}\n```\nAbraço', True, "12.50", Decimal("12.50"), ""),
    ('{"valor": 12.50}', True, "12.50", Decimal("12.50"), ""),
    ('```json\n{"valor": 12.50}', True, "12.50", Decimal("12.50"), ""),
    ('{"valor": "1,5"}', True, "1,5", None, ""),
    ('{"valor": "83.40", "tipo_despesa": null}', True, "83.40", Decimal("83.40"), None),
    ('{"valor": 1e3, "tipo_despesa": "Aluguel"}', True, "1e3", Decimal("1000.00"), "Aluguel"),
    ("oi", False, None, None, None),
    ("{'valor': 1}", False, None, None, None),
    ('[{"valor": 1}]', False, None, None, None),
    ('{"valor": 1} e mais', False, None, None, None),
    ("", False, None, None, None),
    (None, False, None, None, None),
]


def test_replies(spark):
    rows = [(i, "image/png", "a.png", r[0]) for i, r in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "upload_id long, mime string, path string, reply string")
    parsed = {r.upload_id: r for r in documents.parse_replies(df).collect()}
    coerced = {r.upload_id: r for r in documents.coerce_fields(documents.parse_replies(df)).collect()}
    for i, (_, ok, valor, amount, tipo) in enumerate(REPLIES):
        assert parsed[i].ok is ok, i
        assert parsed[i].valor == valor, i
        if ok:
            assert coerced[i].valor_total == amount, i
            assert coerced[i].tipo_despesa == tipo, i
        else:
            assert i not in coerced


NFE = (
    '<nfeProc xmlns="http://www.portalfiscal.inf.br/nfe"><NFe><infNFe>'
    "<ide><dhEmi>2024-01-31T23:30:00-03:00</dhEmi></ide><emit><CNPJ>11222333000181</CNPJ></emit>"
    "<dest><CNPJ>00000000000000</CNPJ></dest><total><ICMSTot><vNF>10,50</vNF></ICMSTot></total>"
    "</infNFe></NFe></nfeProc>"
)


def test_nfe_examples(spark):
    variants = [
        NFE,
        NFE.replace(' xmlns="http://www.portalfiscal.inf.br/nfe"', ""),
        NFE.replace("<", "<p:").replace("<p:/", "</p:").replace('p:nfeProc xmlns=', "p:nfeProc xmlns:p="),
        "\ufeff" + NFE,
        NFE[len('<nfeProc xmlns="http://www.portalfiscal.inf.br/nfe">'):-len("</nfeProc>")],
    ]
    rows = [(i, "text/xml", "n.xml", v.encode()) for i, v in enumerate(variants)]
    rows.append((90, "text/xml", "n.xml", NFE.replace("<vNF>10,50</vNF>", "").encode()))
    rows.append((91, "text/xml", "n.xml", NFE[:120].encode()))
    rows.append((92, "text/xml", "n.xml", NFE.replace("10,50", "1.234,56").encode()))
    rows.append((93, "text/xml", "n.xml", (NFE + "<extra/>").encode()))
    rows.append((94, "text/xml", "n.xml", b"<outro><a>1</a></outro>"))
    df = spark.createDataFrame(rows, "upload_id long, mime string, path string, content binary")
    got = {r.upload_id: r for r in documents.extract_nfe_fields(df).collect()}
    for i in range(len(variants)):
        assert (got[i].ok, got[i].cnpj, got[i].data_emissao, got[i].valor_total) == (
            True, "11222333000181", dt.date(2024, 1, 31), Decimal("10.50")), i
    assert got[90].ok and got[90].valor_total is None
    assert not got[91].ok and got[91].cnpj is None
    assert got[92].ok and got[92].valor_total is None
    assert not got[93].ok
    assert not got[94].ok


# ----------------------------------------------------------------- stored uploads


def _py_nfe(content: bytes):
    text = content.decode("utf-8", "ignore").lstrip("\ufeff")
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return (False, None, None, None)

    def local(e):
        return e.tag.split("}")[-1]

    if local(root) == "nfeProc":
        nfe = next((c for c in root if local(c) == "NFe"), None)
    elif local(root) == "NFe":
        nfe = root
    else:
        return (False, None, None, None)
    inf = next((c for c in nfe if local(c) == "infNFe"), None) if nfe is not None else None

    def find(*path):
        node = inf
        for p in path:
            node = next((c for c in node if local(c) == p), None) if node is not None else None
        return node.text.strip() if node is not None and node.text is not None else None

    dh = find("ide", "dhEmi")
    v = find("total", "ICMSTot", "vNF")
    v = v.replace(",", ".") if v is not None else None
    amount = Decimal(v).quantize(Decimal("0.01")) if v is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else None
    day = None
    if dh is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", dh[:10]):
        try:
            day = dt.date.fromisoformat(dh[:10])
        except ValueError:
            day = None
    return (True, find("emit", "CNPJ"), day, amount)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_against_python(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    docs = read_table(spark, data_dir, "intake_docs")
    raw = {r.upload_id: r for r in docs.collect()}
    decoded = {r.upload_id: r.texto for r in documents.decode_documents(docs).collect()}
    for k, r in raw.items():
        assert decoded[k] == bytes(r.content).decode("utf-8", "ignore"), k
    for r in documents.extract_nfe_fields(docs).collect():
        assert (r.ok, r.cnpj, r.data_emissao, r.valor_total) == _py_nfe(bytes(raw[r.upload_id].content)), r.upload_id

    def py_category(text):
        folded = "".join(c for c in unicodedata.normalize("NFD", text.upper()) if not unicodedata.combining(c))
        words = set(re.findall(r"[A-Z0-9]+", folded))
        for name, keys in doc_fns.EXPENSE_CATEGORIES:
            if words & set(keys):
                return name
        return ""

    for r in documents.classify_expenses(docs).collect():
        assert r.tipo_despesa == py_category(decoded[r.upload_id]), r.upload_id


def test_settings_prompt_and_resolution(spark, sf001, tmp_path):
    from fiscalflow.plans import documents as plans

    root = str(tmp_path / "settings")
    assert plans.stored_settings_prompt(spark, root) is None
    default = {r.origem for r in plans.resolve_prompts(spark, sf001, settings_root=root).collect()}
    assert default == {"padrao"}
    plans.save_settings_prompt(spark, root, "   ")
    plans.save_settings_prompt(spark, root, "Extraia os campos.")
    out = plans.resolve_prompts(spark, sf001, settings_root=root).collect()
    assert {(r.origem, r.prompt) for r in out} == {("configuracao", "Extraia os campos.")}
    plans.save_settings_prompt(spark, root, "")
    assert {r.origem for r in plans.resolve_prompts(spark, sf001, settings_root=root).collect()} == {"padrao"}


def test_extractor_called_once_per_content(spark, tmp_path):
    """A made-up extractor that counts its calls through marker files."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def counting(doc):
        import os
        import uuid

        open(os.path.join(str(calls), uuid.uuid4().hex), "w").close()
        if doc["content"] == b"bad":
            raise ValueError("made-up failure")
        return ['{"valor": 1}']

    rows = [(1, "image/png", "a.png", b"x"), (2, "image/png", "b.png", b"x"), (3, "application/pdf", "c.pdf", b"bad"),
            (4, "text/xml", "d.xml", b"<a/>")]
    docs = spark.createDataFrame(rows, "upload_id long, mime string, path string, content binary").withColumn(
        "arrived_at", F.current_timestamp()
    )
    cache = str(tmp_path / "cache")
    out = {r.upload_id: r for r in documents.extract_documents(docs, counting).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].resposta == out[2].resposta == '{"valor": 1}' and not out[1].falhou
    assert out[3].falhou and out[3].resposta is None
    n_first = len(os.listdir(calls))
    assert n_first == 2
    inputs = documents.extraction_inputs(docs)
    documents.call_extractor(inputs, counting, cache_dir=cache).collect()
    documents.call_extractor(inputs, counting, cache_dir=cache).collect()
    assert len(os.listdir(calls)) == n_first + 2


def test_stringify(spark):
    from fiscalflow.plans.registry import stringify

    df = spark.createDataFrame(
        [(1, -5, 12.0, 57.3, 12345678.9, 0.0001, dt.datetime(2025, 7, 1, 10, 0, 0), dt.datetime(2025, 7, 1, 10, 0, 0, 1234), "x"),
         (2, None, None, None, None, None, None, None, None)],
        "edit_id long, id long, a double, b double, c double, d double, t timestamp_ntz, u timestamp_ntz, s string",
    )
    rows = stringify(df).collect()
    assert rows[0].asDict() == {
        "edit_id": "1", "id": "-5", "a": "12.0", "b": "57.3", "c": "12345678.9", "d": "0.0001",
        "t": "2025-07-01 10:00:00", "u": "2025-07-01 10:00:00.001234", "s": "x",
    }
    assert all(v is None for k, v in rows[1].asDict().items() if k != "edit_id")
