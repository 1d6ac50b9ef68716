"""The audit and the lot profile, against plain versions that walk the rows; all built rows are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from fiscalflow import schemas
from fiscalflow.operators import quality
from fiscalflow.plans import invoices

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def with_check_digit(first: str) -> str:
    rest = sum(int(digit) * (2 + at % 8) for at, digit in enumerate(reversed(first))) % 11
    return first + str(0 if rest < 2 else 11 - rest)


def moment(text: str | None) -> datetime | None:
    for form in ("%d/%m/%Y %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        try:
            return datetime.strptime((text or "")[:19], form)
        except ValueError:
            pass
    return None


def amount(text: str | None, places: int) -> Decimal | None:
    return round(Decimal(text), places) if text and DECIMAL.fullmatch(text) else None


def number(text: str | None) -> int | None:
    digits = re.sub("[^0-9]", "", text or "")
    return int(digits) if digits else None


def valid_cnpj(text: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", text)]
    if len(digits) != 14 or not any(digits):
        return False
    for at in (12, 13):
        rest = sum(x * (2 + i % 8) for i, x in enumerate(reversed(digits[:at]))) % 11
        if digits[at] != (0 if rest < 2 else 11 - rest):
            return False
    return True


def plain_audit(headers: list[dict], items: list[dict], situations: dict[str, str]) -> dict[str, list[str]]:
    keys = {row["chave_acesso"] for row in headers + items}
    valid = {key for key in keys if re.fullmatch("[0-9]{44}", key) and with_check_digit(key[:43]) == key}
    same, found = defaultdict(set), defaultdict(set)
    for key in valid:
        same[key[6:34]].add(key)
    for row in headers + items:
        key, issuer = row["chave_acesso"], row["cpf_cnpj_emitente"]
        if key in valid:
            issued = moment(row["data_emissao"])
            if issued and issued.strftime("%y%m") != key[2:6]:
                found[key].add("data_emissao")
            for name, part in (("cpf_cnpj_emitente", key[6:20]), ("modelo", key[20:22]), ("serie", key[22:25]), ("numero", key[25:34])):
                if number(row[name]) not in (None, int(part)):
                    found[key].add(name)
        if issuer is not None and len(re.sub("[^0-9]", "", issuer)) != 11 and not valid_cnpj(issuer):
            found[key].add("cnpj_invalido")
    for row in items:
        total, quantity, price = amount(row["valor_total"], 2), amount(row["quantidade"], 4), amount(row["valor_unitario"], 10)
        if None not in (total, quantity, price) and abs(total - quantity * price) > Decimal("0.01"):
            found[row["chave_acesso"]].add("valor_total")
    order = ["chave", "data_emissao", "cpf_cnpj_emitente", "modelo", "serie", "numero", "numero_repetido", "cnpj_invalido", "valor_total"]
    out = {}
    for key in keys:
        problems = found[key] | ({"chave"} if key not in valid else {"numero_repetido"} if len(same[key[6:34]]) > 1 else set())
        listed = [name for name in order if name in problems] + [situations[key]] * (situations[key] != "confere")
        if listed:
            out[key] = listed
    return out


def audited(df) -> dict[str, list[str]]:
    rows = df.collect()
    assert len({row["chave_acesso"] for row in rows}) == len(rows)
    return {row["chave_acesso"]: row["problemas"] for row in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_a_walk_over_all_rows(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    headers, items = ([row.asDict() for row in read(spark, data_dir).collect()] for read in (invoices.headers, invoices.items))
    situations = {row["chave_acesso"]: row["situacao"] for row in invoices.header_item_reconciliation(spark, data_dir).collect()}
    assert audited(invoices.audit_invoices(spark, data_dir)) == plain_audit(headers, items, situations)


def table(spark, columns: list[str], rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in columns) for row in rows], schemas.all_text(columns))


HEADERS, ITEMS = [*schemas.HEADER_COLUMNS, "arquivo"], [*schemas.ITEM_COLUMNS, "arquivo"]
CNPJ = "11222333000181"


def invoice(month: str = "2501", code: str = "112345678", **changed) -> tuple[dict, dict]:
    key = with_check_digit(f"35{month}{CNPJ}55001000000007{code}")
    shared = {"chave_acesso": key, "data_emissao": "05/01/2025 10:00:00", "cpf_cnpj_emitente": CNPJ, "modelo": "55", "serie": "1", "numero": "7"}
    header = shared | {"data_hora_evento": "05/01/2025 10:00:00", "valor_nota_fiscal": "10.00"}
    item = shared | {"numero_produto": "1", "quantidade": "4", "valor_unitario": "2.5", "valor_total": "10.00"}
    return header | {k: v for k, v in changed.items() if k in HEADERS}, item | {k: v for k, v in changed.items() if k in ITEMS}


@pytest.mark.parametrize("changed, problems", [
    ({}, None),
    ({"cpf_cnpj_emitente": "11.222.333/0001-81", "serie": "001", "numero": None, "modelo": "?", "data_emissao": "31/02/2025 10:00:00"}, None),
    ({"data_emissao": "2025-02-05T10:00:00-03:00"}, ["data_emissao"]),
    ({"cpf_cnpj_emitente": "123.456.789-01"}, ["cpf_cnpj_emitente"]),
    ({"cpf_cnpj_emitente": "11222333000182", "numero": "8"}, ["cpf_cnpj_emitente", "numero", "cnpj_invalido"]),
    ({"chave_acesso": "1" * 43, "numero": "8"}, ["chave"]),
    ({"chave_acesso": "é" * 44}, ["chave"]),
    ({"chave_acesso": ""}, ["chave"]),
    # 10.00 against 3 * 3.33 is off by exactly a cent, then by a ten-billionth more.
    ({"quantidade": "3", "valor_unitario": "3.33"}, None),
    ({"quantidade": "3", "valor_unitario": "3.3299999999"}, ["valor_total"]),
    ({"quantidade": "9" * 14, "valor_unitario": "9" * 18 + ".9999999999"}, ["valor_total"]),
    ({"quantidade": "quatro", "valor_unitario": "2,5"}, None),
])
def test_single_problems(spark, changed, problems):
    header, item = invoice(**changed)
    found = audited(quality.audit_invoices(table(spark, HEADERS, [header, header]), table(spark, ITEMS, [item])))
    assert found == ({header["chave_acesso"]: problems} if problems else {})


def test_a_number_used_twice(spark):
    (a, item_a), (b, item_b) = invoice(), invoice(code="187654321")
    headers, items = table(spark, HEADERS, [a, b, b]), table(spark, ITEMS, [item_a])
    assert audited(quality.audit_invoices(headers, items)) == {
        a["chave_acesso"]: ["numero_repetido"], b["chave_acesso"]: ["numero_repetido", "sem_itens"]
    }
    only_items = quality.audit_invoices(table(spark, HEADERS, []), table(spark, ITEMS, [item_b]))
    assert audited(only_items) == {item_b["chave_acesso"]: ["sem_cabecalho"]}


def plain_profile(name: str, rows: list[dict], typed: list[dict]) -> set[tuple]:
    cells = defaultdict(list)
    for row, read in zip(rows, typed, strict=True):
        for column in read:
            cells[row["arquivo"].split("/")[0], column].append((row[column], read[column]))
    return {
        (name, lot, column, len(own), sum(text is None for text, _ in own), sum(text is not None and not text.strip() for text, _ in own),
         sum(bool(text and text.strip()) and value is None for text, value in own), len({text for text, _ in own} - {None}))
        for (lot, column), own in cells.items()
    }


def test_profile_matches_a_walk_over_all_cells(spark, odd):
    headers, items = invoices.headers(spark, odd), invoices.items(spark, odd)
    changes = [{}, {"data_emissao": "31/02/2025 10:00:00", "municipio_emitente": "  "}, {"valor_nota_fiscal": "10,50", "municipio_emitente": ""},
               {"numero_produto": "1.0", "quantidade": "\t", "serie": "x", "municipio_emitente": "Ipê "}, {"municipio_emitente": "IPÊ"}]
    made = [[row | {"arquivo": f"made/{at % 2}.csv"} for row in invoice(**change)] for at, change in enumerate(changes)]
    headers = headers.union(table(spark, headers.columns, [header for header, _ in made])).cache()
    items = items.union(table(spark, items.columns, [item for _, item in made])).cache()
    expected = set()
    for name, rows, read in (("nf_headers", headers, invoices.inv.type_headers), ("nf_items", items, invoices.inv.type_items)):
        expected |= plain_profile(name, *([row.asDict() for row in df.collect()] for df in (rows, read(rows))))
    found = [tuple(row) for row in quality.profile_lots(headers, items).collect()]
    assert len(found) == len(expected) and set(found) == expected
    # Without the added lot, all others keep their rows.
    alone = {tuple(row) for row in invoices.profile_invoice_lots(spark, odd).collect()}
    assert alone == {row for row in expected if row[1] != "made"}
