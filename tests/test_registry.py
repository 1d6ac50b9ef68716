"""Registry jobs against reference SQL, and ordered edit logs against a
one-edit-at-a-time replay."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fiscalflow.operators import registry as reg
from fiscalflow.plans import documents as D
from fiscalflow.plans import registry as P
from tests.oracle import assert_same_rows, duck

PAIRS = [
    (P.scan_table, P.SCAN_TABLE_SQL),
    (P.select_columns, P.SELECT_COLUMNS_SQL),
    (P.filter_expression, P.FILTER_EXPRESSION_SQL),
    (P.lookup_invoices, P.LOOKUP_INVOICES_SQL),
    (P.paginate, P.PAGINATE_SQL),
    (P.delete_invoices, P.DELETE_INVOICES_SQL),
    (P.validate_dates, P.VALIDATE_DATES_SQL),
    (P.validate_cnpj, P.VALIDATE_CNPJ_SQL),
    (P.registry_expense_summary, P.REGISTRY_EXPENSE_SUMMARY_SQL),
    (P.format_currency, P.FORMAT_CURRENCY_SQL),
    (P.update_invoices, P.UPDATE_INVOICES_SQL),
    (P.registry_probable_duplicates, P.REGISTRY_PROBABLE_DUPLICATES_SQL),
    (P.registry_pending_backlog, P.REGISTRY_PENDING_BACKLOG_SQL),
    (D.read_documents, D.READ_DOCUMENTS_SQL),
    (D.fingerprint_documents, D.FINGERPRINT_DOCUMENTS_SQL),
    (D.duplicate_documents, D.DUPLICATE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# ----------------------------------------------------------------- replay


def _date(text):
    import re

    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text) and int(text[6:]) >= 100:
            return dt.datetime.strptime(text, "%d/%m/%Y").date()
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
    except ValueError:
        return None
    return None


def _amount(value):
    if value is None:
        return None
    if isinstance(value, float):
        return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    import re

    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def replay(registry_rows, edit_rows):
    """Apply edits one at a time in (edited_at, edit_id) order."""
    rows = {}
    for r in registry_rows:
        rows[r["id"]] = dict(r, data_emissao=_date(r["data_emissao"]), valor_total=_amount(r["valor_total"]))
    added = []
    rejected = set()
    for e in sorted(edit_rows, key=lambda e: (e["edited_at"], e["edit_id"])):
        if e["action"] == "add":
            present = {r["imagem_hash"] for r in rows.values()} | {a["imagem_hash"] for a in added}
            if e["imagem_hash"] is not None and e["imagem_hash"] in present:
                rejected.add(e["edit_id"])
                continue
            added.append({
                "tipo_despesa": e["tipo_despesa"], "cnpj": e["cnpj"], "data_emissao": _date(e["data_emissao"]),
                "valor_total": _amount(e["valor_total"]), "status": "PROCESSADO", "imagem_hash": e["imagem_hash"],
            })
        elif e["action"] in ("update", "delete"):
            if e["id"] not in rows:
                rejected.add(e["edit_id"])
                continue
            if e["action"] == "delete":
                del rows[e["id"]]
            else:
                rows[e["id"]].update(
                    tipo_despesa=e["tipo_despesa"], cnpj=e["cnpj"], data_emissao=_date(e["data_emissao"]),
                    valor_total=_amount(e["valor_total"]), status=e["status"],
                )
    return rows, added, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_registry_edits_equals_replay(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    stored = P.registry(spark, data_dir)
    edits = P.edits(spark, data_dir)
    nxt, rejected = reg.apply_registry_edits(stored, edits)
    rows, added, rej = replay([r.asDict() for r in stored.collect()], [e.asDict() for e in edits.collect()])
    got = [r.asDict() for r in nxt.collect()]
    stored_ids = {r["id"] for r in stored.collect()}
    kept = {r["id"]: r for r in got if r["id"] in stored_ids}
    new = [r for r in got if r["id"] not in stored_ids]
    assert kept.keys() == rows.keys()
    for k, r in rows.items():
        assert kept[k] == {c: r[c] for c in kept[k]}, k
    def key(r):
        return tuple(str(r[c]) for c in ("imagem_hash", "cnpj", "tipo_despesa", "valor_total"))

    assert sorted(map(key, new)) == sorted(map(key, added))
    assert len({r["id"] for r in new}) == len(new)
    assert all(r["id"] > max(stored_ids) for r in new)
    assert {r.edit_id for r in rejected.collect()} == rej


def test_validation_split_covers_input_once(spark, sf001, tmp_path):
    out = str(tmp_path / "v")
    checked = P.validate_invoices(spark, sf001, out_dir=out)
    accepted = spark.read.parquet(f"{out}/accepted")
    rejected = spark.read.parquet(f"{out}/rejected")
    ids = [r.id for r in accepted.select("id").collect()] + [r.id for r in rejected.select("id").collect()]
    stored = [r.id for r in P.registry(spark, sf001).select("id").collect()]
    assert sorted(ids) == sorted(stored)
    assert rejected.filter("erro IS NULL").count() == 0
    assert checked.count() == len(stored)
