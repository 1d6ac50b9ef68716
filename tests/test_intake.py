"""Document intake and registration against plain-Python versions that walk
the uploads one at a time in arrival order."""

from __future__ import annotations

import hashlib
import re

import pytest

from fiscalflow.functions.documents import parse_reply
from fiscalflow.operators import documents as ops
from fiscalflow.operators import registry as reg
from fiscalflow.plans import documents as D
from fiscalflow.plans import registry as R
from fiscalflow.sources.fs import full_uri

XML = ("text/xml", "application/xml")
EXT = {".xml": "application/xml", ".jpg": "image/jpeg", ".jpeg": "image/jpeg", ".png": "image/png", ".pdf": "application/pdf"}


def kind(mime, path):
    m = mime.strip().lower() if mime is not None else next((v for k, v in EXT.items() if path.lower().endswith(k)), None)
    if m in XML:
        return "xml"
    if m is not None and m.startswith("image/"):
        return "image"
    if m == "application/pdf":
        return "pdf"
    return "rejected"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_walk(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    docs = [r.asDict() for r in D.uploads(spark, data_dir).collect()]
    stored = [r.asDict() for r in D.stored_registry(spark, data_dir).collect()]
    nfe = {r.upload_id: r for r in ops.extract_nfe_fields(D.uploads(spark, data_dir)).collect()}
    seen = {r["imagem_hash"] for r in stored if r["imagem_hash"] is not None}
    expected = {}
    for d in sorted(docs, key=lambda d: (d["arrived_at"], d["upload_id"])):
        h = hashlib.md5(bytes(d["content"])).hexdigest()
        k = kind(d["mime"], d["path"])
        if k == "rejected":
            expected[d["upload_id"]] = "tipo_nao_suportado"
        elif h in seen:
            expected[d["upload_id"]] = "duplicado"
        elif k == "xml":
            expected[d["upload_id"]] = "registrado" if nfe[d["upload_id"]].ok else "xml_invalido"
        else:
            expected[d["upload_id"]] = "registrado" if parse_reply(d["reply"])["ok"] else "resposta_invalida"
        if k != "rejected":
            seen.add(h)
    got = {r.upload_id: r for r in D.intake_documents(spark, data_dir).collect()}
    assert {k: r.motivo for k, r in got.items()} == expected
    ids = sorted(r.id for r in got.values() if r.motivo == "registrado")
    top = max(r["id"] for r in stored)
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert all(r.status == "PENDENTE" for r in got.values() if r.motivo == "registrado")
    assert all(r.id is None and r.cnpj is None for r in got.values() if r.motivo != "registrado")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_walk_and_idempotence(spark, sf001, odd, folder, tmp_path):
    data_dir = sf001 if folder == "sf0.01" else odd
    stored = [r.asDict() for r in D.stored_registry(spark, data_dir).collect()]
    batch = sorted((r.asDict() for r in D._nfe_batch(spark, data_dir).collect()), key=lambda r: (r["arrived_at"], r["upload_id"]))
    seen = {r["imagem_hash"] for r in stored if r["imagem_hash"] is not None}
    accepted = []
    for r in batch:
        if r["imagem_hash"] not in seen:
            accepted.append(r["upload_id"])
        seen.add(r["imagem_hash"])
    nxt = D.register_documents(spark, data_dir, out_dir=str(tmp_path / "a"))
    assert nxt.count() == len(stored) + len(accepted)
    new = [r for r in nxt.collect() if r.status == "PENDENTE" and r.id > max(s["id"] for s in stored)]
    assert len(new) == len(accepted)
    # Registering the same batch against the next registry adds nothing.
    again = reg.register(nxt, D._nfe_batch(spark, data_dir))
    assert again.filter("motivo = 'registrado'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_add_walk(spark, sf001, odd, folder, tmp_path):
    data_dir = sf001 if folder == "sf0.01" else odd
    stored = [r.asDict() for r in R.registry(spark, data_dir).collect()]
    edits = [r.asDict() for r in R.edits(spark, data_dir).collect()]
    seen = {r["imagem_hash"] for r in stored if r["imagem_hash"] is not None}
    expected = {}
    for e in sorted((e for e in edits if e["action"] == "add"), key=lambda e: (e["edited_at"], e["edit_id"])):
        ok = e["imagem_hash"] is None or e["imagem_hash"] not in seen
        expected[e["edit_id"]] = "adicionado" if ok else "hash_repetido"
        if ok and e["imagem_hash"] is not None:
            seen.add(e["imagem_hash"])
    got = {r.edit_id: r for r in R.add_invoices(spark, data_dir, out_dir=str(tmp_path / "a")).collect()}
    assert {k: r.resultado for k, r in got.items()} == expected
    ids = [r.id for r in got.values() if r.resultado == "adicionado"]
    assert len(set(ids)) == len(ids) and all(i > max(s["id"] for s in stored) for i in ids)
    assert all(r.status == "PROCESSADO" for r in got.values() if r.resultado == "adicionado")


def _cnpj_ok(text):
    if text is None:
        return False
    d = re.sub(r"[^0-9]", "", text)
    if len(d) != 14 or d == "0" * 14:
        return False

    def check(digits, weights):
        r = sum(int(x) * w for x, w in zip(digits, weights)) % 11
        return 0 if r < 2 else 11 - r

    return int(d[12]) == check(d[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) and int(d[13]) == check(
        d[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    )


def _br_ok(text):
    import datetime as dt

    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text) or int(text[6:]) < 100:
        return False
    try:
        dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))
        return True
    except ValueError:
        return False


def _first_error(r):
    from decimal import Decimal

    def blank(v):
        return v is None or v.strip(" ") == ""

    if blank(r["tipo_despesa"]):
        return "categoria"
    if blank(r["cnpj"]):
        return "cnpj_ausente"
    if not _cnpj_ok(r["cnpj"]):
        return "cnpj_invalido"
    if blank(r["data_emissao"]):
        return "data_ausente"
    d = r["data_emissao"]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        d = f"{d[8:10]}/{d[5:7]}/{d[0:4]}"
    if not _br_ok(d):
        return "data_invalida"
    v = r["valor_total"]
    if v is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) or Decimal(v) == 0:
        return "valor_ausente"
    if r["imagem_hash"] is None:
        return "arquivo_ausente"
    if r["status"] == "PROCESSADO":
        return "ja_processado"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_walk(spark, sf001, odd, folder, tmp_path):
    data_dir = sf001 if folder == "sf0.01" else odd
    stored = [r.asDict() for r in R.registry(spark, data_dir).collect()]
    got = {r.id: r.erro for r in R.validate_invoices(spark, data_dir, out_dir=str(tmp_path / "v")).collect()}
    assert got == {r["id"]: _first_error(r) for r in stored}


def _date_br(text):
    import datetime as dt

    if text is None or not _br_ok(text):
        return None
    return dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))


def _date_iso(text):
    import datetime as dt

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_walk(spark, sf001, odd, folder):
    from decimal import Decimal

    data_dir = sf001 if folder == "sf0.01" else odd
    stored = {r["imagem_hash"]: r for r in (x.asDict() for x in D.stored_registry(spark, data_dir).collect()) if r["imagem_hash"]}
    batch = {r.upload_id: r for r in D._nfe_batch(spark, data_dir).collect()}
    got = {r.upload_id: r for r in D.preview_documents(spark, data_dir).collect()}
    assert got.keys() == batch.keys()
    for k, b in batch.items():
        g = got[k]
        s = stored.get(b.imagem_hash)
        if s is not None:
            v = s["valor_total"]
            amount = Decimal(v).quantize(Decimal("0.01")) if v and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else None
            assert (g.id, g.tipo_despesa, g.cnpj, g.status, g.valor_total) == (s["id"], s["tipo_despesa"], s["cnpj"], s["status"], amount)
            assert g.data_emissao == (_date_br(s["data_emissao"]) or _date_iso(s["data_emissao"]))
        else:
            assert (g.id, g.tipo_despesa, g.status, g.cnpj, g.data_emissao, g.valor_total) == (
                None, "", "CHECKING", b.cnpj, b.data_emissao, b.valor_total)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_convert_dates_walk(spark, sf001, odd, folder):
    import xml.etree.ElementTree as ET

    data_dir = sf001 if folder == "sf0.01" else odd
    values = {r["data_emissao"] for r in (x.asDict() for x in D.stored_registry(spark, data_dir).collect()) if r["data_emissao"] is not None}
    ok_xml = {r.upload_id for r in ops.extract_nfe_fields(D.uploads(spark, data_dir)).collect() if r.ok}
    for d in D.uploads(spark, data_dir).collect():
        if d.upload_id in ok_xml:
            root = ET.fromstring(bytes(d.content).decode("utf-8", "ignore").lstrip("\ufeff"))
            dh = next((e.text for e in root.iter() if e.tag.split("}")[-1] == "dhEmi"), None)
            if dh is not None:
                values.add(dh.strip())
    got = {r.valor: (r.iso, r.br) for r in R.convert_dates(spark, data_dir).collect()}
    assert got.keys() == values
    for v, (iso, br) in got.items():
        b = _date_br(v)
        assert iso == (b.isoformat() if b else None), v
        i = _date_iso(v.split("T", 1)[0])
        assert br == (i.strftime("%d/%m/%Y") if i else None), v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coerce_walk(spark, sf001, odd, folder):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    data_dir = sf001 if folder == "sf0.01" else odd
    docs = {r.upload_id: r for r in D.uploads(spark, data_dir).collect()}
    got = {r.upload_id: r for r in D.coerce_fields(spark, data_dir).collect()}
    expected = {}
    for k, d in docs.items():
        if kind(d.mime, d.path) not in ("image", "pdf"):
            continue
        p = parse_reply(d.reply)
        if not p["ok"]:
            continue
        v = p["valor"]
        amount = None
        if v is not None and (p["valor_is_number"] or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)):
            try:
                amount = Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
            except InvalidOperation:
                amount = None
        tipo = p["tipo_despesa"] if p["tem_tipo_despesa"] else ""
        expected[k] = (p["cnpj"], _date_br(p["data"]) or _date_iso(p["data"]), amount, tipo)
    assert {k: (r.cnpj, r.data_emissao, r.valor_total, r.tipo_despesa) for k, r in got.items()} == expected


def test_rerun_registers_nothing(spark, sf001, tmp_path):
    from fiscalflow.plans import intake

    docs = D.uploads(spark, sf001)
    first = D.intake_documents(spark, sf001, out_dir=str(tmp_path / "first"))
    nxt = intake.next_registry(D.stored_registry(spark, sf001), first)
    again = intake.decide_intake(spark, docs, nxt, ops.replay_recorded_reply, str(tmp_path / "again"), extra=("reply",))
    assert again.filter("motivo = 'registrado'").count() == 0
    registered = [r.upload_id for r in first.filter("motivo = 'registrado'").collect()]
    only_dups = docs.filter(docs.upload_id.isin(registered))
    none_new = intake.decide_intake(spark, only_dups, nxt, ops.replay_recorded_reply, str(tmp_path / "dups"), extra=("reply",))
    assert {r.motivo for r in none_new.collect()} == {"duplicado"}


def test_saved_prompt_reaches_the_extractor(spark, sf001, tmp_path):
    saved = "Leia esta nota"
    D.save_settings_prompt(spark, f"{tmp_path}/settings", saved)

    def told(doc):
        return [f'{{"cnpj": "{doc["prompt"]}", "data": null, "valor": 1}}']

    settings = {"extractor": told, "settings_root": f"{tmp_path}/settings"}
    replies = D.extract_documents(spark, sf001, **settings).select("resposta").distinct().collect()
    assert len(replies) == 1 and saved in replies[0].resposta
    outcome = D.intake_documents(spark, sf001, **settings)
    assert outcome.filter(outcome.cnpj == saved).count() > 0


def test_pending_documents_extracted_again(spark, sf001):
    got = {r.id: r for r in D.reextract_pending(spark, sf001, "Leia").collect()}
    kinds = {r.upload_id: r.kind for r in D.read_documents(spark, sf001).collect()}
    hashes = {r.upload_id: r.imagem_hash for r in D.fingerprint_documents(spark, sf001).collect()}
    arrived = {r.upload_id: r.arrived_at for r in D.uploads(spark, sf001).select("upload_id", "arrived_at").collect()}
    fields = {r.upload_id: r for r in D.coerce_fields(spark, sf001).collect()}
    firsts = {}
    for upload in sorted(hashes, key=lambda u: (arrived[u], u)):
        if kinds[upload] in ("image", "pdf"):
            firsts.setdefault(hashes[upload], upload)
    stored = reg.typed_registry(D.stored_registry(spark, sf001)).collect()
    want = {r.id: r for r in stored if r.status == "PENDENTE" and r.imagem_hash in firsts}
    assert got.keys() == want.keys() and got
    for key, old in want.items():
        row, new = got[key], fields.get(firsts[old.imagem_hash])
        names = ["cnpj", "data_emissao", "valor_total", "tipo_despesa"]
        assert (row.upload_id, row.prompt, row.ok) == (firsts[old.imagem_hash], "Leia", new is not None)
        assert [row[n] for n in names] == [new and new[n] for n in names]
        assert row.alterados == [n for n in names if new and new[n] != old[n]]


def test_paths_without_a_scheme_get_sparks_own(spark):
    assert full_uri(spark, "/replies") == "file:/replies"
    assert full_uri(spark, "file:///replies/x") == "file:/replies/x"
