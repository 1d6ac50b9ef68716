"""Document intake: routing, fingerprints, extraction and parsing.

Uploads are rows ``(upload_id, path, mime, content, arrived_at, ...)``.
Hashing and duplicate detection run before any extraction, so only new
distinct contents reach an extractor.  Duplicates are found with a grouped
aggregation on the hash (partial aggregation collapses a hot, endlessly
re-uploaded document on the map side), never with a per-hash window.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.functions.documents import (
    NFE_ITEM_FIELDS,
    classify_expense,
    decode_utf8_dropping_invalid,
    document_kind,
    effective_mime,
    fingerprint,
    nfe_fields,
    parse_reply_col,
)
from fiscalflow.functions.values import br_date, decimal_text, iso_date, is_valid_br_date
from fiscalflow.operators.invoices import item_value
from fiscalflow.session import cap_arrow_batches, ship_package
from fiscalflow.sources.fs import full_uri

# Documents handed to Python per Arrow batch (bytes can be megabytes each).
DOCUMENT_BATCH_ROWS = 64

EXTRACTED_KINDS = ("image", "pdf")

# Default extraction prompts, one per kind of document.  Each asks for the
# same strict JSON object.
_JSON_ASK = (
    "Responda apenas com um objeto JSON estrito, sem texto antes ou depois, com as chaves "
    '"cnpj" (CNPJ do emitente, somente dígitos), "data" (data de emissão no formato DD/MM/AAAA), '
    '"valor" (valor total, número com ponto decimal), "tipo_despesa" (categoria da despesa) e '
    '"explicacao" (uma frase dizendo de onde vieram os valores).'
)
DEFAULT_PROMPTS = {
    "xml": "O conteúdo a seguir é o XML de uma nota fiscal eletrônica (NF-e). " + _JSON_ASK,
    "image": "A imagem a seguir é a foto ou digitalização de um cupom ou nota fiscal. " + _JSON_ASK,
    "pdf": "O PDF a seguir contém uma nota fiscal ou fatura. " + _JSON_ASK,
}


# ----------------------------------------------------------------- routing


def read_documents(docs: DataFrame) -> DataFrame:
    """Add ``mime_efetivo`` and ``kind`` (``xml``, ``image``, ``pdf`` or ``rejected``)."""
    m = effective_mime(F.col("mime"), F.col("path"))
    return docs.withColumn("mime_efetivo", m).withColumn("kind", document_kind(F.col("mime_efetivo")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("imagem_hash", fingerprint(F.col("content")))


def decode_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("texto", decode_utf8_dropping_invalid(F.col("content")))


def classify_expenses(docs: DataFrame, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Expense category of each XML or PDF document's decoded text."""
    routed = read_documents(docs).filter(F.col("kind").isin("xml", "pdf"))
    return routed.select("upload_id", classify_expense(decode_utf8_dropping_invalid(F.col("content")), rules).alias("tipo_despesa"))


# ----------------------------------------------------------------- XML


def extract_nfe_fields(docs: DataFrame) -> DataFrame:
    """``ok``, issuer CNPJ, issue date and total of each XML document."""
    routed = read_documents(docs).filter(F.col("kind") == "xml")
    return routed.select("upload_id", nfe_fields(F.col("content")).alias("f")).select(
        "upload_id", "f.ok", "f.cnpj", "f.data_emissao", "f.valor_total"
    )


def read_nfe_documents(docs: DataFrame) -> DataFrame:
    """Every XML upload with its content hash, its invoice fields and the texts of its items."""
    routed = read_documents(docs).filter(F.col("kind") == "xml")
    read = routed.select("upload_id", "arrived_at", fingerprint(F.col("content")).alias("imagem_hash"), nfe_fields(F.col("content"), items=True).alias("f"))
    return read.select(
        "upload_id", "arrived_at", "imagem_hash", "f.ok", F.col("f.cnpj").alias("cnpj_emitente"), "f.data_emissao", "f.valor_total", "f.itens"
    )


def first_of_each_content(read: DataFrame) -> DataFrame:
    """The well-formed documents of :func:`read_nfe_documents`, each content once: its earliest upload."""
    good = read.filter("ok")
    first = good.groupBy("imagem_hash").agg(F.min(F.struct("arrived_at", "upload_id")).alias("first"))
    return good.join(first.select("first.upload_id"), "upload_id", "left_semi")


def nfe_item_rows(documents: DataFrame) -> DataFrame:
    """One typed row per item, with its place in the document (from 1); a document without items has none."""
    rows = documents.select("upload_id", "cnpj_emitente", "data_emissao", F.posexplode("itens").alias("posicao", "item"))
    columns = ["numero_produto", *NFE_ITEM_FIELDS.values()]
    return rows.select(
        "upload_id", (F.col("posicao") + 1).alias("posicao"), "cnpj_emitente", "data_emissao",
        *(item_value(name, F.col(f"item.{name}")).alias(name) for name in columns),
    )


def nfe_issue_texts(docs: DataFrame) -> DataFrame:
    """The raw ``dhEmi`` text of each well-formed NF-e document."""
    routed = read_documents(docs).filter(F.col("kind") == "xml")
    parsed = routed.select(nfe_fields(F.col("content")).alias("f"))
    return parsed.filter(F.col("f.ok") & F.col("f.dh_emi").isNotNull()).select(F.col("f.dh_emi").alias("valor"))


# ----------------------------------------------------------------- replies


def parse_replies(docs: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Strict JSON parse of each image or PDF upload's reply."""
    ship_package(docs.sparkSession)
    routed = read_documents(docs).filter(F.col("kind").isin(*EXTRACTED_KINDS))
    parsed = routed.select("upload_id", parse_reply_col(F.col(reply_col)).alias("p"))
    return parsed.select(
        "upload_id",
        "p.ok",
        "p.cnpj",
        "p.data",
        "p.valor",
        "p.tipo_despesa",
        "p.explicacao",
        "p.tem_tipo_despesa",
        "p.valor_is_number",
    )


def reply_amount(valor: Column, is_number: Column) -> Column:
    """A JSON number as written, or text of ``-``, digits and a ``.`` fraction; else null."""
    return F.when(is_number, valor.try_cast("decimal(18,2)")).otherwise(decimal_text(valor, 18, 2))


def reply_date(data: Column) -> Column:
    return F.when(is_valid_br_date(data), br_date(data)).otherwise(iso_date(data))


def coerce_fields(parsed: DataFrame) -> DataFrame:
    """Registry fields from parsed replies (``ok`` rows only)."""
    ok = parsed.filter(F.col("ok"))
    return ok.select(
        "upload_id",
        F.col("cnpj"),
        reply_date(F.col("data")).alias("data_emissao"),
        reply_amount(F.col("valor"), F.col("valor_is_number")).alias("valor_total"),
        F.when(~F.col("tem_tipo_despesa"), F.lit("")).otherwise(F.col("tipo_despesa")).alias("tipo_despesa"),
    )


# ----------------------------------------------------------------- prompts


def prompt_for(kind: Column, stored_prompt: str | None) -> Column:
    """The stored settings prompt when it is non-empty, else the default one of the kind."""
    if stored_prompt:
        return F.lit(stored_prompt)
    return F.create_map(*[x for k, v in DEFAULT_PROMPTS.items() for x in (F.lit(k), F.lit(v))])[kind]


def resolve_prompts(docs: DataFrame, stored_prompt: str | None) -> DataFrame:
    """The prompt each supported document is extracted with.

    A non-empty stored settings prompt wins (blanks count as non-empty);
    otherwise the kind's default prompt.
    """
    routed = read_documents(docs).filter(F.col("kind").isin("xml", *EXTRACTED_KINDS))
    origin = F.lit("configuracao" if stored_prompt else "padrao").alias("origem")
    return routed.select("upload_id", "kind", origin, prompt_for(F.col("kind"), stored_prompt).alias("prompt"))


# ----------------------------------------------------------------- duplicates


def first_arrivals(hashed: DataFrame) -> DataFrame:
    """Per hash: the first upload by ``(arrived_at, upload_id)`` and the group size."""
    first = F.min(F.struct("arrived_at", "upload_id"))
    return hashed.groupBy("imagem_hash").agg(
        first["upload_id"].alias("primeiro"), F.count(F.lit(1)).alias("n_uploads")
    )


def duplicate_documents(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Hashes carried by two or more uploads, with the first arrival and registry status."""
    hashed = docs.select("upload_id", "arrived_at", fingerprint(F.col("content")).alias("imagem_hash"))
    groups = hashed.groupBy("imagem_hash").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.min(F.struct("arrived_at", "upload_id"))["upload_id"].alias("primeiro"),
        F.sort_array(F.collect_list("upload_id")).alias("uploads"),
    ).filter(F.col("n_uploads") >= 2)
    stored = registry.filter(F.col("imagem_hash").isNotNull()).select("imagem_hash").distinct().withColumn("_s", F.lit(True))
    return groups.join(stored, "imagem_hash", "left").select(
        "imagem_hash", "n_uploads", "primeiro", "uploads", F.coalesce(F.col("_s"), F.lit(False)).alias("ja_registrado")
    )


# ----------------------------------------------------------------- extraction

Extractor = Callable[[dict[str, Any]], list[str]]

EXTRACTION_SCHEMA = T.StructType(
    [
        T.StructField("imagem_hash", T.StringType()),
        T.StructField("resposta", T.StringType()),
        T.StructField("falhou", T.BooleanType()),
    ]
)


def replay_recorded_reply(doc: dict[str, Any]) -> list[str]:
    """Extractor that returns the reply recorded with the upload.

    Lets an intake be re-run from stored replies without calling a model; a
    missing reply counts as a failed call.
    """
    reply = doc.get("reply")
    if reply is None:
        raise ValueError("no recorded reply")
    return [reply]


def _reply_store(cache_dir: str):
    """File system and base path of a reply cache, given by its full URI."""
    from pyarrow import fs as pafs

    if cache_dir.startswith("file:"):
        return pafs.LocalFileSystem(), cache_dir.removeprefix("file://").removeprefix("file:")
    # Hadoop's name for S3 differs from the one that Arrow knows.
    return pafs.FileSystem.from_uri(cache_dir.replace("s3a://", "s3://", 1))


def _call_once(extractor: Extractor, doc: dict[str, Any], store) -> tuple[str | None, bool]:
    """Call the extractor, or reuse the reply a previous attempt stored for this content."""
    # A changed prompt asks anew.
    name = f"{doc['imagem_hash']}-{zlib.crc32((doc.get('prompt') or '').encode()):08x}"
    if store is not None:
        from pyarrow import fs as pafs

        fs, base = store
        path = f"{base}/{name}.json"
        if fs.get_file_info(path).type == pafs.FileType.File:
            with fs.open_input_stream(path) as f:
                saved = json.loads(f.read().decode("utf-8"))
            return saved["resposta"], saved["falhou"]
    try:
        parts = extractor(doc)
        result = ("".join(p for p in parts if p is not None), False)
    except Exception:
        result = (None, True)
    if store is not None:
        fs, base = store
        tmp = f"{base}/.{name}.{os.getpid()}.tmp"
        with fs.open_output_stream(tmp) as f:
            f.write(json.dumps({"resposta": result[0], "falhou": result[1]}).encode("utf-8"))
        fs.move(tmp, f"{base}/{name}.json")
    return result


def _extract_partitions(
    extractor: Extractor, fields: list[str], cache_dir: str | None
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = None
        if cache_dir is not None:
            store = _reply_store(cache_dir)
            store[0].create_dir(store[1], recursive=True)
        for batch in batches:
            hashes, replies, failed = [], [], []
            for rec in batch[fields].to_dict("records"):
                doc = {k: (None if v is pd.NA else v) for k, v in rec.items()}
                reply, fail = _call_once(extractor, doc, store)
                hashes.append(rec["imagem_hash"])
                replies.append(reply)
                failed.append(fail)
            yield pd.DataFrame({"imagem_hash": hashes, "resposta": replies, "falhou": failed})

    return run


def call_extractor(distinct_docs: DataFrame, extractor: Extractor, cache_dir: str | None = None) -> DataFrame:
    """Call ``extractor`` once per row of ``distinct_docs`` (one row per content).

    The extractor receives a dict with ``prompt``, ``mime`` and ``content``
    plus every other column, and returns text parts or raises; a failure
    affects only its own row.  Runs in ``mapInPandas`` with small Arrow
    batches, so the Python workers never hold a whole partition of bytes.
    With ``cache_dir`` (a shared folder), each reply is saved under its
    content hash as soon as it arrives, and a retried task reuses saved
    replies instead of calling again.
    """
    ship_package(distinct_docs.sparkSession)
    cap_arrow_batches(distinct_docs.sparkSession, DOCUMENT_BATCH_ROWS)
    fields = distinct_docs.columns
    if cache_dir is not None:
        cache_dir = full_uri(distinct_docs.sparkSession, cache_dir)
        _reply_store(cache_dir)  # a store that cannot be opened fails here, before any call
    return distinct_docs.mapInPandas(_extract_partitions(extractor, fields, cache_dir), EXTRACTION_SCHEMA)


def extraction_inputs(docs: DataFrame, stored_prompt: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct image or PDF content: its first upload's bytes, MIME type and prompt."""
    routed = read_documents(docs).filter(F.col("kind").isin(*EXTRACTED_KINDS))
    hashed = routed.select("upload_id", "arrived_at", fingerprint(F.col("content")).alias("imagem_hash"))
    firsts = first_arrivals(hashed).select(F.col("primeiro").alias("upload_id"), "imagem_hash")
    return routed.join(firsts, "upload_id").select(
        "imagem_hash", prompt_for(F.col("kind"), stored_prompt).alias("prompt"), F.col("mime_efetivo").alias("mime"), "content", *extra
    )


def extract_documents(docs: DataFrame, extractor: Extractor, stored_prompt: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each image or PDF upload's reply, extracted once per distinct content.

    Returns ``(upload_id, imagem_hash, resposta, falhou)``.  Callers that use
    the result more than once should persist it first (see ``plans``), so
    that the extractor is not called again on recomputation.
    """
    replies = call_extractor(extraction_inputs(docs, stored_prompt, extra), extractor)
    routed = read_documents(docs).filter(F.col("kind").isin(*EXTRACTED_KINDS))
    uploads = routed.select("upload_id", fingerprint(F.col("content")).alias("imagem_hash"))
    return uploads.join(replies, "imagem_hash", "left").select("upload_id", "imagem_hash", "resposta", "falhou")


def parse_extractions(extracted: DataFrame) -> DataFrame:
    """Parse extractor replies like stored ones: ``(upload_id, ok, fields...)``."""
    ship_package(extracted.sparkSession)
    parsed = extracted.select("upload_id", parse_reply_col(F.col("resposta")).alias("p"))
    return parsed.select("upload_id", "p.*").drop("explicacao")


# ----------------------------------------------------------------- two-stage scans

OCR = Callable[[dict[str, Any]], str]

# Second-stage prompt: the recognised text is placed where ``{texto}`` stands.
SCAN_PROMPT = (
    "O texto a seguir foi reconhecido (OCR) de um cupom ou nota fiscal:\n{texto}\n"
    "Responda apenas com um objeto JSON estrito com as chaves \"cnpj\" (somente dígitos), "
    "\"data\" (DD/MM/AAAA) e \"valor\" (número com ponto decimal)."
)

OCR_SCHEMA = T.StructType([T.StructField("imagem_hash", T.StringType()), T.StructField("texto_ocr", T.StringType())])


def text_layer(doc: dict[str, Any]) -> str:
    """OCR stand-in for documents that carry a text layer: their bytes as UTF-8, invalid bytes dropped."""
    return bytes(doc["content"]).decode("utf-8", "ignore")


def _ocr_partitions(ocr: OCR, fields: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, texts = [], []
            for rec in batch[fields].to_dict("records"):
                try:
                    texts.append(ocr(rec))
                except Exception:
                    texts.append(None)
                hashes.append(rec["imagem_hash"])
            yield pd.DataFrame({"imagem_hash": hashes, "texto_ocr": texts})

    return run


def run_ocr(distinct_docs: DataFrame, ocr: OCR) -> DataFrame:
    """``(imagem_hash, texto_ocr)``: the caller's OCR once per distinct content (null on failure)."""
    ship_package(distinct_docs.sparkSession)
    cap_arrow_batches(distinct_docs.sparkSession, DOCUMENT_BATCH_ROWS)
    return distinct_docs.mapInPandas(_ocr_partitions(ocr, distinct_docs.columns), OCR_SCHEMA)


def scan_prompts(ocr_text: DataFrame, template: str = SCAN_PROMPT) -> DataFrame:
    """Put each recognised text into the second-stage prompt (inside the JVM)."""
    before, _, after = template.partition("{texto}")
    return ocr_text.withColumn("prompt", F.concat(F.lit(before), F.coalesce(F.col("texto_ocr"), F.lit("")), F.lit(after)))
