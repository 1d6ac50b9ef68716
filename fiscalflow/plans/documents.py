"""Document jobs over a folder holding ``intake_docs`` (uploads with their
bytes and, for images and PDFs, the extractor's recorded reply) and
``registry_invoices`` (the stored registry).

Jobs that must write (the next registry version, rejected rows, extractor
output) write under ``out_dir``, by default a new folder under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.documents import fingerprint, nfe_fields
from fiscalflow.operators import categories
from fiscalflow.operators import documents as ops
from fiscalflow.operators import registry as reg
from fiscalflow.plans import intake
from fiscalflow.session import run_dir
from fiscalflow.sources.tables import VersionedTable, VersionedTables, read_table, stage

RECORDED = ("reply",)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_docs")


def stored_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_invoices")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.read_documents(uploads(spark, data_dir)).select("upload_id", "path", "mime_efetivo", "kind")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads(spark, data_dir).select("upload_id", fingerprint(F.col("content")).alias("imagem_hash"))


def decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_documents(uploads(spark, data_dir)).select("upload_id", "texto")


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_replies(uploads(spark, data_dir)).drop("valor_is_number")


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coerce_fields(ops.parse_replies(uploads(spark, data_dir)))


def extract_nfe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extract_nfe_fields(uploads(spark, data_dir))


def load_nfe_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item rows of every distinct NF-e document among the uploads.

    Writes three tables together under ``out_dir``: ``notas`` (one row per document),
    ``itens`` and ``rejeitados`` (uploads that are no well-formed NF-e). The bytes are
    read and parsed once. Loading again replaces the tables by equal ones.
    """
    read = stage(ops.read_nfe_documents(uploads(spark, data_dir)), run_dir(spark, "nfe"))
    documents = ops.first_of_each_content(read)
    store = VersionedTables(spark, out_dir or run_dir(spark, "nfe_tables"))
    store.publish({
        "notas": documents.select("upload_id", "imagem_hash", "cnpj_emitente", "data_emissao", "valor_total"),
        "itens": ops.nfe_item_rows(documents),
        "rejeitados": read.filter(~F.col("ok")).select("upload_id", "imagem_hash"),
    })
    return store.read("itens")


def classify_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.classify_expenses(uploads(spark, data_dir))


def save_settings_prompt(spark: SparkSession, settings_root: str, prompt: str | None) -> None:
    """Replace (or create) the single settings row holding the extraction prompt."""
    row = spark.createDataFrame([(1, prompt)], "id long, prompt string")
    VersionedTable(spark, settings_root).replace(row)


def stored_settings_prompt(spark: SparkSession, settings_root: str) -> str | None:
    """The prompt of the first settings row, or None without settings."""
    store = VersionedTable(spark, settings_root)
    if not store.exists():
        return None
    first = store.read().orderBy("id").select("prompt").first()
    return first[0] if first else None


def _settings_prompt(spark: SparkSession, settings_root: str | None) -> str | None:
    return None if settings_root is None else stored_settings_prompt(spark, settings_root)


def resolve_prompts(
    spark: SparkSession, data_dir: str, stored_prompt: str | None = None, settings_root: str | None = None
) -> DataFrame:
    """Each supported upload's prompt: the stored settings prompt when non-empty, else the kind's default."""
    if settings_root is not None:
        stored_prompt = stored_settings_prompt(spark, settings_root)
    return ops.resolve_prompts(uploads(spark, data_dir), stored_prompt)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_documents(uploads(spark, data_dir), stored_registry(spark, data_dir))


def extract_documents(
    spark: SparkSession,
    data_dir: str,
    extractor: ops.Extractor = ops.replay_recorded_reply,
    out_dir: str | None = None,
    settings_root: str | None = None,
) -> DataFrame:
    """Replies for every image or PDF upload, one extractor call per distinct content.

    The default extractor replays each upload's recorded reply.  A prompt
    saved under ``settings_root`` takes the place of the default ones.  Extractor
    output is written once and read back, so later use never calls again.
    """
    out = out_dir or run_dir(spark, "extract")
    docs = uploads(spark, data_dir)
    inputs = ops.extraction_inputs(docs, _settings_prompt(spark, settings_root), RECORDED)
    replies = stage(ops.call_extractor(inputs, extractor, cache_dir=f"{out}/reply_cache"), f"{out}/replies")
    routed = ops.read_documents(docs).filter(F.col("kind").isin(*ops.EXTRACTED_KINDS))
    hashed = routed.select("upload_id", fingerprint(F.col("content")).alias("imagem_hash"))
    return hashed.join(replies, "imagem_hash", "left").select("upload_id", "resposta", "falhou")


def _nfe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = uploads(spark, data_dir)
    read = ops.read_documents(docs).filter(F.col("kind") == "xml").select(
        "upload_id", "arrived_at", fingerprint(F.col("content")).alias("imagem_hash"), nfe_fields(F.col("content")).alias("f")
    )
    return read.filter(F.col("f.ok")).select(
        "upload_id", "arrived_at", "imagem_hash", "f.cnpj", "f.data_emissao", "f.valor_total"
    )


def register_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register well-formed NF-e uploads not yet stored; returns the published next registry."""
    out = out_dir or run_dir(spark, "register")
    registry = stored_registry(spark, data_dir)
    decided = stage(reg.register(registry, _nfe_batch(spark, data_dir)), f"{out}/decided")
    decided.filter(F.col("motivo") != "registrado").select("upload_id", "imagem_hash", "motivo").write.mode(
        "errorifexists"
    ).parquet(f"{out}/rejected")
    store = VersionedTable(spark, f"{out}/registry")
    nxt = reg.typed_registry(registry).unionByName(reg.new_registry_rows(decided, schemas.STATUS_PENDING))
    store.replace(nxt)
    return store.read()


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What registering would give; writes nothing."""
    return reg.preview(stored_registry(spark, data_dir), _nfe_batch(spark, data_dir))


def intake_documents(
    spark: SparkSession,
    data_dir: str,
    extractor: ops.Extractor = ops.replay_recorded_reply,
    out_dir: str | None = None,
    settings_root: str | None = None,
) -> DataFrame:
    """Every upload's outcome; publishes the next registry and writes the rejects."""
    out = out_dir or run_dir(spark, "intake")
    registry = stored_registry(spark, data_dir)
    decided = intake.decide_intake(
        spark, uploads(spark, data_dir), registry, extractor, out,
        stored_prompt=_settings_prompt(spark, settings_root), extra=RECORDED,
    )
    outcome = stage(decided, f"{out}/outcome")
    outcome.filter(F.col("motivo") != intake.REGISTERED).select("upload_id", "imagem_hash", "motivo").write.mode(
        "errorifexists"
    ).parquet(f"{out}/rejected")
    VersionedTable(spark, f"{out}/registry").replace(intake.next_registry(registry, outcome))
    return outcome.select(*intake.OUTCOME_COLUMNS)


# ----------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables; the tests compare the jobs with it.

_MIME = """CASE WHEN mime IS NOT NULL THEN lower(trim(mime))
     WHEN lower(path) LIKE '%.xml' THEN 'application/xml'
     WHEN lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg' THEN 'image/jpeg'
     WHEN lower(path) LIKE '%.png' THEN 'image/png'
     WHEN lower(path) LIKE '%.pdf' THEN 'application/pdf' END"""

READ_DOCUMENTS_SQL = f"""
SELECT upload_id, path, m AS mime_efetivo,
       CASE WHEN m IN ('text/xml', 'application/xml') THEN 'xml' WHEN m LIKE 'image/%' THEN 'image'
            WHEN m = 'application/pdf' THEN 'pdf' ELSE 'rejected' END AS kind
FROM (SELECT *, {_MIME} AS m FROM intake_docs)
"""

FINGERPRINT_DOCUMENTS_SQL = "SELECT upload_id, md5(content) AS imagem_hash FROM intake_docs"

DUPLICATE_DOCUMENTS_SQL = """
WITH h AS (SELECT upload_id, arrived_at, md5(content) AS imagem_hash FROM intake_docs),
g AS (SELECT imagem_hash, COUNT(*) AS n_uploads, arg_min(upload_id, (arrived_at, upload_id)) AS primeiro,
             list(upload_id ORDER BY upload_id) AS uploads
      FROM h GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT g.imagem_hash, n_uploads, primeiro, uploads,
       g.imagem_hash IN (SELECT imagem_hash FROM registry_invoices WHERE imagem_hash IS NOT NULL) AS ja_registrado
FROM g
"""


def extract_scans(
    spark: SparkSession,
    data_dir: str,
    ocr: ops.OCR = ops.text_layer,
    extractor: ops.Extractor = ops.replay_recorded_reply,
    out_dir: str | None = None,
    settings_root: str | None = None,
) -> DataFrame:
    """Two-stage extraction of image and PDF uploads, previewed as ``CHECKING``.

    Stage one turns each distinct content into text with ``ocr``; stage two
    places the text in a prompt for ``extractor``.  Both outputs are written
    once and read back.  Nothing is registered.
    """
    out = out_dir or run_dir(spark, "scans")
    docs = uploads(spark, data_dir)
    inputs = stage(ops.extraction_inputs(docs, _settings_prompt(spark, settings_root), RECORDED), f"{out}/inputs")
    texts = stage(ops.run_ocr(inputs, ocr), f"{out}/ocr")
    second = ops.scan_prompts(texts).join(inputs.drop("prompt"), "imagem_hash")
    second_inputs = second.select("imagem_hash", "prompt", "mime", "content", *RECORDED)
    replies = stage(ops.call_extractor(second_inputs, extractor, f"{out}/reply_cache"), f"{out}/replies")
    routed = ops.read_documents(docs).filter(F.col("kind").isin(*ops.EXTRACTED_KINDS))
    uploads_h = routed.select("upload_id", fingerprint(F.col("content")).alias("imagem_hash"))
    answered = uploads_h.join(replies, "imagem_hash", "left")
    fields = ops.coerce_fields(ops.parse_extractions(answered.select("upload_id", "resposta")))
    return answered.join(texts, "imagem_hash", "left").join(fields, "upload_id", "left").select(
        "upload_id",
        "imagem_hash",
        "texto_ocr",
        F.lit(None).cast("long").alias("id"),
        "cnpj",
        "data_emissao",
        "valor_total",
        F.lit(schemas.STATUS_PREVIEW).alias("status"),
    )


REVIEW_PROMPT = "Extraia cnpj, data, valor e tipo_despesa em JSON."


def reextract_pending(
    spark: SparkSession,
    data_dir: str,
    prompt: str = REVIEW_PROMPT,
    extractor: ops.Extractor = ops.replay_recorded_reply,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract images and PDFs that await review again, and propose the registry fields that change.

    ``prompt`` is saved as the settings prompt and read from there.  Each
    distinct content is sent once; the registry stays as it is.
    """
    out = out_dir or run_dir(spark, "reextract")
    save_settings_prompt(spark, f"{out}/settings", prompt)
    pending = reg.typed_registry(stored_registry(spark, data_dir).filter(F.col("status") == schemas.STATUS_PENDING))
    inputs = ops.extraction_inputs(
        uploads(spark, data_dir), _settings_prompt(spark, f"{out}/settings"), ("upload_id", *RECORDED)
    )
    inputs = stage(inputs.join(pending.select("imagem_hash"), "imagem_hash", "left_semi"), f"{out}/inputs")
    replies = stage(ops.call_extractor(inputs, extractor, f"{out}/reply_cache"), f"{out}/replies")
    asked = inputs.select("imagem_hash", "upload_id", "prompt")
    parsed = ops.parse_extractions(asked.join(replies, "imagem_hash").select("upload_id", "resposta"))
    names = ["cnpj", "data_emissao", "valor_total", "tipo_despesa"]
    found = ops.coerce_fields(parsed).select("upload_id", F.lit(True).alias("ok"), *names)
    new = asked.join(found, "upload_id", "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    changed = [F.when(F.col("ok") & ~F.col(f"new.{n}").eqNullSafe(F.col(f"old.{n}")), F.lit(n)) for n in names]
    return pending.alias("old").join(new.alias("new"), "imagem_hash").select(
        "old.id", "new.upload_id", "new.prompt", "new.ok", *(f"new.{n}" for n in names),
        F.array_compact(F.array(*changed)).alias("alterados"),
    )


def learn_expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories learned from registered documents, predicted for every text upload."""
    return categories.learn_expense_categories(uploads(spark, data_dir), stored_registry(spark, data_dir))
