"""Document intake: uploads -> validated, de-duplicated registry rows.

Order of work, per upload (ordered by ``arrived_at`` then ``upload_id``):

1. route by MIME type; unsupported kinds are rejected (``tipo_nao_suportado``);
2. fingerprint the bytes and look the hash up *before* any extraction: a hash
   already registered, already seen by an earlier intake, or carried by an
   earlier upload of this batch is a duplicate (``duplicado``); uploads of an
   unsupported type do not count, so the same bytes may come again as XML;
3. only the first upload of each new content is extracted: XML with the
   NF-e reader inside the JVM, images and PDFs with the caller's extractor
   (called once per distinct content, output persisted before use);
4. unreadable XML (``xml_invalido``) and unusable replies
   (``resposta_invalida``) are rejected; the rest are registered as
   ``PENDENTE`` with dense new ids after the largest stored id.

The next registry version is published only after it is completely written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.documents import fingerprint, nfe_fields
from fiscalflow.operators import documents as docs_ops
from fiscalflow.operators import registry as reg
from fiscalflow.operators.documents import Extractor
from fiscalflow.sources.tables import stage

OUTCOME_COLUMNS = [
    "upload_id",
    "motivo",
    "id",
    "imagem_hash",
    "cnpj",
    "data_emissao",
    "valor_total",
    "tipo_despesa",
    "status",
]

REGISTERED = "registrado"
# Rejections after which the same bytes would only be rejected again.
SEEN_REASONS = ("xml_invalido", "resposta_invalida")


def decide_intake(
    spark: SparkSession,
    uploads: DataFrame,
    registry: DataFrame,
    extractor: Extractor,
    work_dir: str,
    seen_hashes: DataFrame | None = None,
    stored_prompt: str | None = None,
    extra: tuple[str, ...] = (),
    reply_cache: str | None = None,
) -> DataFrame:
    """Outcome of every upload (see module doc); extraction output is written under ``work_dir``."""
    routed = docs_ops.read_documents(uploads).withColumn("imagem_hash", fingerprint(F.col("content")))
    meta = routed.select("upload_id", "arrived_at", "kind", "imagem_hash")

    first = meta.filter(F.col("kind") != "rejected").groupBy("imagem_hash").agg(F.min(F.struct("arrived_at", "upload_id"))["upload_id"].alias("_first"))
    known = reg.stored_hashes(registry)
    if seen_hashes is not None:
        known = known.unionByName(seen_hashes.select("imagem_hash")).distinct()
    known = known.withColumn("_known", F.lit(True))
    pre = (
        meta.join(first, "imagem_hash", "left")
        .join(known, "imagem_hash", "left")
        .select(
            "upload_id",
            "arrived_at",
            "kind",
            "imagem_hash",
            F.when(F.col("kind") == "rejected", F.lit("tipo_nao_suportado"))
            .when(F.col("_known").isNotNull() | (F.col("upload_id") != F.col("_first")), F.lit("duplicado"))
            .alias("pre"),
        )
    )
    # The duplicate decision is written once (small columns, no bytes): every
    # later branch reads it instead of hashing and joining again.
    pre = stage(pre, f"{work_dir}/decision")
    candidates = pre.filter(F.col("pre").isNull()).select("upload_id")

    # Bytes of the new distinct contents only, read once and staged by kind:
    # both extraction branches read the staged rows, not the whole upload table.
    staged_path = f"{work_dir}/candidates"
    staged = stage(routed.join(candidates, "upload_id", "left_semi"), staged_path, ("kind",))

    # XML: read inside the JVM.
    xml = staged.filter(F.col("kind") == "xml")
    xml_fields = xml.select("upload_id", nfe_fields(F.col("content")).alias("f")).select(
        "upload_id",
        F.col("f.ok").alias("ok"),
        F.col("f.cnpj").alias("cnpj"),
        F.col("f.data_emissao").alias("data_emissao"),
        F.col("f.valor_total").alias("valor_total"),
        F.lit("").alias("tipo_despesa"),
    )

    # Images and PDFs: one extractor call per new distinct content, persisted.
    scans = staged.filter(F.col("kind").isin(*docs_ops.EXTRACTED_KINDS))
    prompt = docs_ops.prompt_for(F.col("kind"), stored_prompt).alias("prompt")
    inputs = scans.select("upload_id", "imagem_hash", prompt, F.col("mime_efetivo").alias("mime"), "content", *extra)
    replies = stage(
        docs_ops.call_extractor(inputs, extractor, cache_dir=reply_cache or f"{work_dir}/reply_cache"),
        f"{work_dir}/extracted",
    )
    scan_ids = scans.select("upload_id", "imagem_hash")
    parsed = docs_ops.parse_extractions(scan_ids.join(replies, "imagem_hash").select("upload_id", "resposta"))
    scan_fields = docs_ops.coerce_fields(parsed).withColumn("ok", F.lit(True))
    scan_fields = parsed.select("upload_id").join(scan_fields, "upload_id", "left").withColumn(
        "ok", F.coalesce(F.col("ok"), F.lit(False))
    )

    fields = xml_fields.unionByName(scan_fields.select(*xml_fields.columns))
    joined = pre.join(fields, "upload_id", "left")
    motivo = (
        F.when(F.col("pre").isNotNull(), F.col("pre"))
        .when((F.col("kind") == "xml") & ~F.coalesce(F.col("ok"), F.lit(False)), F.lit("xml_invalido"))
        .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("resposta_invalida"))
        .otherwise(F.lit(REGISTERED))
    )
    decided = stage(joined.withColumn("motivo", motivo), f"{work_dir}/decided")
    first_id = reg.max_id(registry) + 1
    ok_rows = reg.assign_ids(decided.filter(F.col("motivo") == REGISTERED), ["arrived_at", "upload_id"], first_id)
    ok_rows = ok_rows.withColumn("status", F.lit(schemas.STATUS_PENDING))
    other = decided.filter(F.col("motivo") != REGISTERED)
    other = other.select(
        "upload_id",
        "motivo",
        F.lit(None).cast("long").alias("id"),
        "imagem_hash",
        *[F.lit(None).cast(t).alias(c) for c, t in [("cnpj", "string"), ("data_emissao", "date"), ("valor_total", "decimal(18,2)"), ("tipo_despesa", "string"), ("status", "string")]],
    )
    ok_rows = ok_rows.select(
        "upload_id", "motivo", "id", "imagem_hash", "cnpj", "data_emissao",
        F.col("valor_total").cast("decimal(18,2)").alias("valor_total"), "tipo_despesa", "status",
    )
    return ok_rows.unionByName(other)


def registered_rows(outcome: DataFrame) -> DataFrame:
    ok = outcome.filter(F.col("motivo") == REGISTERED)
    return ok.select(*schemas.REGISTRY_COLUMNS)


def next_registry(registry: DataFrame, outcome: DataFrame) -> DataFrame:
    """Stored rows (typed) plus the registered uploads."""
    return reg.typed_registry(registry).unionByName(registered_rows(outcome))
