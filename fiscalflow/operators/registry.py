"""The invoice registry: one row per registered document, keyed by ``id`` and
unique on the content hash ``imagem_hash`` when present.

Parquet tables have no row-level ``UPDATE`` or ``DELETE``; each operation
here takes the current registry and a table of changes and returns the next
registry, plus the rejected changes with a reason.  Ordered change logs are
resolved with aggregations per id and per hash, never by replaying rows one
at a time: an edit's effect depends only on earlier edits of the same id or
the same hash.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.fiscal import is_valid_cnpj
from fiscalflow.functions.text import fold, is_blank
from fiscalflow.functions.values import br_or_iso_date, decimal_text, iso_date, is_valid_br_date
from fiscalflow.operators.ids import with_row_index

REASON_UNKNOWN_ID = "id_desconhecido"
REASON_REPEATED_HASH = "hash_repetido"


def typed_registry(raw: DataFrame) -> DataFrame:
    """Stored registry rows with typed date and amount (dates written either way)."""
    return raw.select(
        F.col("id").cast("long").alias("id"),
        "tipo_despesa",
        "cnpj",
        br_or_iso_date(F.col("data_emissao").cast("string")).alias("data_emissao"),
        decimal_text(F.col("valor_total").cast("string"), 18, 2).alias("valor_total"),
        "status",
        "imagem_hash",
    )


def edit_amount(c: Column) -> Column:
    """An edit's amount (double) as a decimal rounded half up to 2 places."""
    return c.try_cast("decimal(18,2)")


def edit_order() -> Column:
    return F.struct("edited_at", "edit_id")


def max_id(registry: DataFrame) -> int:
    value = registry.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: list[str], first_id: int) -> DataFrame:
    """Dense new ids ``first_id, first_id + 1, ...`` in ``order`` (unique), without a global window."""
    return with_row_index(rows, order, "_idx").withColumn("id", (F.lit(first_id) + F.col("_idx")).cast("long")).drop("_idx")


def stored_hashes(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("imagem_hash").isNotNull()).select("imagem_hash").distinct()


# ----------------------------------------------------------------- reads


def lookup_invoices(registry: DataFrame, ids: DataFrame) -> DataFrame:
    """Registry rows whose id is requested; unknown ids give nothing."""
    wanted = ids.filter(F.col("id").isNotNull()).select("id").distinct()
    return registry.join(wanted, "id", "left_semi")


def select_columns(registry: DataFrame, visible: list[str]) -> DataFrame:
    """Exactly the listed columns in the listed order (first place wins); unknown names fail."""
    seen: list[str] = []
    for name in visible:
        if name not in registry.columns:
            raise ValueError(f"unknown column: {name}")
        if name not in seen:
            seen.append(name)
    return registry.select(*seen)


def filter_expression(registry: DataFrame, predicate: str = "id % 2 != 0") -> DataFrame:
    """Rows for which the SQL predicate is true (false and null drop the row)."""
    return registry.filter(F.coalesce(F.expr(predicate), F.lit(False)))


# Pages ending within this many rows use a distributed top-N; deeper pages
# use range-partitioned positions, whose cost does not grow with the depth.
TOP_N_PAGE_LIMIT = 100_000


def paginate(registry: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows in id order, with the total row count.

    A shallow page is a top-N (each partition keeps only its first
    ``page * size`` rows, no full shuffle); a deep one takes positions from
    range partitioning.  The total is a scalar subquery.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    total = registry.agg(F.count(F.lit(1))).scalar()
    first = (page - 1) * size
    if first + size <= TOP_N_PAGE_LIMIT:
        rows = registry.orderBy("id").offset(first).limit(size)
    else:
        indexed = with_row_index(registry, ["id"], "_pos")
        rows = indexed.filter((F.col("_pos") >= first) & (F.col("_pos") < first + size))
    return rows.select("id", "cnpj", "data_emissao", "valor_total", "tipo_despesa", "status", total.alias("total"))


# ----------------------------------------------------------------- checks


def validate_invoices(registry: DataFrame) -> DataFrame:
    """``erro``: the first of the review form's eight rules a row fails, null when it passes."""
    data = F.col("data_emissao")
    as_br = F.when(data.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.date_format(iso_date(data), "dd/MM/yyyy")).otherwise(data)
    date_ok = F.when(data.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso_date(data).isNotNull() & (F.substring(data, 1, 4).cast("int") >= 100)).otherwise(
        is_valid_br_date(as_br)
    )
    amount = decimal_text(F.col("valor_total"), 38, 10)
    erro = (
        F.when(is_blank(F.col("tipo_despesa")), F.lit("categoria"))
        .when(is_blank(F.col("cnpj")), F.lit("cnpj_ausente"))
        .when(~is_valid_cnpj(F.col("cnpj")), F.lit("cnpj_invalido"))
        .when(is_blank(data), F.lit("data_ausente"))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit("data_invalida"))
        .when(amount.isNull() | (amount == 0), F.lit("valor_ausente"))
        .when(F.col("imagem_hash").isNull(), F.lit("arquivo_ausente"))
        .when(F.col("status") == schemas.STATUS_PROCESSED, F.lit("ja_processado"))
    )
    return registry.withColumn("erro", erro)


def expense_summary(registry: DataFrame) -> DataFrame:
    """Rows and exact totals per normalised category and issue month."""
    cat = F.when(~is_blank(F.col("tipo_despesa")), fold(F.trim("tipo_despesa")))
    mes = F.date_format(br_or_iso_date(F.col("data_emissao")), "yyyy-MM")
    return registry.groupBy(cat.alias("categoria"), mes.alias("mes")).agg(
        F.count(F.lit(1)).alias("notas"),
        F.sum(decimal_text(F.col("valor_total"), 38, 10)).cast("decimal(38,2)").alias("total"),
    )


# ----------------------------------------------------------------- registering documents


def register(registry: DataFrame, batch: DataFrame, tipo_despesa: Column | None = None) -> DataFrame:
    """Decide each batch row: ``motivo`` ``registrado`` (with a new ``id``) or ``duplicado``.

    ``batch`` has ``upload_id``, ``arrived_at``, ``imagem_hash``, ``cnpj``,
    ``data_emissao``, ``valor_total`` (and optionally ``tipo_despesa``).  A
    row is a duplicate when its hash is stored or belongs to an earlier batch
    row (by ``arrived_at``, then ``upload_id``).  New ids are dense, in arrival
    order, after the largest stored id.
    """
    first = batch.groupBy("imagem_hash").agg(F.min(F.struct("arrived_at", "upload_id"))["upload_id"].alias("_first"))
    known = stored_hashes(registry).withColumn("_stored", F.lit(True))
    decided = (
        batch.join(first, "imagem_hash", "left")
        .join(known, "imagem_hash", "left")
        .withColumn(
            "motivo",
            F.when(F.col("_stored").isNull() & (F.col("upload_id") == F.col("_first")), F.lit("registrado")).otherwise(
                F.lit("duplicado")
            ),
        )
        .drop("_first", "_stored")
    )
    if "tipo_despesa" not in decided.columns:
        decided = decided.withColumn("tipo_despesa", tipo_despesa if tipo_despesa is not None else F.lit(""))
    accepted = assign_ids(decided.filter(F.col("motivo") == "registrado"), ["arrived_at", "upload_id"], max_id(registry) + 1)
    rejected = decided.filter(F.col("motivo") != "registrado").withColumn("id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected)


def new_registry_rows(decided: DataFrame, status: str) -> DataFrame:
    """Registry rows for the registered part of a decided batch."""
    ok = decided.filter(F.col("motivo") == "registrado")
    return ok.select(
        "id",
        "tipo_despesa",
        "cnpj",
        "data_emissao",
        F.col("valor_total").cast("decimal(18,2)").alias("valor_total"),
        F.lit(status).alias("status"),
        "imagem_hash",
    )


def preview(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """What registering would give, writing nothing: the stored row for a known
    hash (all fields taken together), else the extraction as ``CHECKING``."""
    stored = typed_registry(registry).filter(F.col("imagem_hash").isNotNull())
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns])
    j = batch.join(s, batch["imagem_hash"] == s["s_imagem_hash"], "left")
    hit = F.col("s_imagem_hash").isNotNull()

    def pick(stored_col: str, new: Column) -> Column:
        return F.when(hit, F.col(stored_col)).otherwise(new)

    return j.select(
        "upload_id",
        pick("s_id", F.lit(None).cast("long")).alias("id"),
        pick("s_tipo_despesa", F.lit("")).alias("tipo_despesa"),
        pick("s_cnpj", F.col("cnpj")).alias("cnpj"),
        pick("s_data_emissao", F.col("data_emissao")).alias("data_emissao"),
        pick("s_valor_total", F.col("valor_total").cast("decimal(18,2)")).alias("valor_total"),
        pick("s_status", F.lit(schemas.STATUS_PREVIEW)).alias("status"),
        F.col("imagem_hash"),
    )


# ----------------------------------------------------------------- reviewed edits


def _edit_fields(edits: DataFrame) -> list[Column]:
    return [
        F.col("tipo_despesa"),
        F.col("cnpj"),
        br_or_iso_date(F.col("data_emissao")).alias("data_emissao"),
        edit_amount(F.col("valor_total")).alias("valor_total"),
    ]


def add_invoices(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Decide each ``add`` edit: ``adicionado`` with a new id, or ``hash_repetido``.

    Returns ``(edit_id, resultado, id, status, tipo_despesa, cnpj,
    data_emissao, valor_total, imagem_hash, edited_at)``.
    """
    adds = edits.filter(F.col("action") == "add")
    first = (
        adds.filter(F.col("imagem_hash").isNotNull())
        .groupBy("imagem_hash")
        .agg(F.min(edit_order())["edit_id"].alias("_first"))
    )
    known = stored_hashes(registry).withColumn("_stored", F.lit(True))
    j = adds.join(first, "imagem_hash", "left").join(known, "imagem_hash", "left")
    ok = F.col("imagem_hash").isNull() | (F.col("_stored").isNull() & (F.col("edit_id") == F.col("_first")))
    decided = j.select(
        "edit_id",
        "edited_at",
        F.when(ok, F.lit("adicionado")).otherwise(F.lit(REASON_REPEATED_HASH)).alias("resultado"),
        *_edit_fields(j),
        "imagem_hash",
    )
    accepted = assign_ids(decided.filter(F.col("resultado") == "adicionado"), ["edited_at", "edit_id"], max_id(registry) + 1)
    accepted = accepted.withColumn("status", F.lit(schemas.STATUS_PROCESSED))
    rejected = decided.filter(F.col("resultado") != "adicionado").withColumn("id", F.lit(None).cast("long")).withColumn(
        "status", F.lit(None).cast("string")
    )
    return accepted.unionByName(rejected)


def added_rows(decided_adds: DataFrame) -> DataFrame:
    ok = decided_adds.filter(F.col("resultado") == "adicionado")
    return ok.select(*schemas.REGISTRY_COLUMNS)


def update_invoices(registry: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``update`` edits by id (last by ``edited_at``, ``edit_id`` wins), nulls included.

    Returns ``(next_registry, rejected)``; updates of unknown ids are rejected.
    """
    typed = typed_registry(registry)
    updates = edits.filter(F.col("action") == "update")
    last = updates.groupBy("id").agg(
        F.max(F.struct(edit_order().alias("o"), *_edit_fields(updates), F.col("status"))).alias("u")
    )
    j = typed.join(last, "id", "left")
    hit = F.col("u").isNotNull()
    out = j.select(
        "id",
        *[
            F.when(hit, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
            for c in ["tipo_despesa", "cnpj", "data_emissao", "valor_total", "status"]
        ],
        "imagem_hash",
    )
    rejected = updates.join(typed.select("id"), "id", "left_anti").select(
        "edit_id", "id", F.lit(REASON_UNKNOWN_ID).alias("motivo")
    )
    return out, rejected


def delete_invoices(registry: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rows by id (freeing their hashes); returns ``(next_registry, unknown_ids)``."""
    ids = edits.filter((F.col("action") == "delete") & F.col("id").isNotNull()).select("id").distinct()
    kept = registry.join(ids, "id", "left_anti")
    unknown = ids.join(registry.select("id"), "id", "left_anti").withColumn("motivo", F.lit(REASON_UNKNOWN_ID))
    return kept, unknown


def decide_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Decide every edit as if applied one at a time in ``(edited_at, edit_id)`` order.

    * A stored id's first delete removes it; its updates before that delete
      apply, later updates and deletes are rejected (``id_desconhecido``), as
      are edits of ids never stored.
    * An add is rejected (``hash_repetido``) while its hash is present: held
      by a stored row not yet deleted at that moment, or by an earlier
      accepted add.  Accepted adds get dense new ids above every stored id
      and every id named by an edit, so no edit can target an added row.

    Returns one row per edit: ``edit_id, action, edited_at, id`` (the target,
    or the new id of an accepted add), ``aplicada``, ``motivo`` and the
    edit's typed fields.
    """
    order = edit_order()
    stored_ids = registry.select(F.col("id").cast("long").alias("id"), "imagem_hash")
    first_delete = (
        edits.filter(F.col("action") == "delete")
        .groupBy("id")
        .agg(F.min(order).alias("_del"))
        .join(stored_ids.select("id"), "id", "left_semi")
    )
    targeted = (
        edits.filter(F.col("action").isin("update", "delete"))
        .join(first_delete, "id", "left")
        .join(stored_ids.select("id").withColumn("_known", F.lit(True)), "id", "left")
    )
    is_first_delete = (F.col("action") == "delete") & (order == F.col("_del"))
    live = F.col("_known").isNotNull() & (F.col("_del").isNull() | (order < F.col("_del")) | is_first_delete)
    fields = [*_edit_fields(edits), F.col("status"), F.col("imagem_hash")]
    changes = targeted.select(
        "edit_id", "action", "edited_at", "id",
        F.coalesce(live, F.lit(False)).alias("aplicada"),
        F.when(~F.coalesce(live, F.lit(False)), F.lit(REASON_UNKNOWN_ID)).alias("motivo"),
        *fields,
    )

    # Adds: the stored holder of a hash frees it at its first delete.
    holders = stored_ids.filter(F.col("imagem_hash").isNotNull()).join(first_delete, "id", "left").select(
        "imagem_hash", F.lit(True).alias("_held"), F.col("_del").alias("_freed")
    )
    a = edits.filter(F.col("action") == "add").join(holders, "imagem_hash", "left")
    eligible = F.col("imagem_hash").isNull() | F.col("_held").isNull() | (
        F.col("_freed").isNotNull() & (order > F.col("_freed"))
    )
    a = a.withColumn("_eligible", eligible)
    first_eligible = (
        a.filter(F.col("_eligible") & F.col("imagem_hash").isNotNull())
        .groupBy("imagem_hash")
        .agg(F.min(order)["edit_id"].alias("_first"))
    )
    a = a.join(first_eligible, "imagem_hash", "left").withColumn(
        "aplicada", F.col("_eligible") & (F.col("imagem_hash").isNull() | (F.col("edit_id") == F.col("_first")))
    )
    top = edits.select(F.max("id").alias("m")).union(registry.select(F.max(F.col("id").cast("long")))).agg(F.max("m")).first()[0]
    accepted = assign_ids(a.filter(F.col("aplicada")), ["edited_at", "edit_id"], (top or 0) + 1)
    adds = accepted.withColumn("motivo", F.lit(None).cast("string")).unionByName(
        a.filter(~F.col("aplicada")).withColumn("motivo", F.lit(REASON_REPEATED_HASH)).withColumn("id", F.lit(None).cast("long")),
        allowMissingColumns=True,
    )
    adds = adds.select("edit_id", "action", "edited_at", "id", "aplicada", "motivo", *fields)
    return changes.unionByName(adds)


def registry_after_edits(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """The next registry from the stored rows and the decided edits."""
    applied = decisions.filter(F.col("aplicada"))
    deleted = applied.filter(F.col("action") == "delete").select("id")
    updates = applied.filter(F.col("action") == "update")
    last = updates.groupBy("id").agg(
        F.max(F.struct(edit_order().alias("o"), "tipo_despesa", "cnpj", "data_emissao", "valor_total", "status")).alias("u")
    )
    survivors = typed_registry(registry).join(deleted, "id", "left_anti").join(last, "id", "left")
    hit = F.col("u").isNotNull()
    kept = survivors.select(
        "id",
        *[
            F.when(hit, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
            for c in ["tipo_despesa", "cnpj", "data_emissao", "valor_total", "status"]
        ],
        "imagem_hash",
    )
    added = applied.filter(F.col("action") == "add").withColumn("status", F.lit(schemas.STATUS_PROCESSED))
    return kept.unionByName(added.select(*schemas.REGISTRY_COLUMNS))


def rejected_edits(decisions: DataFrame) -> DataFrame:
    return decisions.filter(~F.col("aplicada")).select("edit_id", "action", "id", "motivo")


def apply_registry_edits(registry: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(next_registry, rejected_edits)``; see :func:`decide_edits`."""
    decisions = decide_edits(registry, edits)
    return registry_after_edits(registry, decisions), rejected_edits(decisions)


def probable_duplicates(registry: DataFrame) -> DataFrame:
    """Groups of registry rows with different content hashes but the same CNPJ
    digits, issue date and amount: likely one invoice registered twice.

    Reports the group size, the number of distinct hashes and the smallest
    and largest ids, never the whole membership of a group.
    """
    key = [
        F.regexp_replace("cnpj", "[^0-9]", "").alias("cnpj_digitos"),
        br_or_iso_date(F.col("data_emissao")).alias("data"),
        decimal_text(F.col("valor_total"), 18, 2).alias("valor"),
    ]
    rows = registry.select(*key, "id", "imagem_hash").filter(
        (F.col("cnpj_digitos") != "") & F.col("data").isNotNull() & F.col("valor").isNotNull()
    )
    groups = rows.groupBy("cnpj_digitos", "data", "valor").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("imagem_hash").alias("hashes"),
        F.min("id").alias("menor_id"),
        F.max("id").alias("maior_id"),
    )
    return groups.filter(F.col("hashes") >= 2)


PENDING_STATUSES = (schemas.STATUS_PENDING, schemas.STATUS_PREVIEW)


def pending_backlog(registry: DataFrame) -> DataFrame:
    """Registry rows still awaiting review per status, issue month and category."""
    rows = registry.filter(F.col("status").isin(*PENDING_STATUSES))
    cat = F.when(~is_blank(F.col("tipo_despesa")), fold(F.trim("tipo_despesa")))
    mes = F.date_format(br_or_iso_date(F.col("data_emissao")), "yyyy-MM")
    return rows.groupBy("status", mes.alias("mes"), cat.alias("categoria")).agg(
        F.count(F.lit(1)).alias("notas"),
        F.sum(decimal_text(F.col("valor_total"), 38, 10)).cast("decimal(38,2)").alias("total"),
    )


HISTORY_COLUMNS = ["id", "edit_id", "valido_de", "valido_ate", *(name for name in schemas.REGISTRY_COLUMNS if name != "id")]


def registry_history(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every state of every registry row, from the stored rows and the decided edits (see :func:`decide_edits`).

    A state begins with the edit that made it (``edit_id``, ``valido_de``; both null for
    a row as stored) and ends with the next accepted update or delete of the row
    (``valido_ate``; null if there is none).
    """
    fields = ["tipo_despesa", "cnpj", "data_emissao", "valor_total", "status", "imagem_hash"]
    start = typed_registry(registry).select("id", F.lit(None).cast("long").alias("edit_id"), F.lit(None).cast("timestamp_ntz").alias("valido_de"), F.lit("stored").alias("action"), *fields)
    applied = decisions.filter(F.col("aplicada")).withColumn(
        "status", F.when(F.col("action") == "add", F.lit(schemas.STATUS_PROCESSED)).otherwise(F.col("status"))
    )
    edits = applied.select("id", "edit_id", F.col("edited_at").cast("timestamp_ntz").alias("valido_de"), "action", *fields)
    of_row = Window.partitionBy("id").orderBy("valido_de", "edit_id")
    # Updates keep the hash that the row began with.
    kept = F.first("imagem_hash").over(of_row.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = start.unionByName(edits).withColumn("valido_ate", F.lead("valido_de").over(of_row)).withColumn("imagem_hash", kept)
    return states.filter(F.col("action") != "delete").select(*HISTORY_COLUMNS)


def registry_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The registry as it was at ``moment``, edits made at that very moment included."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valido_de").isNull() | (F.col("valido_de") <= at)
    return history.filter(begun & (F.col("valido_ate").isNull() | (F.col("valido_ate") > at))).select(*schemas.REGISTRY_COLUMNS)
