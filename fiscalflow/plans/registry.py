"""Registry jobs over a folder holding ``registry_invoices`` (stored rows, all
text but ``id``), ``registry_edits`` (reviewed adds, updates and deletes),
``intake_docs`` and ``nf_headers`` where a job needs them.

Jobs that change the registry publish the next version under ``out_dir``
(by default a new folder under the session's shared folder) and write their
rejected changes next to it; the stored input is never modified.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow import schemas
from fiscalflow.functions.fiscal import amount_text, br_to_iso, format_brl, is_valid_cnpj, iso_to_br
from fiscalflow.functions.values import is_valid_br_date
from fiscalflow.operators import documents as docs_ops
from fiscalflow.operators import reconcile
from fiscalflow.operators import registry as reg
from fiscalflow.session import run_dir
from fiscalflow.operators.ids import with_row_index
from fiscalflow.plans.invoices import cnpj_check_sql
from fiscalflow.sources.exports import export_indexed_csv, json_records, write_json_records
from fiscalflow.sources.tables import VersionedTable, read_table, stage

DEFAULT_VISIBLE = ["id", "cnpj", "data_emissao", "valor_total", "tipo_despesa", "status"]


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_invoices")


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_edits")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry(spark, data_dir)


def select_columns(spark: SparkSession, data_dir: str, visible: list[str] | None = None) -> DataFrame:
    return reg.select_columns(registry(spark, data_dir), visible or DEFAULT_VISIBLE)


def filter_expression(spark: SparkSession, data_dir: str, predicate: str = "id % 2 != 0") -> DataFrame:
    return reg.filter_expression(registry(spark, data_dir), predicate)


def lookup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.lookup_invoices(registry(spark, data_dir), edits(spark, data_dir))


def paginate(spark: SparkSession, data_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    return reg.paginate(registry(spark, data_dir), page, size)


def clean_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry with one format per field.

    Publishes it as the next version and writes rows with problems, along with
    their stored texts, to a quarantine next to it.
    """
    out = out_dir or run_dir(spark, "clean")
    cleaned = stage(reconcile.clean_registry(registry(spark, data_dir)), f"{out}/cleaned")
    cleaned.filter(F.size("problemas") > 0).write.mode("errorifexists").parquet(f"{out}/quarantine")
    VersionedTable(spark, f"{out}/registry").replace(cleaned.select(*schemas.REGISTRY_COLUMNS))
    return cleaned.drop("armazenado")


def match_registry_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registered document is confirmed by the exported invoices."""
    return reconcile.match_registry_invoices(registry(spark, data_dir), read_table(spark, data_dir, "nf_headers"))


def validate_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First failing review rule per row; writes the accepted and rejected sets."""
    out = out_dir or run_dir(spark, "validate")
    checked = stage(reg.validate_invoices(registry(spark, data_dir)), f"{out}/checked")
    checked.filter(F.col("erro").isNull()).drop("erro").write.mode("errorifexists").parquet(f"{out}/accepted")
    checked.filter(F.col("erro").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejected")
    return checked.select("id", "erro")


def registry_probable_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.probable_duplicates(registry(spark, data_dir))


def registry_pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.pending_backlog(registry(spark, data_dir))


def registry_expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.expense_summary(registry(spark, data_dir))


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry(spark, data_dir).select("id", format_brl(amount_text(F.col("valor_total"))).alias("valor_formatado"))


def validate_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = (
        registry(spark, data_dir).select(F.col("cnpj"))
        .unionByName(read_table(spark, data_dir, "nf_headers").select(F.col("cpf_cnpj_emitente").alias("cnpj")))
        .filter(F.col("cnpj").isNotNull())
        .distinct()
    )
    return ids.select("cnpj", is_valid_cnpj(F.col("cnpj")).alias("valido"))


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    values = registry(spark, data_dir).select("data_emissao").filter(F.col("data_emissao").isNotNull()).distinct()
    return values.select("data_emissao", is_valid_br_date(F.col("data_emissao")).alias("valido"))


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = registry(spark, data_dir).select(F.col("data_emissao").alias("valor"))
    issued = docs_ops.nfe_issue_texts(read_table(spark, data_dir, "intake_docs"))
    values = stored.unionByName(issued).filter(F.col("valor").isNotNull()).distinct()
    return values.select("valor", br_to_iso(F.col("valor")).alias("iso"), iso_to_br(F.col("valor")).alias("br"))


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry (id order) as one indexed ``;`` CSV file; return the file's lines."""
    out = out_dir or run_dir(spark, "export")
    path = export_indexed_csv(registry(spark, data_dir), ["id"], out, "registro")
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("_m", F.monotonically_increasing_id())
    return with_row_index(lines, ["_m"], "linha").select("linha", F.col("value").alias("texto"))


def export_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each registry row as a JSON record keyed by column name (nulls kept).

    The records are also written as JSON lines under ``out_dir`` (by default
    a new folder under the shared folder).
    """
    rows = registry(spark, data_dir)
    write_json_records(rows, out_dir or run_dir(spark, "records"))
    return json_records(rows, "id")


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return stringify(edits(spark, data_dir))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text under the same name; null stays null.

    Timestamps print ``YYYY-MM-DD HH:MM:SS`` plus six fraction digits when the
    microseconds are not zero; doubles print the shortest round-trip form.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            fraction = F.date_format(c, "SSSSSS")
            base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            text = F.when(fraction != "000000", F.concat(base, F.lit("."), fraction)).otherwise(base)
        elif isinstance(t, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            text = plain_double_text(c)
        else:
            text = c.cast("string")
        cols.append(F.when(c.isNotNull(), text).alias(field.name))
    return df.select(*cols)


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip text of a double, never in exponent form ('12.0', '12345678.9').

    Spark prints large and tiny doubles as ``1.23456789E7``; the digits of that
    mantissa are already the shortest ones, so they are re-expanded through a
    decimal and trailing zeros dropped, keeping one fractional digit.
    """
    text = c.cast("string")
    expanded = text.try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(expanded, "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


# ----------------------------------------------------------------- changes


def _publish(spark: SparkSession, out: str, next_registry: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    store = VersionedTable(spark, f"{out}/registry")
    store.replace(next_registry.select(*schemas.REGISTRY_COLUMNS))
    return store.read()


def add_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide each reviewed add; publish stored plus accepted rows."""
    out = out_dir or run_dir(spark, "add")
    stored = registry(spark, data_dir)
    decided = stage(reg.add_invoices(stored, edits(spark, data_dir)), f"{out}/decided")
    nxt = reg.typed_registry(stored).unionByName(reg.added_rows(decided))
    _publish(spark, out, nxt, decided.filter(F.col("resultado") != "adicionado").select("edit_id", F.col("resultado").alias("motivo")))
    return decided.select("edit_id", "resultado", "id", "status")


def update_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "update")
    nxt, rejected = reg.update_invoices(registry(spark, data_dir), edits(spark, data_dir))
    return _publish(spark, out, nxt, rejected)


def delete_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "delete")
    kept, unknown = reg.delete_invoices(registry(spark, data_dir), edits(spark, data_dir))
    unknown.write.mode("errorifexists").parquet(f"{out}/rejected")
    store = VersionedTable(spark, f"{out}/registry")
    store.replace(kept)
    return store.read()


def apply_registry_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every edit once (written), then publish the next registry and the rejected edits."""
    out = out_dir or run_dir(spark, "edits")
    stored = registry(spark, data_dir)
    decisions = stage(reg.decide_edits(stored, edits(spark, data_dir)), f"{out}/decisions")
    return _publish(spark, out, reg.registry_after_edits(stored, decisions), reg.rejected_edits(decisions))


def registry_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state that each registry row has had, stored under ``<out_dir>/history``.

    :func:`registry_as_of` reads the registry at any moment from there.
    """
    out, stored = out_dir or run_dir(spark, "history"), registry(spark, data_dir)
    decisions = stage(reg.decide_edits(stored, edits(spark, data_dir)), f"{out}/decisions/{uuid.uuid4().hex}")
    history = VersionedTable(spark, f"{out}/history")
    history.replace(reg.registry_history(stored, decisions))
    return history.read()


def registry_as_of(spark: SparkSession, out_dir: str, moment: datetime) -> DataFrame:
    """The registry as it was at ``moment``, from the history stored under ``out_dir``."""
    return reg.registry_as_of(VersionedTable(spark, f"{out_dir}/history").read(), moment)


# ----------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, stating each job's result with its default
# parameters; the tests compare the jobs with it.

_REG = "id, tipo_despesa, cnpj, data_emissao, valor_total, status, imagem_hash"


_CNPJ_OK = cnpj_check_sql("cnpj")
_BR_DATE = (
    "CASE WHEN regexp_full_match(data_emissao, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND CAST(substr(data_emissao, 7, 4) AS INTEGER) >= 100 "
    "THEN CAST(try_strptime(data_emissao, '%d/%m/%Y') AS DATE) END"
)
_ISO_DATE = (
    "CASE WHEN regexp_full_match(data_emissao, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(data_emissao, '%Y-%m-%d') AS DATE) END"
)
_AMOUNT = (
    "CASE WHEN regexp_full_match(valor_total, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(valor_total AS DECIMAL(38,10)) END"
)

SCAN_TABLE_SQL = f"SELECT {_REG} FROM registry_invoices"

SELECT_COLUMNS_SQL = "SELECT id, cnpj, data_emissao, valor_total, tipo_despesa, status FROM registry_invoices"

FILTER_EXPRESSION_SQL = f"SELECT {_REG} FROM registry_invoices WHERE id % 2 != 0"

LOOKUP_INVOICES_SQL = f"""
SELECT {_REG} FROM registry_invoices WHERE id IN (SELECT id FROM registry_edits WHERE id IS NOT NULL)
"""

PAGINATE_SQL = """
SELECT id, cnpj, data_emissao, valor_total, tipo_despesa, status, (SELECT COUNT(*) FROM registry_invoices) AS total
FROM registry_invoices ORDER BY id LIMIT 10 OFFSET 10
"""

DELETE_INVOICES_SQL = f"""
SELECT {_REG} FROM registry_invoices
WHERE id NOT IN (SELECT id FROM registry_edits WHERE action = 'delete' AND id IS NOT NULL)
"""

VALIDATE_DATES_SQL = f"""
SELECT data_emissao, COALESCE({_BR_DATE} IS NOT NULL, false) AS valido
FROM (SELECT DISTINCT data_emissao FROM registry_invoices WHERE data_emissao IS NOT NULL)
"""

VALIDATE_CNPJ_SQL = f"""
SELECT cnpj, {_CNPJ_OK} AS valido
FROM (SELECT cnpj FROM registry_invoices UNION SELECT cpf_cnpj_emitente FROM nf_headers) WHERE cnpj IS NOT NULL
"""

REGISTRY_EXPENSE_SUMMARY_SQL = f"""
SELECT CASE WHEN tipo_despesa IS NULL OR trim(tipo_despesa) = '' THEN NULL
            ELSE strip_accents(upper(trim(tipo_despesa))) END AS categoria,
       strftime(COALESCE({_BR_DATE}, {_ISO_DATE}), '%Y-%m') AS mes,
       COUNT(*) AS notas, CAST(SUM({_AMOUNT}) AS DECIMAL(38,2)) AS total
FROM registry_invoices GROUP BY 1, 2
"""

FORMAT_CURRENCY_SQL = f"""
SELECT id, CASE WHEN a IS NULL THEN NULL ELSE
         (CASE WHEN round(a, 2) < 0 THEN '-' ELSE '' END) || 'R$' || chr(160) ||
         translate(format('{{:,.2f}}', abs(round(a, 2))), ',.', '.,') END AS valor_formatado
FROM (SELECT id, {_AMOUNT} AS a FROM registry_invoices)
"""

UPDATE_INVOICES_SQL = f"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) AS rn
                 FROM registry_edits WHERE action = 'update') WHERE rn = 1
),
r AS (SELECT id, tipo_despesa, cnpj, COALESCE({_BR_DATE}, {_ISO_DATE}) AS data_emissao,
             CAST({_AMOUNT} AS DECIMAL(18,2)) AS valor_total, status, imagem_hash FROM registry_invoices)
SELECT r.id,
       CASE WHEN u.id IS NULL THEN r.tipo_despesa ELSE u.tipo_despesa END AS tipo_despesa,
       CASE WHEN u.id IS NULL THEN r.cnpj ELSE u.cnpj END AS cnpj,
       CASE WHEN u.id IS NULL THEN r.data_emissao
            ELSE CASE WHEN regexp_full_match(u.data_emissao, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN CAST(try_strptime(u.data_emissao, '%Y-%m-%d') AS DATE)
                      WHEN regexp_full_match(u.data_emissao, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                      THEN CAST(try_strptime(u.data_emissao, '%d/%m/%Y') AS DATE) END END AS data_emissao,
       CASE WHEN u.id IS NULL THEN r.valor_total ELSE TRY_CAST(u.valor_total AS DECIMAL(18,2)) END AS valor_total,
       CASE WHEN u.id IS NULL THEN r.status ELSE u.status END AS status,
       r.imagem_hash
FROM r LEFT JOIN u ON u.id = r.id
"""

REGISTRY_PROBABLE_DUPLICATES_SQL = f"""
SELECT cnpj_digitos, data, valor, COUNT(*) AS linhas, COUNT(DISTINCT imagem_hash) AS hashes,
       MIN(id) AS menor_id, MAX(id) AS maior_id
FROM (SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj_digitos, COALESCE({_BR_DATE}, {_ISO_DATE}) AS data,
             CAST({_AMOUNT} AS DECIMAL(18,2)) AS valor, id, imagem_hash FROM registry_invoices)
WHERE cnpj_digitos <> '' AND data IS NOT NULL AND valor IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT imagem_hash) >= 2
"""

REGISTRY_PENDING_BACKLOG_SQL = f"""
SELECT status, strftime(COALESCE({_BR_DATE}, {_ISO_DATE}), '%Y-%m') AS mes,
       CASE WHEN tipo_despesa IS NULL OR trim(tipo_despesa) = '' THEN NULL
            ELSE strip_accents(upper(trim(tipo_despesa))) END AS categoria,
       COUNT(*) AS notas, CAST(SUM({_AMOUNT}) AS DECIMAL(38,2)) AS total
FROM registry_invoices WHERE status IN ('PENDENTE', 'CHECKING') GROUP BY 1, 2, 3
"""
