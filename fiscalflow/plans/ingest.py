"""Invoice archive ingestion: ZIP archives of monthly CSV exports -> typed
header and item tables, published together.

Members are routed by name: ``*Cabecalho.csv`` to headers, ``*Itens.csv`` to
items (case-sensitive); anything else is ignored.  Cells are picked by their
export label, all as text, and typed without guessing: identifiers keep
their leading zeros.  Both tables are written into a new version that
becomes visible only when both writes have succeeded, so a failed load
leaves the previous tables in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.operators import invoices as inv
from fiscalflow.sources.archives import archived_csv_rows, named_cells, read_archives
from fiscalflow.sources.tables import VersionedTable, VersionedTables, stage

HEADER_SUFFIX = "Cabecalho.csv"
MONTH = "mes_emissao"
ITEM_SUFFIX = "Itens.csv"


LABELS = {HEADER_SUFFIX: schemas.HEADER_LABELS, ITEM_SUFFIX: schemas.ITEM_LABELS}


def ingest_invoice_archives(spark: SparkSession, archive_dir: str, warehouse: str) -> DataFrame:
    """Load every ``*.zip`` under ``archive_dir``; see :func:`load_archives`."""
    return load_archives(read_archives(spark, archive_dir), warehouse)


def load_archives(archives: DataFrame, warehouse: str) -> DataFrame:
    """Publish the tables ``headers`` and ``items`` of all ``archives`` (``path``, ``content``) under ``warehouse``.

    Returns the published header table.
    """
    # Archives are unpacked and parsed once; the parsed lines are staged so
    # that both tables (and any retry) read them without unpacking again.
    parsed = archived_csv_rows(archives, {suffix: [label for label, _ in labels] for suffix, labels in LABELS.items()})
    rows = stage(parsed, f"{warehouse}/_staging/{uuid.uuid4().hex}")
    headers, items = (rows.filter(F.col("member").endswith(suffix)).select(*named_cells(labels)) for suffix, labels in LABELS.items())
    store = VersionedTables(archives.sparkSession, warehouse)
    store.publish(
        {"headers": with_issue_month(inv.type_headers(headers)), "items": with_issue_month(inv.type_items(items))},
        partition_by={"headers": (MONTH,), "items": (MONTH,)},
    )
    return store.read("headers").select(*schemas.HEADER_COLUMNS)


def with_issue_month(typed: DataFrame) -> DataFrame:
    """Add the issue month (``YYYY-MM``), the partition column of stored invoice tables.

    Month filters on stored tables then prune whole folders at planning time.
    """
    return typed.withColumn(MONTH, F.date_format("data_emissao", "yyyy-MM"))


AMOUNTS = ("valor_nota_fiscal", "valor_total")


def compact_invoice_tables(spark: SparkSession, stores: dict[str, VersionedTable]) -> DataFrame:
    """Compact stored header and item tables, and tell by name how many files a read opened before and opens now.

    ``linhas`` and ``soma``, the sum of the amounts, are read after the compaction.
    """
    report = None
    for name, store in stores.items():
        before = store.pieces()
        store.compact()
        rows = store.read()
        amount = next(column for column in AMOUNTS if column in rows.columns)
        row = rows.agg(F.count(F.lit(1)).alias("linhas"), inv.exact_sum(F.col(amount)).alias("soma")).select(
            F.lit(name).alias("tabela"), "linhas", "soma", F.lit(before).cast("long").alias("pecas_antes"), F.lit(store.pieces()).cast("long").alias("pecas_depois")
        )
        report = row if report is None else report.union(row)
    return report
