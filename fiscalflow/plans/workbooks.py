"""Workbook jobs: HR spreadsheets into all-text tables, and the simple invoice sheet.

Default file rules of the monthly HR folder: the consolidated voucher
workbook of the previous run is not an input, and the working-days workbook
has a title row above its header.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.text import normalize_label, normalize_labels
from fiscalflow.functions.values import decimal_text
from fiscalflow.sources.tables import VersionedTable, stage
from fiscalflow.sources.workbooks import fit_to_width, workbook_rows

SKIP_FILES = ("VR MENSAL 05.2025.xlsx",)
TITLE_FILES = ("Base dias uteis.xlsx",)
SIMPLE_INVOICE_SHEET = "Planilha1"


def read_workbooks(
    files: DataFrame,
    skip_files: tuple[str, ...] = SKIP_FILES,
    title_files: tuple[str, ...] = TITLE_FILES,
    sheet: str | None = None,
) -> DataFrame:
    """Numbered data rows of cell text from every workbook of ``files`` (see :func:`read_workbook_files`).

    Cells run from the first to the last header column; a row with no
    non-empty cell in that span is dropped.
    """
    rows = workbook_rows(files, skip_files, title_files, sheet)
    widths = rows.filter(F.col("linha") == 0).select("arquivo", F.size("celulas").alias("_w"))
    data = rows.filter(F.col("linha") > 0).join(widths, "arquivo")
    fitted = data.withColumn("celulas", fit_to_width(F.col("celulas"), F.col("_w"))).drop("_w")
    return fitted.filter(F.exists("celulas", lambda c: c.isNotNull()))


def workbooks_to_tables(
    files: DataFrame,
    warehouse: str,
    skip_files: tuple[str, ...] = SKIP_FILES,
    title_files: tuple[str, ...] = TITLE_FILES,
) -> DataFrame:
    """One all-text table per workbook, named after the file; returns every non-empty cell.

    Tables are named by normalising the file stem (a stem that normalises to
    nothing is skipped) and columns by normalising the header labels.  Each
    table is published as a new version under ``warehouse/<table>``.  The
    returned long form is ``(tabela, linha, coluna, valor)``.
    """
    spark = files.sparkSession
    parsed = workbook_rows(files, skip_files, title_files)
    rows = stage(parsed, f"{warehouse}/_staging/{uuid.uuid4().hex}", ("arquivo",))
    # Header rows and widths are metadata: one short row per workbook.  A
    # column with data but a blank label is named by its position.
    headers = (
        rows.groupBy("arquivo")
        .agg(
            F.max(F.size("celulas")).alias("largura"),
            F.max(F.when(F.col("linha") == 0, F.col("celulas"))).alias("rotulos"),
        )
        .collect()
    )
    mapping = []
    for h in headers:
        table = normalize_label(os.path.splitext(h.arquivo)[0])
        if not table:
            continue
        labels = list(h.rotulos or []) + [None] * (h.largura - len(h.rotulos or []))
        names = normalize_labels(labels)
        mapping.extend((h.arquivo, table, pos, name) for pos, name in enumerate(names))
        data = rows.filter((F.col("arquivo") == h.arquivo) & (F.col("linha") > 0))
        VersionedTable(spark, f"{warehouse}/{table}").replace(
            data.select(*[F.try_element_at("celulas", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
        )
    columns = spark.createDataFrame(mapping, "arquivo string, tabela string, pos int, coluna string")
    cells = rows.filter(F.col("linha") > 0).select("arquivo", "linha", F.posexplode("celulas").alias("pos", "valor"))
    return cells.filter(F.col("valor").isNotNull()).join(columns, ["arquivo", "pos"]).select(
        "tabela", "linha", "coluna", "valor"
    )


def load_simple_invoices(files: DataFrame, table_root: str) -> tuple[DataFrame, int]:
    """Append the simple invoice sheet of every workbook of ``files`` to the table under ``table_root``.

    Each row gets the next id in sheet order after the table's largest id;
    text is kept as is and ``valor`` read as a decimal.  Returns the table
    after the append and the number of rows appended.
    """
    spark = files.sparkSession
    rows = stage(workbook_rows(files, sheet=SIMPLE_INVOICE_SHEET), f"{table_root}/_staging/{uuid.uuid4().hex}")
    header = rows.filter(F.col("linha") == 0).select(F.col("arquivo"), F.col("celulas").alias("_hdr"))
    data = rows.filter(F.col("linha") > 0).join(header, "arquivo")

    def by_label(label: str):
        pos = F.array_position("_hdr", label).cast("int")
        return F.when(pos > 0, F.try_element_at("celulas", pos))

    store = VersionedTable(spark, table_root)
    start = (store.read().agg(F.max("id")).first()[0] or 0) if store.exists() else 0
    # Ids continue across files in file-name order: one short row per file.
    sizes = data.groupBy("arquivo").agg(F.max("linha").alias("n")).orderBy("arquivo").collect()
    offsets, running = [], start
    for f in sizes:
        offsets.extend([F.lit(f.arquivo), F.lit(running)])
        running += f.n
    base = F.create_map(*offsets)[F.col("arquivo")] if offsets else F.lit(start)
    batch = data.select(
        (base + F.col("linha")).cast("long").alias("id"),
        *[by_label(label).alias(col) for label, col in schemas.SIMPLE_INVOICE_LABELS if col != "valor"],
        decimal_text(by_label("VALOR"), 18, 2).alias("valor"),
    )
    observation = Observation("load")
    store.append(batch.observe(observation, F.count(F.lit(1)).alias("rows")))
    return store.read(), int(observation.get["rows"])
