"""Incremental invoice ingest: CSV exports landing in a folder.

Header and item files are read by two file streams with a fixed schema (the
export labels; the header row is checked against it).  Each file is loaded
exactly once: the stream's checkpoint remembers processed files, and a log of
loaded file names, kept next to each table, drops a file that lands again
under a loaded name even after the stream has forgotten it.  Each
micro-batch appends its rows (and its file names) to versioned tables,
tagged with the batch id, so a batch replayed after a failure is not
appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.operators import invoices as inv
from fiscalflow.plans.ingest import MONTH, with_issue_month
from fiscalflow.sources.csvfiles import configure_reader
from fiscalflow.sources.tables import VersionedTable, stream_id

HEADER_GLOB = "*Cabecalho.csv"
ITEM_GLOB = "*Itens.csv"


FILE = "_arquivo"


def _stream(spark: SparkSession, landing: str, glob: str, labels: list[tuple[str, str]]) -> DataFrame:
    reader = configure_reader(spark.readStream, labels, glob).option("maxFilesPerTrigger", "4")
    raw = reader.csv(landing)
    cols = [F.col(f"`{label}`").alias(name) for label, name in labels]
    return raw.select(*cols, F.col("_metadata.file_name").alias(FILE))


def _append_batch(store: VersionedTable, files: VersionedTable, typed, checkpoint: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{stream_id(store.spark, checkpoint)}-{batch_id}"
        if store.find_tag(tag) is None:
            if files.exists():
                batch = batch.join(files.read(), FILE, "left_anti")
            # A file is read by one task; writing by month sorts its rows, which several tasks share.
            rows = with_issue_month(typed(batch, (FILE,))).hint("rebalance", "chave_acesso")
            store.append(rows, tag=tag, partition_by=(MONTH,))
        if files.find_tag(tag) is None:
            files.append(store.read_version(store.find_tag(tag)).select(FILE).distinct(), tag=tag)
        for table in (store, files):
            table.compact_when_long()

    return run


def start_invoice_ingest(
    spark: SparkSession, landing: str, warehouse: str, checkpoint: str, available_now: bool = True
) -> list:
    """Start the header and item streams; returns the two streaming queries.

    With ``available_now`` the streams process every file present and stop;
    run again later to pick up new files.
    """
    queries = []
    for table, glob, labels, typed in (
        ("headers", HEADER_GLOB, schemas.HEADER_LABELS, inv.type_headers),
        ("items", ITEM_GLOB, schemas.ITEM_LABELS, inv.type_items),
    ):
        store = VersionedTable(spark, f"{warehouse}/{table}")
        files = VersionedTable(spark, f"{warehouse}/_loaded_{table}")
        writer = (
            _stream(spark, landing, glob, labels)
            .writeStream.foreachBatch(_append_batch(store, files, typed, f"{checkpoint}/{table}"))
            .option("checkpointLocation", f"{checkpoint}/{table}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def run_invoice_ingest(spark: SparkSession, landing: str, warehouse: str, checkpoint: str) -> None:
    """Process every landed file once and stop."""
    for q in start_invoice_ingest(spark, landing, warehouse, checkpoint, available_now=True):
        q.awaitTermination()


def invoice_tables(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The header and item tables loaded so far (typed; empty before the first file)."""

    def loaded(table: str, schema) -> DataFrame:
        store = VersionedTable(spark, f"{warehouse}/{table}")
        if not store.exists():
            return spark.createDataFrame([], schema)
        return store.read().select(*schema.names)

    return loaded("headers", schemas.HEADER_SCHEMA), loaded("items", schemas.ITEM_SCHEMA)
