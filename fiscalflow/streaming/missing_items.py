"""Watch header and item rows as they land, and report invoices whose items fail to come.

Files of exported rows land lot by lot.  An invoice is missing its items if none
has come with the lot of its header, any lot before it or a few lots after it.
A report is due as soon as the last of those lots is complete, that is, when a
later lot begins to land; items that come afterwards withdraw nothing.

Each micro-batch adds the keys it brought to a log, laid out by issue month, and
then reports the lots that have become due.  Both steps carry a tag, so a batch
replayed after a failure adds and reports nothing twice.  A report reads the
months that the invoices of its lot were issued in, not the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators.invoices import KEY
from fiscalflow.plans.lots import issue_month_part
from fiscalflow.sources.tables import VersionedTable, stream_id

ARRIVED = "chave_acesso string, arquivo string"
REPORT = "chave_acesso string, lote string"
PART = "parte"


class MissingItems:
    """The log of arrived keys and the reports so far, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, wait: int = 1):
        self.spark, self.wait, root = spark, wait, root.rstrip("/")
        self.arrived = VersionedTable(spark, f"{root}/arrived")
        self.lots = VersionedTable(spark, f"{root}/lots")
        self.reports = VersionedTable(spark, f"{root}/reports")

    def known_lots(self) -> list[str]:
        """Names of all lots so far, in order; there are a few a month."""
        return sorted(row["lote"] for row in self.lots.read().collect()) if self.lots.exists() else []

    def add(self, batch: DataFrame, tag: str) -> None:
        """Log the keys of a batch (``chave_acesso``, ``lote``, ``item``) and report what has become due."""
        if self.arrived.find_tag(tag) is None:
            keys = batch.where(F.col(KEY).isNotNull()).groupBy("lote", KEY, "item").agg(F.lit(1).alias("n")).drop("n")
            self.arrived.append(keys.withColumn(PART, issue_month_part(F.col(KEY))), tag=tag, partition_by=(PART,))
        if self.lots.find_tag(tag) is None:
            new = self.arrived.read_version(self.arrived.find_tag(tag)).select("lote").distinct()
            self.lots.replace((self.lots.read().union(new) if self.lots.exists() else new).distinct(), tag=tag)
        lots = self.known_lots()
        # The newest lot may still be landing.
        for place in range(len(lots) - 1 - self.wait):
            self._report(lots, place)
        for table in (self.arrived, self.reports):
            table.compact_when_long()

    def close(self) -> None:
        """Report the lots whose wait was still running; no further lot is expected."""
        lots = self.known_lots()
        for place in range(len(lots)):
            self._report(lots, place)

    def _report(self, lots: list[str], place: int) -> None:
        lot, tag = lots[place], f"lot-{lots[place]}"
        if self.reports.find_tag(tag) is not None:
            return
        log = self.arrived.read()
        headers = log.where((F.col("lote") == lot) & ~F.col("item"))
        months = [row[PART] for row in headers.select(PART).distinct().collect()]
        others = log.where(F.col(PART).isin(months))
        last = lots[min(place + self.wait, len(lots) - 1)]
        settled = others.where(F.when(F.col("item"), F.col("lote") <= last).otherwise(F.col("lote") < lot))
        self.reports.append(headers.select(KEY, "lote").distinct().join(settled.select(KEY), KEY, "left_anti"), tag=tag)

    def read(self) -> DataFrame:
        """All reports so far: ``chave_acesso`` and ``lote``, the lot in which its header first came."""
        return self.reports.read() if self.reports.exists() else self.spark.createDataFrame([], REPORT)


def start(spark: SparkSession, headers: str, items: str, root: str, checkpoint: str, wait: int = 1, available_now: bool = True):
    """Start the watch over Parquet files of exported rows landing in the folders ``headers`` and ``items``.

    ``arquivo`` names the exported file; its folder is the lot.  Lots must land in
    order of their names, while files within a lot may come in any order.
    """
    store = MissingItems(spark, root, wait)
    lot = F.substring_index("arquivo", "/", 1).alias("lote")
    sides = [spark.readStream.schema(ARRIVED).parquet(folder).select(KEY, lot, F.lit(item).alias("item")) for folder, item in ((headers, False), (items, True))]
    writer = sides[0].union(sides[1]).writeStream.foreachBatch(
        lambda batch, number: store.add(batch, f"batch-{stream_id(spark, checkpoint)}-{number}")
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def run(spark: SparkSession, headers: str, items: str, root: str, checkpoint: str, wait: int = 1) -> None:
    """Take in every file that has landed since the last run, and stop."""
    start(spark, headers, items, root, checkpoint, wait).awaitTermination()


def close(spark: SparkSession, root: str, wait: int = 1) -> DataFrame:
    """End the watch after the last lot and return all reports."""
    store = MissingItems(spark, root, wait)
    store.close()
    return store.read()
