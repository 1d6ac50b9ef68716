"""Monthly invoice lots, merged one after another into the current state of every invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators import invoices as inv
from fiscalflow.session import run_dir
from fiscalflow.sources.keyed import KeyedTable
from fiscalflow.sources.tables import read_table, stage

STATE_COLUMNS = [name for name in inv.LATEST_COLUMNS if name != "n_linhas"]
# Parts of one issue month, so that a month of any size is rewritten by many tasks.
BUCKETS = 8


def issue_month_part(key: Column) -> Column:
    """Part of an access key: its issue month (characters 3 to 6) and a bucket; keys of another form go by bucket alone.

    A lot holds the invoices of its own month and a few late ones, so merging it leaves most months alone.
    """
    month = F.when(key.rlike(r"^[0-9]{44}$"), F.substring(key, 3, 4)).otherwise("0000")
    return F.concat(month, F.lit("x"), F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string"))


def invoice_state(spark: SparkSession, root: str) -> KeyedTable:
    """The stored current state under ``root``: one row per access key, from its latest event."""
    return KeyedTable(spark, root, inv.KEY, "data_hora_evento", issue_month_part)


def lot_states(headers: DataFrame) -> DataFrame:
    """The latest event of every invoice within each lot, with ``lote``: the folder that the exported file came in."""
    lots = headers.withColumn("lote", F.substring_index("arquivo", "/", 1))
    return inv.latest_invoice_events(lots, by=("lote",)).select("lote", *STATE_COLUMNS)


def merge_lots(headers: DataFrame, store: KeyedTable) -> list[tuple[str, int, int, int, int]]:
    """Merge the lots of ``headers`` into ``store`` in order of their names.

    Returns for each its name and how many of its invoices were new, updated and
    ignored (the stored event is as late), and how many invoices are stored then.
    """
    spark = headers.sparkSession
    # All lots are reduced in one pass and laid out by name; each merge then reads its own alone.
    states = stage(lot_states(headers).withColumn("_lot", F.hex("lote")), run_dir(spark, "lots"), ("_lot",))
    report = []
    for row in states.select("_lot", "lote").distinct().orderBy("lote").collect():
        merged = store.merge(states.where(F.col("_lot") == row["_lot"]).select(*STATE_COLUMNS))
        report.append((row["lote"], merged.new, merged.replaced, merged.ignored, merged.stored))
    return report


def merge_monthly_lots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each monthly lot changed in the store of current invoices, which is written under ``out_dir``."""
    store = invoice_state(spark, out_dir or run_dir(spark, "invoice_state"))
    rows = merge_lots(read_table(spark, data_dir, "nf_headers"), store)
    return spark.createDataFrame(rows, "lote string, novas long, atualizadas long, ignoradas long, armazenadas long")
