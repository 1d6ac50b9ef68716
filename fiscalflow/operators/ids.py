"""Row positions and new ids without funnelling rows through one task.

A global ``row_number()`` window moves every row into one partition.  Here
rows are range-partitioned on the ordering and written once with the number of
their partition: each partition numbers its own rows, and a tiny table of
per-partition counts (one row per partition, broadcast) turns local numbers into
global positions.  Both read the written rows: a range partitioning that is
computed again draws another sample and may put its boundaries elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.session import run_dir
from fiscalflow.sources.tables import stage


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_row_index(df: DataFrame, order: list[str | Column], name: str = "_idx") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which should be unique)."""
    cols = df.columns
    ranged = df.repartitionByRange(_partitions(df), *order).withColumn("_pid", F.spark_partition_id())
    ranged = stage(ranged, run_dir(df.sparkSession, "positions"))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_pid")
        .select(*cols, (F.col("_off") + F.col("_local") - 1).cast("long").alias(name))
    )
