"""Uploaded documents read straight from a folder of files.

``binaryFile`` gives one row per file with its bytes and modification time;
the rows are shaped like stored uploads: ``upload_id`` (dense, in path
order, from range partitioning), ``path``, ``mime`` (null: routing then falls
back to the extension), ``content``, ``arrived_at`` (the file's modification
time as local clock time) and ``reply`` (null: nothing extracted yet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators.ids import with_row_index


def read_document_files(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )
    shaped = files.select(
        "path",
        F.lit(None).cast("string").alias("mime"),
        "content",
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("reply"),
    )
    ided = with_row_index(shaped, ["path"], "upload_id")
    return ided.select("upload_id", "path", "mime", "content", "arrived_at", "reply")
