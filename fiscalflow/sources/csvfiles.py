"""Exported CSV files read by Spark's own CSV reader.

UTF-8, comma-separated, ``"`` quoting with doubled inner quotes (quoted
fields may span lines), a header row of export labels.  The schema is fixed
and all text: nothing is inferred, so identifiers keep leading zeros.  The
header of every file is checked against the expected labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fiscalflow import schemas

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def configure_reader(reader: DataFrameReader | DataStreamReader, labels: list[tuple[str, str]], glob: str):
    schema = schemas.all_text([label for label, _ in labels])
    return reader.schema(schema).options(**CSV_OPTIONS).option("pathGlobFilter", glob)


def read_export_csv(spark: SparkSession, folder: str, labels: list[tuple[str, str]], glob: str = "*.csv") -> DataFrame:
    """Rows of every matching CSV file in ``folder``, columns renamed from labels; ``arquivo`` is the file name."""
    raw = configure_reader(spark.read, labels, glob).csv(folder)
    return raw.select(*[F.col(f"`{label}`").alias(name) for label, name in labels], F.col("_metadata.file_name").alias("arquivo"))
