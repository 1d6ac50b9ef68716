"""Whole-table operators: column naming, rendering and read-only SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.functions.text import normalize_labels


def normalize_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename every column to a safe identifier; returns ``(renamed, mapping)``.

    ``mapping`` has one row per position: ``(posicao, rotulo, nome)``.  Names
    are metadata, so they are computed on the driver; row values are untouched.
    """
    labels = df.columns
    names = normalize_labels(labels)
    mapping = df.sparkSession.createDataFrame(
        list(zip(range(len(labels)), labels, names)), "posicao int, rotulo string, nome string"
    )
    return df.toDF(*names), mapping


def run_read_only_sql(spark: SparkSession, query: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a caller's query over the given tables, refusing anything but a query.

    The text is first analysed as a subquery, which rejects commands
    (``INSERT``, ``CREATE``, ``WITH ... INSERT`` and the like) before anything
    runs; then the query itself is run.  This guards against writes, not a
    sandbox: functions such as ``reflect`` and direct file reads stay available.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    text = query.strip().rstrip(";")
    spark.sql(f"SELECT * FROM ({text}\n) AS q LIMIT 0", args=args).schema
    return spark.sql(text, args=args)
