"""Result exports: delimited text files and JSON records.

Exports are written by Spark's own CSV and JSON writers, so large results are
written by many tasks in parallel; only ``single_file=True`` funnels the
rows through one writer task, which is what a one-file deliverable means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.ids import with_row_index
from fiscalflow.sources import fs


def write_delimited(df: DataFrame, out_dir: str, sep: str = ";", single_file: bool = False) -> None:
    """UTF-8 delimited text with a header row; null is an empty field, text is kept verbatim.

    A field holding the separator, a quote or a line break is quoted, with
    inner quotes doubled.
    """
    writer = df.coalesce(1) if single_file else df
    (
        writer.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(out_dir)
    )


def timestamped_name(prefix: str, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now()
    return f"{prefix}_{now.strftime('%Y%m%d_%H%M%S_%f')}"


def csv_field(c: Column, sep: str = ";") -> Column:
    """One CSV field: empty for null, quoted (inner quotes doubled) when it holds sep, quote or line break."""
    text = c.cast("string")
    needs_quote = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quote, quoted).otherwise(text), F.lit(""))


def indexed_csv_lines(df: DataFrame, order: list[str], sep: str = ";") -> DataFrame:
    """The lines of an indexed CSV export as rows ``(linha, texto)``.

    Line 0 is the header (the index column has an empty name); line ``k`` is
    the ``k``-th row in ``order`` preceded by its 0-based index ``k - 1``.
    The index comes from range partitioning (no single-task global window).
    """
    cols = df.columns
    indexed = with_row_index(df, order, "_idx")
    body = indexed.select(
        (F.col("_idx") + 1).alias("linha"),
        F.concat_ws(sep, F.col("_idx").cast("string"), *[csv_field(F.col(c), sep) for c in cols]).alias("texto"),
    )
    header = df.sparkSession.createDataFrame([(0, sep + sep.join(cols))], "linha long, texto string")
    return header.unionByName(body)


def export_indexed_csv(df: DataFrame, order: list[str], out_dir: str, prefix: str, sep: str = ";") -> str:
    """Write ``df`` in ``order`` as one CSV file with a 0-based index column.

    The file (and its folder) are named with the write time; returns the folder.
    """
    name = timestamped_name(prefix)
    path = f"{out_dir.rstrip('/')}/{name}"
    lines = indexed_csv_lines(df, order, sep)
    # Sorted by the one task that writes: merging sorted partitions could put them in another order.
    lines.repartition(1).sortWithinPartitions("linha").select("texto").write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)
    spark = df.sparkSession
    parts = [n for n in fs.list_names(spark, path) if n.startswith("part-")]
    if len(parts) == 1:
        fs.rename(spark, f"{path}/{parts[0]}", f"{path}/{name}.csv")
    return path


def json_records(df: DataFrame, key: str) -> DataFrame:
    """``(key, record)``: each row as a JSON object keyed by column name, nulls kept."""
    return df.select(
        F.col(key),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
    )


def write_json_records(df: DataFrame, out_dir: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(out_dir)
