"""Checks of the exported invoice tables: invoices that contradict themselves, and a profile of every lot.

An access key has 44 digits: state (2), year and month of issue (4), issuer (14),
model (2), series (3), number (9), form of issue and a random code (9), check digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.functions.fiscal import check_digit, cnpj_digits, digit_at, is_valid_cnpj
from fiscalflow.functions.values import export_timestamp
from fiscalflow.operators.invoices import KEY, header_item_reconciliation, header_value, item_value

# Columns that the access key repeats: first digit (from 1) and number of digits.
KEY_PARTS = {"cpf_cnpj_emitente": (7, 14), "modelo": (21, 2), "serie": (23, 3), "numero": (26, 9)}
# What an invoice carries whatever month or code its key has: issuer, model, series and number.
IDENTITY = (7, 28)


def is_access_key(key: Column) -> Column:
    """44 digits of which the last is the check digit of the others (weights 2 to 9 from the right, modulo 11)."""
    return key.rlike(r"^[0-9]{44}\z") & (digit_at(key, 44) == check_digit(key, 43))


def _number(c: Column) -> Column:
    """The digits of a text without leading zeros, which compare as numbers of any length; null without a digit."""
    digits = cnpj_digits(c)
    return F.when(digits != "", F.regexp_replace(digits, "^0+", ""))


def _wrong_total() -> Column:
    """Whether an item's total is more than 0.01 off quantity times unit price.

    The exact product may have more digits than a decimal holds. So the whole and
    the remaining part of the price are multiplied apart, and a total that the first
    product already misses by far is wrong whatever the second.
    """
    total, quantity, price = (item_value(name, F.col(name)) for name in ("valor_total", "quantidade", "valor_unitario"))
    whole = price.cast("decimal(19,0)")
    left = (total - quantity * whole).try_cast("decimal(20,4)")
    off = F.abs(left - quantity * (price - whole).cast("decimal(11,10)")) > F.lit("0.01").cast("decimal(3,2)")
    return total.isNotNull() & quantity.isNotNull() & price.isNotNull() & F.coalesce(off, F.lit(True))


def _repeated_identities(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Identities that several access keys have, each once."""
    keys = headers.select(KEY).union(items.select(KEY)).where(is_access_key(F.col(KEY)))
    # The other digits fit a long, so keys of one identity compare without being kept as text.
    others = F.concat(F.substring(KEY, 1, 6), F.substring(KEY, 35, 10)).try_cast("long")
    same = keys.groupBy(F.substring(KEY, *IDENTITY).alias("_identity")).agg(F.min(others).alias("a"), F.max(others).alias("b"))
    return same.where("a < b").select("_identity", F.lit(True).alias("_repeated"))


def audit_invoices(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Access keys of either table with a problem, and ``problemas``: all that are found, in a fixed order.

    ``chave`` (malformed, or a wrong check digit); for other keys the columns that
    disagree with the key in any row, and ``numero_repetido`` if another key has the
    same issuer, model, series and number; then ``cnpj_invalido``, ``valor_total`` (an
    item line that is not quantity times price) and how header and items differ.
    Null and unreadable values disagree with nothing. Rows without a key are left out.

    Rows are judged where they are read and only flags are shuffled, combined per key beforehand.
    """
    key, issuer = F.col(KEY), F.col("cpf_cnpj_emitente")
    flags = {"data_emissao": F.date_format(export_timestamp(F.col("data_emissao")), "yyMM") != F.substring(key, 3, 4)}
    flags |= {name: _number(F.col(name)) != _number(F.substring(key, *part)) for name, part in KEY_PARTS.items()}
    in_key = [*flags]
    flags["cnpj_invalido"] = issuer.isNotNull() & (F.length(cnpj_digits(issuer)) != 11) & ~is_valid_cnpj(issuer)

    def judged(rows: DataFrame, wrong_total: Column) -> DataFrame:
        found = {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()} | {"valor_total": wrong_total}
        return rows.select(KEY, *(flag.alias(name) for name, flag in found.items()))

    rows = judged(headers, F.lit(False)).union(judged(items, _wrong_total()))
    per_key = rows.groupBy(KEY).agg(*(F.max(name).alias(name) for name in rows.columns[1:]))
    checked = per_key.join(header_item_reconciliation(headers, items).select(KEY, "situacao"), KEY)
    checked = checked.withColumn("_valid", is_access_key(key)).withColumn("_identity", F.when(F.col("_valid"), F.substring(key, *IDENTITY)))
    checked = checked.join(_repeated_identities(headers, items), "_identity", "left")

    problems = [F.when(~F.col("_valid"), F.lit("chave"))]
    problems += [F.when(F.col("_valid") & F.col(name), F.lit(name)) for name in in_key]
    problems += [F.when(F.col("_repeated"), F.lit("numero_repetido"))]
    problems += [F.when(F.col(name), F.lit(name)) for name in ("cnpj_invalido", "valor_total")]
    problems += [F.when(F.col("situacao") != "confere", F.col("situacao"))]
    return checked.select(KEY, F.array_compact(F.array(*problems)).alias("problemas")).where(F.size("problemas") > 0)


def profile_lots(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, nulls, blanks, unreadable and distinct values of every column in every monthly lot.

    A lot is the first folder in ``arquivo``. Cells are counted per value first, which
    combines before it shuffles; each value is then judged once, however often it occurs,
    and no lot, column or frequent value is one task's work.
    """

    def cells(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
        lot = F.substring_index("arquivo", "/", 1).alias("lote")
        named = rows.select(F.lit(table).alias("tabela"), lot, *columns)
        return named.unpivot(["tabela", "lote"], columns, "coluna", "valor")

    both = cells(headers, "nf_headers", schemas.HEADER_COLUMNS).union(cells(items, "nf_items", schemas.ITEM_COLUMNS))
    values = both.groupBy("tabela", "lote", "coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    value, unreadable = F.col("valor"), F.lit(False)
    for table, types, read in (("nf_headers", schemas.HEADER_TYPES, header_value), ("nf_items", schemas.ITEM_TYPES, item_value)):
        for name in types:
            unreadable |= (F.col("tabela") == table) & (F.col("coluna") == name) & read(name, value).isNull()
    blank = value.rlike(r"(?U)^\s*\z")

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return values.groupBy("tabela", "lote", "coluna").agg(
        F.sum("n").alias("linhas"),
        rows_with(value.isNull()).alias("nulos"),
        rows_with(blank).alias("em_branco"),
        rows_with(~blank & unreadable).alias("ilegiveis"),
        F.count(value).alias("distintos"),
    )
