"""Brazilian fiscal rules as column expressions: CNPJ check digits, date
conversions between the Brazilian and ISO forms, and currency formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalflow.functions.values import br_date, decimal_text, iso_date

def digit_at(digits: Column, at: int) -> Column:
    """The digit at a place (from 1) as a number; any other text gives some number, never an error."""
    return F.ascii(F.substring(digits, at, 1)) - 48


def check_digit(digits: Column, count: int) -> Column:
    """Modulo-11 check digit of the first ``count`` digits, weighted 2 to 9 over and over from the right."""
    weights = F.array(*(F.lit(2 + (count - 1 - at) % 8) for at in range(count)))
    parts = F.zip_with(F.split(F.substring(digits, 1, count), ""), weights, lambda digit, weight: (F.ascii(digit) - 48) * weight)
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b, lambda total: F.when(total % 11 < 2, 0).otherwise(11 - total % 11))


def cnpj_digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def is_valid_cnpj(c: Column) -> Column:
    """Fourteen digits after removing punctuation, not all zeros, both check digits right.

    Null is invalid.  Pure column arithmetic: no Python evaluation.
    """
    d = cnpj_digits(c)
    checked = (digit_at(d, 13) == check_digit(d, 12)) & (digit_at(d, 14) == check_digit(d, 13))
    return F.coalesce((F.length(d) == 14) & (d != "00000000000000") & checked, F.lit(False))


def br_to_iso(c: Column) -> Column:
    """``DD/MM/YYYY`` (strictly valid) to ``YYYY-MM-DD``; else null."""
    return F.date_format(br_date(c), "yyyy-MM-dd")


def iso_to_br(c: Column) -> Column:
    """ISO date or timestamp to ``DD/MM/YYYY``: the text before any ``T`` must
    be a real ``YYYY-MM-DD`` day; time and offset are cut off, not converted."""
    return F.date_format(iso_date(F.substring_index(c, "T", 1)), "dd/MM/yyyy")


def format_brl(amount: Column) -> Column:
    """Brazilian reais: ``R$``, a no-break space, ``.`` thousands, ``,`` and two
    decimals rounded half away from zero; negatives start with ``-``."""
    r = F.round(amount, 2)
    body = F.translate(F.format_number(F.abs(r), 2), ",.", ".,")
    return F.when(
        amount.isNotNull(),
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), F.lit("R$\u00a0"), body),
    )


def amount_text(c: Column) -> Column:
    """A stored amount written with a ``.`` point, kept at full precision."""
    return decimal_text(c, 38, 10)
