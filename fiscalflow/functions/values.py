"""Reading numbers and dates out of exported text, exactly and without guessing.

Numbers are read only when the whole text is an optional ``-``, digits and an
optional ``.`` fraction; the cast to a decimal rounds half away from zero.
Dates and timestamps are matched against fixed patterns and assembled with
``try_make_timestamp_ntz`` / ``try_to_date``, so an impossible day gives null
instead of failing the job under ANSI mode, and no session time zone is
involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"
BR_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BR_TIMESTAMP_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
ISO_TIMESTAMP_TEXT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def decimal_text(c: Column, precision: int, scale: int) -> Column:
    """Decimal from text with a ``.`` point, rounded half up; anything else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def int_text(c: Column) -> Column:
    """Integer from a run of digits; anything else (or overflow) null."""
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def br_date(c: Column) -> Column:
    """Strict ``DD/MM/YYYY`` naming a real day, year at least 100; else null."""
    ok = c.rlike(BR_DATE_TEXT) & (F.substring(c, 7, 4).cast("int") >= 100)
    return F.when(ok, F.try_to_date(c, "dd/MM/yyyy"))


def iso_date(c: Column) -> Column:
    """Strict ``YYYY-MM-DD`` naming a real day; else null."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def br_or_iso_date(c: Column) -> Column:
    """A stored date written either way; anything else null."""
    return F.coalesce(br_date(c), iso_date(c))


def is_valid_br_date(c: Column) -> Column:
    """True for a strict ``DD/MM/YYYY`` real day; false otherwise, null included."""
    return F.coalesce(br_date(c).isNotNull(), F.lit(False))


def _ts_from_parts(c: Column, pattern: str, y: int, mo: int, d: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i).cast("int")

    return F.when(
        c.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(y), part(mo), part(d), part(4), part(5), part(6).cast("decimal(8,6)")
        ),
    )


def export_timestamp(c: Column) -> Column:
    """Timestamp of an export cell, as local clock time (``timestamp_ntz``).

    ``DD/MM/YYYY HH:MM:SS`` is read day first; ISO ``YYYY-MM-DDTHH:MM:SS``
    may carry a UTC offset, which is cut off rather than applied.
    """
    return F.coalesce(
        _ts_from_parts(c, BR_TIMESTAMP_TEXT, 3, 2, 1),
        _ts_from_parts(c, ISO_TIMESTAMP_TEXT, 1, 2, 3),
    )


def day_month_in_year(day: Column, month: Column, year: Column) -> Column:
    """``make_date`` that gives null instead of failing for an impossible day."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")
