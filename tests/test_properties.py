"""Property tests: column functions agree with plain Python on generated
values (many values per Spark job), and label normalisation is stable."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalflow.functions.fiscal import is_valid_cnpj
from fiscalflow.functions.text import normalize_label, normalize_labels
from fiscalflow.functions.values import br_date, decimal_text

RUNS = settings(max_examples=4, deadline=None)


def _check_digit(digits: str, weights: list[int]) -> int:
    r = sum(int(d) * w for d, w in zip(digits, weights)) % 11
    return 0 if r < 2 else 11 - r


def py_cnpj(text: str | None) -> bool:
    if text is None:
        return False
    d = re.sub(r"[^0-9]", "", text)
    if len(d) != 14 or d == "0" * 14:
        return False
    return int(d[12]) == _check_digit(d[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) and int(d[13]) == _check_digit(
        d[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    )


def with_check_digits(base: str) -> str:
    d13 = base + str(_check_digit(base, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
    return d13 + str(_check_digit(d13, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))


cnpj_texts = st.one_of(
    st.text(alphabet="0123456789", min_size=12, max_size=12).map(with_check_digits),
    st.text(alphabet="0123456789./- ", min_size=0, max_size=20),
    st.text(alphabet="0123456789", min_size=14, max_size=14),
    st.none(),
)


@RUNS
@given(st.lists(cnpj_texts, min_size=50, max_size=200))
def test_cnpj_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_valid_cnpj(F.col("v"))).collect()]
    assert got == [py_cnpj(v) for v in values]


def py_br_date(text: str | None):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text) or int(text[6:]) < 100:
        return None
    try:
        return dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.tuples(st.integers(0, 35), st.integers(0, 14), st.integers(0, 9999)).map(lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]:04d}"),
    st.text(alphabet="0123456789/ -", max_size=12),
)


@RUNS
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_br_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(br_date(F.col("v"))).collect()]
    assert got == [py_br_date(v) for v in values]


def py_decimal(text: str | None):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


decimal_texts = st.one_of(
    st.decimals(min_value=-10**12, max_value=10**12, allow_nan=False, places=4).map(str),
    st.text(alphabet="0123456789.,-e ", max_size=10),
)


@RUNS
@given(st.lists(decimal_texts, min_size=50, max_size=200))
def test_decimal_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decimal_text(F.col("v"), 18, 2)).collect()]
    assert got == [py_decimal(v) for v in values]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=12), max_size=12))
def test_normalized_labels_are_safe_and_distinct(labels):
    names = normalize_labels(labels)
    assert len(names) == len(labels) == len(set(names))
    assert all(re.fullmatch(r"[a-z0-9_]+", n) for n in names)
    assert all(normalize_label(n) == n for n in names)
