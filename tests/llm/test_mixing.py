"""Mixes of sources against a plain water-filling; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from fiscalflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int, bin int"


def levels(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """Targets by clamping one source after the other."""
    targets, left = {}, {source for source in sizes if weights[source] > 0}
    while left:
        level = (total - sum(targets.values())) / sum(weights[source] for source in left)
        full = {source for source in left if weights[source] * level > epochs * sizes[source]}
        if not full:
            return targets | {source: weights[source] * level for source in left}
        targets |= {source: epochs * sizes[source] for source in full}
        left -= full
    return targets


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(2)
    sources = ["a", "B", "é", "", None, "hot", "hot", "hot", "tiny"]
    rows = [(k, "\t word\x0b\n" * chosen.randint(0, 60), chosen.choice(sources[:-1]), "x", 1, 2) for k in range(600)]
    rows += [(900, "one two", "tiny", "x", 1, 2), (901, None, "none", "x", 1, 2), (902, " \n", "none", "x", 1, 2), (903, "w " * 50_000, "a", "x", 1, 2)]
    return rows + rows[:5] + [(None, "no id", "hot", "x", 1, 2)]


@pytest.mark.parametrize("share, epochs", [(1.5, 2), (0.3, 1), (5, 2.5)])
def test_sources_come_out_at_their_targets(spark, rows, share, epochs):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, (3, 1, 2), share, epochs).collect()
    words = [(row[2], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows]
    assert sorted((row["source"] or "-", row["size"]) for row in mixed) == sorted((source or "-", size) for source, size in words)
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in words:
        sizes[source] += size
    order = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[k % 3] for k, source in enumerate(order)}
    targets = levels(sizes, weights, share * sum(sizes.values()), epochs)
    for row in mixed:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["rest"] < max(1, row["size"]) and row["copies"] * row["size"] + row["rest"] <= -(-epochs // 1) * row["size"]
        taken[row["source"]] += row["copies"] * row["size"] + row["rest"]
    assert all(abs(taken[source] - targets[source]) <= 3 for source in sizes)


def test_the_same_seed_gives_the_same_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    one, again, other = (sorted(map(str, mixing.mix(frame, share=0.4, seed=seed).collect())) for frame, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2)))
    assert one == again != other


def test_texts_of_the_mix(spark):
    docs = spark.createDataFrame([(1, " a b  c\td ", "s"), (2, "x", "s"), (3, "", "s")], "doc_id long, text string, source string")
    mixed = spark.createDataFrame([(1, 1, 2), (2, 0, 0), (3, 1, 0)], "doc_id long, copies long, rest long")
    assert sorted(map(tuple, mixing.repeat(docs, mixed).collect())) == [(1, 0, " a b  c\td "), (1, 1, "a b"), (3, 0, "")]


def test_mixing_runs_no_python_on_executors_and_takes_empty_tables(spark):
    mixed = mixing.mix(spark.createDataFrame([], SCHEMA))
    assert mixed.count() == 0
    assert "Python" not in mixed._jdf.queryExecution().toString() and "Arrow" not in mixed._jdf.queryExecution().toString()
