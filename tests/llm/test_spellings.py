"""Spelling variants against a comparison of all pairs of words; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fiscalflow.llm import spellings

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(own, key=lambda other: (-counts[other], other), default=None) for word, own in near.items()}
    form = {word: own if own and counts[own] >= ratio * counts[word] else None for word, own in best.items()}
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return rows


def found(frame) -> dict[str, tuple]:
    return {row["word"]: (row["n"], row["n_near"], row["form"], row["form_n"], row["root"]) for row in frame.collect()}


@pytest.fixture(scope="module")
def counts():
    """Chains of variants, ties, words with equal letters, a very long word and letters outside ASCII."""
    chosen = random.Random(7)
    words = {"".join(chosen.choices("abcé", k=chosen.randint(2, 6))) for _ in range(300)}
    long = "ab" * 30_000
    words |= {long, long + "a", long[:-1] + "c", "中文字", "中文", "listen", "silent", "a" * 16, "a" * 17, "a" * 15 + "b"}
    return {word: chosen.choice((1, 2, 5, 10, 30, 200, 2000)) for word in words}


@pytest.mark.parametrize("branch", [20, 8192])
def test_variants_match_all_pairs(spark, counts, monkeypatch, branch):
    monkeypatch.setattr(spellings, "BRANCH_WORDS", branch)
    rows = [(word, n - 1, "x") for word, n in counts.items()] + [(word, 1, "y") for word in counts] + [(None, 9, "z")]
    assert found(spellings.variants(spark.createDataFrame(rows, "word string, n long, form string"))) == expected(counts)


def test_search_goes_on_in_small_portions(monkeypatch, counts):
    words = spellings.Words([word for word in counts if len(word) < 100])
    vectors = words.vectors()

    def pairs():
        return sorted(pair for a, b in spellings.near_pairs(words, vectors, words, vectors) for pair in zip(a.tolist(), b.tolist(), strict=True))

    whole = pairs()
    monkeypatch.setattr(spellings, "AT_ONCE", 50)
    assert pairs() == whole and len(whole) == len(set(whole))


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Grande GRANDE grande,grande pequeno", "éèêëÀÀ Àéèêëà x1grandes grandes" + " grande" * 5000, None, "", "1 2 中文中文中文中文", "ß" * 9]
    rows = [(k % 4, text, "w", "1") for k, text in enumerate(texts)] * 2
    plain = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for *_, text in map(lambda row: (0, row[1]), rows) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counted = spellings.count_words(spark.createDataFrame(rows, SCHEMA), 6, 2)
    assert {row["word"]: row["n"] for row in counted.collect()} == {word: n for word, n in plain.items() if len(word) >= 6 and n >= 2}


def test_empty_tables(spark):
    assert spellings.variants(spellings.count_words(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_vector_counts_letters_by_group():
    (vector,) = spellings.Words(["teeter"]).vectors()
    assert [int(vector >> np.uint64(60 - 4 * k)) & 15 for k in range(3)] == [3, 2, 0]
