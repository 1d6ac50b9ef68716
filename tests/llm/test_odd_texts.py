"""Texts that are very long, or odd in other ways; everything in them is made up."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fiscalflow.llm import examples, packing, personal, substrings
from fiscalflow.llm.texts import read_tokenizer, tokenizer_file


@pytest.fixture(scope="module")
def field():
    return personal.train(examples.labelled())


@pytest.mark.parametrize("text, kinds", [
    ("x" * 1_000_000 + "7", []),
    ("中文" * 500_000, []),
    ("1.2.3." + "0" * 10_000 + "4 ok", ["ip"]),
    ("1.2.3." + "9" * 10_000, []),
    ("@" * 300_000 + "a@b.example", ["email"]),
    ("+1 " * 200_000, []),
], ids=["long word", "no blanks", "zeros", "digits", "at signs", "plus signs"])
def test_personal_data_in_long_texts(field, text, kinds):
    start = time.process_time()
    ((base, _),) = personal.all_spans([text], field)
    assert [kind for kind, *_ in base] == kinds
    assert time.process_time() - start < 10  # it takes a tenth of that; a search from every character would take hours


def test_a_line_of_many_numbers_is_tagged_in_parts(field):
    line = "call (212) 555-0199 now or " * 20_000
    ((_, spans), (_, short)) = personal.all_spans([line, line[:27]], field)
    width = line.index("call", 1)
    assert [start % width for _, start, _ in spans] == [short[0][1]] * 20_000


def test_personal_data_in_null_and_empty_texts(spark, field):
    rows = [(1, None, "a", "b"), (2, "", "a", "b"), (3, "a@b.example", "a", "b"), (3, "a@b.example", "a", "b"), (None, "x", "a", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, base string")
    found = sorted(map(tuple, personal.find_personal_data(table, field).collect()), key=str)
    assert found == [(1, "", ""), (2, "", ""), (3, "email:0:11", "email:0:11"), (3, "email:0:11", "email:0:11"), (None, "", "")]
    redacted = personal.redact_documents(table, field, carry=("doc_id", "base")).select("doc_id", "text", "base").collect()
    assert sorted(map(tuple, redacted), key=str) == sorted([(1, None, "b"), (2, "", "b"), (3, "[EMAIL]", "b"), (3, "[EMAIL]", "b"), (None, "x", "b")], key=str)


def test_word_ids_match_the_tokenizer_on_odd_words():
    chosen = random.Random(12)
    letters = "aBzZ09.,!?'\"-_#>|<İıßŉǰΣςéÉ中文ﬁ̇́‍ \0😀५²"
    texts = ["VERDİ.", "İ!", "ΣΑΣ.", "<|endoftext|>.", "İ" * 50 + "."]
    texts += [" ".join("".join(chosen.choices(letters, k=chosen.randint(1, 7))) for _ in range(20)) for _ in range(500)]
    ids = packing.WordIds(read_tokenizer("word_bpe_49k.json")).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for text, own in zip(texts, ids, strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert own == b"".join(number.to_bytes(4, "little") for number in expected), text


def test_repeated_words_are_looked_up_together():
    asked = Counter()

    class Watched(dict):
        def __contains__(self, part):
            asked[part] += 1
            return super().__contains__(part)

        def __getitem__(self, part):
            asked[part] += 1
            return super().__getitem__(part)

        def get(self, part, default=None):
            asked[part] += 1
            return super().get(part, default)

    known = packing.WordIds(read_tokenizer("word_bpe_49k.json"))
    known.ids = Watched()
    texts = ["Größe, größe! çà\u00a0là", "", "\tGRöße... 12 größe", "привет größe"]
    ids = known.encode(texts * 500)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(own, "<u4").tolist() for own in ids] == expected * 500
    assert asked and max(asked.values()) < 10


def test_words_that_end_in_nul_characters_differ(spark):
    words = [f"w{k}" for k in range(13)]
    rows = [(1, " ".join(words)), (2, " ".join(f"{word}\0" for word in words)), (3, " ".join(words))]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["n_removed"] for row in found} == {1: 0, 2: 0, 3: 13}
