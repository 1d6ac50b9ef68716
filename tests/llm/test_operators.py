"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from fiscalflow.llm import examples, fingerprints, language, lexicon, neighbours, packing, personal, simhash, substrings, toxicity
from fiscalflow.llm.texts import read_tokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, score string, _starts int"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, null, empty and blank texts."""
    chosen = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(chosen.choices(words, k=chosen.randint(1, 120))) for _ in range(40)]
    passage = " ".join(chosen.choices(words, k=20))
    texts += [texts[0], texts[1], f"{texts[2]} {passage} end.", f"Start {passage}\n{texts[3]}", passage, None, "", " \n", "Árbol é 中文"]
    return [(k, text, "x", 1) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_a_dictionary_of_windows(docs, rows, empty):
    first = {}
    for doc, text, *_ in rows:
        words = (text or "").split()
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), doc)
    found = {row["doc_id"]: row for row in substrings.drop_repeats(docs, carry=("score",)).collect()}
    for doc, text, *_ in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < doc:
                keep[at : at + 13] = [False] * 13
        assert (found[doc]["text"] or "").split() == [word for word, kept in zip(words, keep, strict=True) if kept]
        assert (found[doc]["n_removed"], found[doc]["score"]) == (keep.count(False), "x")
    assert substrings.drop_repeats(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    bits = np.array([simhash.simhash(text or "", 3) for _, text, *_ in rows], np.uint64)
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(bits ^ own) <= 3)) for own in bits]
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_dense_lists_keep_their_links():
    bits = np.array([0, 1, 3, 7, 15, 31, 63, 2**40 - 1], np.uint64)
    assert simhash._group(bits, 3).tolist() == [0] * 7 + [7]


def test_lists_too_long_to_compare_are_passed_on_whole():
    # One list of four times the limit and a few more, then a short one.
    keys = np.array([5] * 20 + [6] * 2)
    table = pa.table({"mask": np.ones(22, np.int64), "key": keys, "node": np.arange(22), "bits": np.arange(22) << 20})
    for size in (1, 3, 6, 17, 19, 22):
        found = pa.Table.from_batches(simhash._link_lists(iter(table.to_batches(size)), 3, 4))
        assert sorted(zip(found["a"].to_pylist(), found["b"].to_pylist())) == [*((node, -1) for node in range(20)), (21, 20)]


def test_packing_fills_sequences_without_gaps(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = packing.pack(packing.pieces(docs, read_tokenizer("word_bpe_49k.json"), 64, with_ids=True), 64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda row: (row["doc_id"], row["piece"])):
        ids[row["doc_id"]] += row["ids"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert ids == {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc, text, *_ in rows}
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_plan_places_every_length():
    lengths = Counter(random.Random(1).choices(range(1, 101), k=3000))
    plan = packing.plan(lengths, 100)
    placed = Counter()
    for own, number in plan:
        assert sum(own) <= 100
        placed.update({length: number * n for length, n in Counter(own).items()})
    assert placed == lengths
    assert sum(number for _, number in plan) <= 1.02 * sum(length * n for length, n in lengths.items()) / 100 + 1


def test_plan_of_few_frequent_lengths_is_best_fit():
    assert sum(number for _, number in packing.plan({1100: 10, 300: 19})) == 10
    assert sum(number for _, number in packing.plan({1100: 1_000_000, 300: 1_900_000})) == 1_000_000
    chosen = random.Random(4)
    for _ in range(50):
        lengths = {length: chosen.randint(1, 60) for length in chosen.sample(range(5, 70), 4)}
        rooms = []
        for length in sorted(Counter(lengths).elements(), reverse=True):
            room = min((room for room in rooms if room >= length), default=None)
            if room is None:
                room = 100
            else:
                rooms.remove(room)
            rooms.append(room - length)
        counts = np.zeros(101, np.int64)
        counts[list(lengths)] = list(lengths.values())
        planned = list(packing._best_fit(counts, 100))
        assert sorted(100 - sum(own) for own, number in planned for _ in range(number)) == sorted(rooms)


def test_encoding_matches_the_tokenizer_and_decodes(docs, rows, empty):
    text, tokenizer = read_tokenizer("byte_bpe_50k.json"), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = lexicon.decode(lexicon.encode(docs, text, [b" w1", b"w1", b" w12"]), text).collect()
    for row in found:
        own = rows[row["doc_id"]][1] or ""
        assert (row["ids"], row["text"]) == (tokenizer.encode(own, add_special_tokens=False).ids, own)
    assert lexicon.encode(empty, text).count() == 0


def test_personal_data_by_pattern_and_by_example():
    # All of it is made up.
    text = "a.b@mail.example.com 192.0.2.1 card 4111 1111 1111 1111 +1 (212) 555-0147, 300.1.1.1 call (212) 555-0199 now"
    field = personal.train(examples.labelled())
    ((base, spans),) = personal.all_spans([text], field)
    assert [kind for kind, *_ in base] == ["email", "ip", "card", "phone"]
    assert [text[start:end] for _, start, end in spans if (_, start, end) not in base] == ["(212) 555-0199"]
    assert personal.redact(text, base).startswith("[EMAIL] [IP] card [CARD] [PHONE],")


def test_fingerprints_show_edits():
    old = "One line here.\n\nA second one.\nThe third line."
    new = old.replace("second", "other")
    a, b = fingerprints.fingerprint(old), fingerprints.fingerprint(new)
    assert a == fingerprints.fingerprint(old) != b
    assert fingerprints.changed_paragraphs(a, b) == [2]
    assert fingerprints.likeness(a, a) == 1 > fingerprints.likeness(a, b) > 0.5


def test_an_edit_changes_only_the_leaves_around_it():
    chosen = random.Random(6)
    words = [f"w{chosen.randrange(5000)}" for _ in range(900)]
    old, longer = " ".join(words), " ".join(["first", *words])
    replaced = " ".join(words[:600] + [f"v{k}" for k in range(300)])
    mark = fingerprints.fingerprint(old)
    assert fingerprints.likeness(mark, fingerprints.fingerprint(longer)) > 0.95
    assert 0.6 < fingerprints.likeness(mark, fingerprints.fingerprint(replaced)) < 0.7


def test_toxic_sentences_are_found_from_document_labels(spark):
    chosen, plain = random.Random(5), [f"{a}{b}" for a in "bcdfg" for b in ("amo", "ilu", "ero")]
    texts = [[" ".join(chosen.choices(plain, k=6)) for _ in range(4)] for _ in range(200)]
    for text in texts[::2]:
        text[2] += " nastyword"
    model = toxicity.fit([". ".join(text) for text in texts[:150]], [1 - k % 2 for k in range(150)])
    held = spark.createDataFrame([(k, ". ".join(text)) for k, text in enumerate(texts[150:])] + [(90, None)], "doc_id long, text string")
    for row in toxicity.score_toxicity(held, model).collect():
        toxic = row["doc_id"] % 2 == 0 and row["doc_id"] < 90
        assert (row["score"] >= 0.5, row["toxic_sentences"]) == (toxic, [2] if toxic else [])


def test_languages_and_undetermined_texts(spark):
    texts = ["the thing with the other hand"] * 5 + ["über die straße nicht schön"] * 5
    model = language.fit(texts, ["en"] * 5 + ["de"] * 5, steps=60)
    asked = spark.createDataFrame([(1, "the other thing"), (2, "nicht über"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {row["doc_id"]: row["lang_pred"] for row in language.identify(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_neighbours_reach_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16)).tolist()
    vectors[7] = vectors[3]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in neighbours.nearest(table, table.where("vec_id < 20"), 5).collect():
        found[row["query_id"]].add(row["vec_id"])
    held, hits = np.array(vectors), 0
    for query in range(20):
        distances = np.sqrt(((held - held[query]) ** 2).sum(1))
        distances[query] = np.inf
        hits += len(found[query] & set(np.lexsort((np.arange(600), distances))[:5].tolist()))
    assert hits >= 90 and 7 in found[3] and max(found) < 20


def test_neighbours_are_found_comparing_few_vectors():
    """Vectors spread evenly over a sphere: the nearest are not much nearer than the others."""
    compared = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if self is held:
                compared.append(np.size(at))
            return super().__getitem__(at)

    plain = np.random.default_rng(4).normal(size=(4000, 64))
    plain /= np.sqrt((plain**2).sum(1))[:, None]
    held, ids = plain.view(Watched), np.arange(4000)
    hits = 0
    for query, (found, _) in enumerate(neighbours.search(held, ids, plain[:40], ids[:40], 10)):
        distances = np.sqrt(((plain - plain[query]) ** 2).sum(1))
        distances[query] = np.inf
        hits += len({*found.tolist()} & {*np.argsort(distances)[:10].tolist()})
    assert hits >= 380 and 0 < sum(compared) < 40 * 4000 / 2


def test_equal_neighbours_come_by_id():
    vectors = np.random.default_rng(6).normal(size=(900, 24))
    vectors[300:700] = vectors[300]
    ids = np.arange(900)[::-1]
    (found, distances), = neighbours.search(vectors, ids, vectors[400:401], ids[400:401], 5)
    assert found.tolist() == [200, 201, 202, 203, 204] and not distances.any()
