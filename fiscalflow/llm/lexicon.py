"""Byte-pair encoding with a lexicon of frequent words, and decoding.

The most frequent words of a corpus, each with the white space before it and the
punctuation after it, are compiled with their token ids into one minimal acyclic
automaton: words share their beginnings and endings, and the number
of words passed on the way to a word is its place in the table of ids. Tasks map
the file into memory and walk all new words of a batch through it at once. Words that
it lacks are split and merged pair by pair, by the tokenizer's own ranks, to the same ids.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import map_docs, texts_of
from fiscalflow.session import run_dir
from fiscalflow.sources import fs

# Words in the lexicon, words that each task reports for it, and words that a worker remembers.
WORDS = 250_000
REPORTED = 100_000
KNOWN_WORDS = 400_000

# The public rule by which byte-level tokenizers split texts before merging: contractions, then letters, numbers or
# other characters with one blank before them, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


# No such part reaches over the start of white space, so a text can be cut into words there first. `\s` alone would
# include four control characters that are no white space to the rule above.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

UNMERGED = np.iinfo(np.int64).max


class Merges:
    """Vocabulary and merge ranks of a byte-level tokenizer, from its JSON text."""

    def __init__(self, tokenizer: str):
        known = json.loads(tokenizer)
        vocabulary, merges = known["model"]["vocab"], known["model"]["merges"]
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.special = {token["content"]: token["id"] for token in known["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.bytes[number] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda item: item[1])])
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges]).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.ranks = np.argsort(keys)
        self.pairs, self.merged = keys[self.ranks], pairs[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], UNMERGED)

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in turn, and how many each has.

        In every part at once, the pair of lowest rank is merged until none is left.
        """
        part = np.repeat(np.arange(len(parts)), [*map(len, parts)])
        ids = self.first[np.frombuffer(b"".join(parts), np.uint8)]
        rank = np.full(len(ids), UNMERGED)  # of each id with the next one in its part
        inner = np.flatnonzero(part[1:] == part[:-1])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(starts, append=len(part))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = lowest != UNMERGED
            done.append((part[~going], ids[~going]))
            part, ids, rank, lowest = part[going], ids[going], rank[going], lowest[going]
            # In a run of equal ids the pairs overlap, and every second one counts from the left.
            hit = rank == lowest
            at = np.arange(1, len(ids) + 1)
            hit &= (at - np.maximum.accumulate(np.where(hit, 0, at))) % 2 == 1
            ids[hit] = self.merged[rank[hit]]
            keep = ~np.append(False, hit[:-1])[: len(ids)]
            changed = hit[keep]
            part, ids, rank = part[keep], ids[keep], rank[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            rank[again] = UNMERGED
            again = again[again < len(ids) - 1]
            again = again[part[again] == part[again + 1]]
            rank[again] = self._rank(ids[again], ids[again + 1])
        part, ids = (np.concatenate(own) for own in zip(*done, strict=True)) if done else (part, ids)
        return ids[np.argsort(part, kind="stable")], np.bincount(part, minlength=len(parts))

    def words(self, text: str) -> list[str]:
        """Words of a text with the white space before them; together they are the text. Special tokens stand alone."""
        if not any(token in text for token in self.special):
            return WORD.findall(text)
        parts = regex.split(f"({'|'.join(map(regex.escape, self.special))})", text)
        return [word for k, part in enumerate(parts) for word in ([part] if k % 2 else WORD.findall(part))]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has."""
        split = [SPLIT.findall(word) for word in words]
        places: dict[str, int] = {}
        number = np.array([places.setdefault(part, len(places)) for own in split for part in own], int)
        ids, sizes = self.merge([part.encode() for part in places])
        ids, taken = gather(ids, sizes, number)
        return ids, np.diff(np.append(0, np.cumsum(taken))[np.cumsum([0, *map(len, split)])])


def gather(values: np.ndarray, sizes: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of values, given by their ``sizes``, in the order of ``number``, and their sizes."""
    begin, taken = np.cumsum(sizes) - sizes, sizes[number]
    shift = begin[number] - np.cumsum(taken) + taken
    return values[np.repeat(shift, taken) + np.arange(taken.sum())], taken


@lru_cache(maxsize=2)
def merges_of(tokenizer: str) -> Merges:
    return Merges(tokenizer)


def _minimal(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States of the smallest automaton for sorted words: final or not, and edges to earlier states. The last is the start."""
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1][-1] = (path[-1][1][-1][0], states.setdefault((final, tuple(edges)), len(states)))

    before = b""
    for word in words:
        common = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        close(common)
        for b in word[common:]:
            path[-1][1].append((b, -1))
            path.append([False, []])
        path[-1][0], before = True, word
    close(0)
    return [*states, (path[0][0], tuple(path[0][1]))]


def compile_lexicon(words: list[bytes], merges: Merges) -> np.ndarray:
    """The automaton and the ids as one array of 32-bit integers, ready to be written and mapped.

    Edges lie in a common table, where each state has its own shift: an edge is at
    the shift plus its byte, and names the state it belongs to.
    """
    words = sorted({word for word in words if word})
    states = _minimal(words)
    below = [0] * len(states)
    for k, (final, edges) in enumerate(states):
        below[k] = final + sum(below[to] for _, to in edges)
    shift, slots = [0] * len(states), {}
    single, several = 256, 256
    for k in sorted(range(len(states)), key=lambda k: -len(states[k][1])):
        final, edges = states[k]
        if len(edges) == 1:
            while single in slots:
                single += 1
            at = single
        elif edges:
            # States with few edges come last and would search the full part again and again, so the search only moves on.
            while any(several + b - edges[0][0] in slots for b, _ in edges):
                several += 1
            at = several
        passed = int(final)
        for b, to in edges:
            shift[k] = at - edges[0][0]
            slots[shift[k] + b] = k, to, passed
            passed += below[to]
    table = np.full((max(slots, default=0) + 512, 3), -1)
    if slots:
        table[list(slots)] = list(slots.values())
    owner, target, skipped = table.T
    ids, sizes = merges.encode([word.decode() for word in words])
    ends = np.append(0, np.cumsum(sizes))
    parts = [shift, [final for final, _ in states], owner, target, skipped, ends, ids]
    return np.concatenate([[len(part) for part in parts], *parts]).astype("<i4")


class Lexicon:
    """A compiled lexicon, and the words that this worker has met."""

    def __init__(self, table: np.ndarray, merges: Merges):
        sizes = table[:7]
        parts = np.split(table[7:], np.cumsum(sizes)[:-1])
        self.shift, self.final, self.owner, self.target, self.skipped, self.ends, self.ids = parts
        self.merges, self.known = merges, {}

    def find(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word ``text[start:end]`` in the lexicon, or -1."""
        numbers = np.full(len(starts), -1)
        word, state, passed = np.arange(len(starts)), np.full(len(starts), len(self.shift) - 1), np.zeros(len(starts), int)
        at = starts.copy()
        while len(word):
            slot = self.shift[state] + text[at]
            there = self.owner[slot] == state
            word, slot = word[there], slot[there]
            at, passed, state = at[there] + 1, passed[there] + self.skipped[slot], self.target[slot]
            over = at == ends[word]
            good = over & (self.final[state] == 1)
            numbers[word[good]] = passed[good]
            word, at, passed, state = word[~over], at[~over], passed[~over], state[~over]
        return numbers

    def learn(self, words: list[str]) -> None:
        """Look ``words`` up, and merge those that the lexicon lacks."""
        raw = [word.encode() for word in words]
        ends = np.cumsum([*map(len, raw)])
        number = self.find(np.frombuffer(b"".join(raw), np.uint8), np.append(0, ends[:-1]), ends)
        unseen = np.flatnonzero(number < 0)
        more, sizes = self.merges.encode([words[k] for k in unseen.tolist()])
        number[unseen] = len(self.ends) - 1 + np.arange(len(unseen))
        ids, sizes = gather(np.append(self.ids, more), np.append(np.diff(self.ends), sizes), number)
        flat, stops = ids.astype("<i4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.known.update((word, flat[start:stop]) for word, start, stop in zip(words, [0, *stops], stops))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and where each text's end."""
        words = [self.merges.words(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update((token, np.array([number], "<i4").tobytes()) for token, number in self.merges.special.items())
        if new := {word for own in words for word in own if word not in self.known}:
            self.learn([*new])
        ids = [b"".join(map(self.known.__getitem__, own)) for own in words]
        return np.frombuffer(b"".join(ids), "<i4"), np.cumsum([0, *(len(own) // 4 for own in ids)])


def frequent_words(docs: DataFrame, tokenizer: str, size: int = WORDS) -> list[bytes]:
    """The most frequent words of all texts.

    Every task counts all its words and reports the most frequent of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, merges = Counter(), merges_of(shared.value)
        for batch in batches:
            for text in texts_of(batch):
                counts.update(merges.words(text))
            if len(counts) > 4 * REPORTED:
                yield report(counts)
                counts = Counter()
        yield report(counts)

    def report(counts: Counter) -> pa.RecordBatch:
        words, numbers = zip(*counts.most_common(REPORTED), strict=True) if counts else ((), ())
        return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array(numbers, pa.int64())})

    counted = map_docs(docs, work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"].encode() for row in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def encode(docs: DataFrame, tokenizer: str, words: list[bytes] | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, as the tokenizer gives them without added tokens.

    ``tokenizer`` is the JSON text of a byte-level tokenizer. ``words`` go into the
    lexicon, by default the most frequent ones of ``docs``; the ids don't depend on
    them. Null texts count as empty and have no ids.
    """
    spark = docs.sparkSession
    words = frequent_words(docs, tokenizer) if words is None else words
    path = f"{run_dir(spark, 'lexicon')}.bin"
    fs.write_bytes(spark, path, compile_lexicon(words, merges_of(tokenizer)).tobytes())
    spark.sparkContext.addFile(path)
    name, shared = path.rsplit("/", 1)[1], spark.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.memmap(SparkFiles.get(name), "<i4", "r"), merges_of(shared.value))
        for batch in batches:
            ids, ends = lexicon.encode(texts_of(batch))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
            })

    return map_docs(docs, work, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = merges_of(shared.value).bytes
        for batch in batches:
            ids = batch.column("ids")
            own = (row.values.to_numpy() if row.is_valid else () for row in ids)
            texts = [b"".join(map(pieces.__getitem__, row)).decode("utf-8", "replace") for row in own]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text string")
