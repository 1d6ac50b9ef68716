"""Documents as token pieces, packed into as few training sequences as possible.

How pieces go together depends on their lengths alone, and there are no more
lengths than tokens in a sequence. So the packing is planned on a count of pieces
per length, which stays small for any corpus, and the plan says where the pieces
of each length go, by their number within the length.

The plan first fixes small sets that no other choice can beat (the dominance rule
of Martello and Toth): a piece that nothing left fits beside, and a piece with the
largest partner that fits, if they fill the sequence or nothing else could join a
third. What remains goes, longest first, where it leaves the least room.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fiscalflow.llm.texts import map_docs, stored, texts_of
from fiscalflow.session import ship_package

CAPACITY = 2048
END = 0
# Parts of words after which a worker starts a new memory of ids, keeping the last one beside it, and pieces that one task numbers.
KNOWN_WORDS = 300_000
NUMBERED_AT_ONCE = 5000

# All ASCII punctuation but ">", the last character of special tokens.
_PUNCTUATION = string.punctuation.replace(">", "")
# Words of small Latin letters, which no normalising changes and no rule splits.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def _parts(words: pa.StringArray) -> pa.StringArray:
    """Each word as two parts: up to its last letter or digit, and the punctuation after that.

    A word that ends otherwise is a part of its own, followed by an empty one. So is one whose last
    letter has a lower case of two characters, which may end in a mark that joins the punctuation.
    """
    cores = pc.ascii_rtrim(words, _PUNCTUATION)
    last = pc.utf8_slice_codeunits(cores, -1).dictionary_encode()
    parted = pa.array([c.isalnum() and len(c.lower()) == 1 for c in last.dictionary.to_pylist()], pa.bool_())
    sizes = pc.binary_length(pc.if_else(parted.take(last.indices), cores, words)).to_numpy()
    # The parts follow each other as the words do, so they share the words' characters.
    cuts = np.zeros(2 * len(words) + 1, np.int32)
    cuts[2::2] = np.cumsum(pc.binary_length(words).to_numpy())
    cuts[1::2] = cuts[:-1:2] + sizes
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])


def _ids_of(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordIds:
    """Token ids of texts, looked up once for each distinct word of a batch.

    Valid for byte-level tokenizers that fold ASCII case, keep letters together, drop
    white space and never join tokens across it, nor across a letter or digit and the
    punctuation after it.
    """

    def __init__(self, tokenizer: str):
        # Spark already runs a task per core; threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.ids, self.older = Tokenizer.from_str(tokenizer), {}, {}
        # The same vocabulary and merges, without the steps before them that plain words don't need.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(1 + max(vocabulary.values()), bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def learn(self, parts: list[str]) -> None:
        """Add ``parts`` of words; those that are still known from before the last clearing aren't encoded again."""
        self.ids.update((part, self.older[part]) for part in parts if part in self.older)
        plain, letters, alone = [], [], []
        for part in parts:
            if part not in self.ids:
                (plain if _PLAIN.fullmatch(part) else letters if part.isalpha() else alone).append(part)
        # A word of letters has one token with the suffix, its last one, so many such words can go in one text.
        for tokenizer, words in ((self.plain, plain), (self.tokenizer, letters)):
            for at in range(0, len(words), 200):
                some = words[at : at + 200]
                ids = np.array(_ids_of(tokenizer, ["\n".join(some)])[0], "<u4")
                ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
                if len(ends) == len(some):
                    flat = ids.tobytes()
                    self.ids.update((part, flat[a:b]) for part, a, b in zip(some, [0, *ends], ends))
                else:  # some letter is taken apart and ends a word early
                    alone += some
        for at in range(0, len(alone), 5000):
            some = alone[at : at + 5000]
            found = _ids_of(self.tokenizer, some)
            self.ids.update((part, struct.pack(f"<{len(x)}I", *x)) for part, x in zip(some, found, strict=True))

    def _look_up(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each word."""
        found = _parts(words).dictionary_encode()
        parts = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.ids) > KNOWN_WORDS:
            self.ids, self.older = {}, self.ids
        known = [*map(self.ids.get, parts)]
        self.learn([part for part, own in zip(parts, known) if own is None])
        known = [self.ids[part] if own is None else own for part, own in zip(parts, known)]
        ids = pa.array(known, pa.large_binary()).take(found.indices)
        return pc.binary_join_element_wise(ids[::2], ids[1::2], pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        raw = pa.array(texts, pa.string())
        # Special tokens count only as they are written, so a text that may hold one keeps its case.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(raw, "<|"), raw, pc.ascii_lower(raw)))
        found = words.values.dictionary_encode()
        ids = self._look_up(found.dictionary).take(found.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut the ids of each document, closed by ``END``, into pieces of at most ``capacity``.

    ``tokenizer`` is the tokenizer's JSON text. Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, the ``ids`` themselves.
    A null or empty text is one piece that holds only ``END``.
    """
    end, width = np.array([END], "<u4").tobytes(), 4 * capacity
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(shared.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), known.encode(texts_of(batch)), strict=True):
                ids += end
                rows += [(doc, at // width, at // 4, ids[at : at + width]) for at in range(0, len(ids), width)]
            doc, piece, start, ids = zip(*rows, strict=True)
            columns = {
                "doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
            }
            if with_ids:
                values = np.frombuffer(b"".join(ids), "<i4")
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_docs(docs, work, schema + ", ids array<int>" * with_ids)


def _fixed(counts: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Take dominant sets off ``counts`` and yield each with the number of sequences it fills."""
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            others = counts[: room + 1].copy()
            others[length : length + 1] -= 1
            fitting = np.flatnonzero(others)
            if not len(fitting):
                alone, counts[length] = int(counts[length]), 0
                yield (length,), alone
                continue
            partner, pair = int(fitting[-1]), np.repeat(fitting[:2], np.minimum(others[fitting[:2]], 2))[:2]
            if partner < room and len(pair) == 2 and pair.sum() <= room:
                break
            number = int(counts[length]) // 2 if partner == length else int(min(counts[length], counts[partner]))
            counts[length] -= number
            counts[partner] -= number
            yield (length, partner), number


def _best_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Pack the rest, longest first, each piece where it leaves the least room."""
    open_: list[Counter] = [Counter() for _ in range(capacity + 1)]  # by room: sequences and how many alike
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in range(length, capacity):
            while left and open_[room]:
                held, number = open_[room].popitem()
                # A sequence that takes a piece has the least room for the next one too, so it is filled up first.
                each = room // length
                full = min(number, left // each)
                if full:
                    open_[room - each * length][(*held, (length, each))] += full
                    left, number = left - full * each, number - full
                if left and number:
                    open_[room - left * length][(*held, (length, left))] += 1
                    left, number = 0, number - 1
                if number:
                    open_[room][held] += number
        each = capacity // length
        if left >= each:
            open_[capacity - each * length][((length, each),)] += left // each
        if left % each:
            open_[capacity - left % each * length][((length, left % each),)] += 1
    for same in open_:
        for held, number in same.items():
            yield tuple(length for length, each in held for _ in range(each)), number


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences, each given by the lengths in it and how often it is made."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in lengths.items():
        counts[length] = number
    return [*_fixed(counts, capacity), *_best_fit(counts, capacity)]


def _places(sequences: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """Rows of length, first number within the length, first sequence and offset, in order."""
    taken, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for lengths, number in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have ``doc_id``, ``piece`` and ``length``.

    Pieces in a sequence follow each other without gaps from offset 0. Lengths must
    be from 1 to ``capacity``. Pieces of one length are interchangeable; they are
    numbered in shares, so that a very common length is no single task's work.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    shares = 1 + max(lengths.values(), default=0) // NUMBERED_AT_ONCE
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = sizes.select("length", "_share", (
        F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n")
    ).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("_within", within).join(before, ["length", "_share"])
    numbered = numbered.select(*pieces.columns, (F.col("_before") + F.col("_within") - 1).alias("_number"))
    shared, names = pieces.sparkSession.sparkContext.broadcast(_places(plan(lengths, capacity), capacity)), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        starts = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            number = batch.column("_number").to_numpy()
            row = places[np.searchsorted(starts, batch.column("length").to_numpy() << 44 | number, "right") - 1]
            columns = {name: batch.column(name) for name in names}
            columns |= {"sequence_id": pa.array(row[:, 2] + number - row[:, 1]), "offset": pa.array(row[:, 3])}
            yield pa.record_batch(columns)

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
