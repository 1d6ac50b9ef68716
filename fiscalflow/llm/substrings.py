"""Removal of word sequences that an earlier document already has.

Every word starts a suffix of the corpus. Suffixes are split by how they begin: by
their first word where few suffixes share it, by two words where many do, and by all
``depth`` words where even those are too many, so that each group fits a task. Within a
group no tree is laid out: that would need the words of every suffix, many times the
corpus. A suffix travels as one 64-bit hash of its first ``depth`` words instead, and
equal hashes stand for the node of a tree at that depth. Runs of repeats that adjoin in
a document are removed as one passage, of any length from ``depth`` words on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import map_docs, range_hashes, spread, texts_of, word_hashes
from fiscalflow.session import ship_package

DEPTH = 13
# Suffixes that a task holds at once, and the number of prefix classes that are counted.
GROUP_SUFFIXES = 1_500_000
ONE_WORD, TWO_WORDS = 1 << 12, 1 << 16
# Groups below zero carry repeats that were found before any group was formed; a large corpus has more of them.
SETTLED_GROUPS = 1009


def _prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of each suffix by its first word and by its first two words."""
    following = np.append(words[1:], np.uint64(0))
    pairs = spread(words * np.uint64(3) + following)
    return (words >> np.uint64(52)).astype(np.int64), (pairs >> np.uint64(48)).astype(np.int64)


def _suffixes(texts: list[str], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where suffixes of at least ``depth`` words start, and the words of each text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts = np.flatnonzero(np.repeat(ends, counts) - np.arange(len(words)) >= depth)
    return words, starts, counts


def prefix_groups(docs: DataFrame, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Group of each one-word and two-word class (-1: too large), and how many groups the rest gets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ONE_WORD + TWO_WORDS, np.int64)
        for batch in batches:
            words, starts, _ = _suffixes(texts_of(batch), depth)
            if len(starts):
                one, two = _prefixes(words)
                total[:ONE_WORD] += np.bincount(one[starts], minlength=ONE_WORD)
                total[ONE_WORD:] += np.bincount(two[starts], minlength=TWO_WORDS)
        there = np.flatnonzero(total)
        yield pa.record_batch({"class": pa.array(there), "n": pa.array(total[there])})

    counts = np.zeros(ONE_WORD + TWO_WORDS, np.int64)
    for row in map_docs(docs, work, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["class"]] = row["n"]
    one, two = counts[:ONE_WORD], counts[ONE_WORD:]
    small_one, small_two = one <= GROUP_SUFFIXES // 4, two <= GROUP_SUFFIXES // 4
    groups = np.where(small_one, np.cumsum(one * small_one) // GROUP_SUFFIXES, -1)
    first = groups.max() + 1
    pairs = np.where(small_two, first + np.cumsum(two * small_two) // GROUP_SUFFIXES, -1)
    return groups, pairs, 1 + int(two[~small_two].sum()) // GROUP_SUFFIXES


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.diff(array, prepend=0).astype("<i8").tobytes() for array in arrays), 1)


def _unpack(packed: bytes, parts: int) -> list[np.ndarray]:
    whole = np.frombuffer(zstandard.decompress(packed), "<i8").reshape(parts, -1)
    return list(np.cumsum(whole, axis=1))


def _smallest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each suffix the smallest document at its node."""
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.empty_like(docs)
    least[order] = np.repeat(np.minimum.reduceat(docs[order], new), np.diff(new, append=len(order)))
    return least


def repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``doc_id`` and ``starts``: packed word positions where a repeat of ``depth`` words begins.

    A position counts if the same words also start in a document with a smaller
    ``doc_id``. Documents without such a position have no row, and rows without
    ``doc_id`` take no part.
    """
    docs = docs.where("doc_id is not null")
    one_word, two_words, rest = prefix_groups(docs, depth)
    first = int(max(one_word.max(), two_words.max())) + 1
    blocks = first + rest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts, counts = _suffixes(texts_of(batch), depth)
            if not len(starts):
                continue
            nodes = range_hashes(words, starts, starts + depth)
            owner = np.repeat(np.arange(len(counts)), counts)[starts]
            doc = batch.column("doc_id").to_numpy()[owner]
            place = starts - (np.cumsum(counts) - counts)[owner]
            # A repeat within the batch is settled here, so that a passage in very many
            # documents reaches its group once a batch, not once a document.
            settled = doc > _smallest(nodes, doc)
            one, two = _prefixes(words)
            group = one_word[one[starts]]
            group = np.where(group < 0, two_words[two[starts]], group)
            group = np.where(group < 0, first + (nodes % np.uint64(rest)).astype(np.int64), group)
            group[settled] = -1 - doc[0] % max(SETTLED_GROUPS, blocks)
            order = np.argsort(group, kind="stable")
            bounds = np.flatnonzero(np.diff(group[order], prepend=group.min() - 1))
            rows = [order[a:b] for a, b in zip(bounds, [*bounds[1:], len(order)], strict=True)]
            yield pa.record_batch({
                "group": pa.array([group[row[0]] for row in rows], pa.int64()),
                "nodes": pa.array([b"" if group[row[0]] < 0 else nodes[row].tobytes() for row in rows], pa.binary()),
                "places": pa.array([_pack(doc[row], place[row]) for row in rows], pa.binary()),
            })

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        doc, place = np.concatenate([_unpack(packed, 2) for packed in table["places"].to_pylist()], axis=1)
        if key[0].as_py() >= 0:
            nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.uint64)
            late = doc > _smallest(nodes, doc)
            doc, place = doc[late], place[late]
        block = (spread(doc.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((place, doc, block))
        rows = np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []
        return pa.table({
            "block": pa.array([block[row[0]] for row in rows], pa.int64()),
            "places": pa.array([_pack(doc[row], place[row]) for row in rows], pa.binary()),
        })

    def by_document(table: pa.Table) -> pa.Table:
        doc, place = np.concatenate([_unpack(packed, 2) for packed in table["places"].to_pylist()], axis=1)
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order].astype("<i4")
        first = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1))
        starts = [part.tobytes() for part in np.split(place, first[1:])]
        return pa.table({"doc_id": pa.array(doc[first]), "starts": pa.array(starts, pa.binary())})

    suffixes = map_docs(docs, cut, "group long, nodes binary, places binary")
    shared = suffixes.groupBy("group").applyInArrow(subtree, "block long, places binary")
    return shared.groupBy("block").applyInArrow(by_document, "doc_id long, starts binary")


def drop_repeats(docs: DataFrame, depth: int = DEPTH, carry: Iterable[str] = ()) -> DataFrame:
    """Remove every word that a repeat of ``depth`` words covers.

    Returns ``doc_id``, ``text`` (the words kept, joined by one blank; the text as it
    was if no word goes), ``n_words``, ``n_removed`` and the columns to ``carry`` for every row. Repeats are
    judged on the input, so two documents never lose a passage to each other. Null
    texts stay null and count no words. Rows without ``doc_id`` keep their text; rows
    that share a ``doc_id`` must share the text too.
    """
    ship_package(docs.sparkSession)
    marks = repeats(docs, depth).withColumnsRenamed({"doc_id": "_of", "starts": "_starts"})
    joined = docs.select("doc_id", "text", *(set(carry) - {"doc_id", "text"})).join(marks, F.col("doc_id") == F.col("_of"), "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("_starts").to_pylist(), strict=True):
                words = (text or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if starts:
                    begin = np.frombuffer(starts, "<i4")
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + depth, -1)
                    keep = np.cumsum(covered[:-1]) == 0
                    text = b" ".join(compress(words, keep.tolist())).decode()
                    removed.append(int(len(words) - keep.sum()))
                else:
                    removed.append(0)
                texts.append(text)
                totals.append(len(words))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            })

    return map_docs(joined, work, "doc_id long, text string, n_words long, n_removed long", "_starts", carry=carry)
