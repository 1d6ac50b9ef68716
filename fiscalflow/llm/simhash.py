"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

Fingerprints that differ in at most three of 64 bits agree in at least five of
their eight bytes. The index lists fingerprints under three of their bytes, with
the positions; eight such triples suffice for any five agreeing bytes to contain
one. Fingerprints listed together are compared: pairs that share fewer bytes than
the guaranteed minimum are dropped by that count alone, the rest are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.components import connected_components
from fiscalflow.llm.texts import map_docs, stored, texts_of

SEED = 42
BYTES = 8
# Fingerprints under one triple that are compared at once; longer lists are
# dealt out again under five of their bytes.
LIST_LENGTH = 4096


def _masks(groups: list[tuple[int, ...]]) -> list[int]:
    values = [sum(0xFF << (8 * byte) for byte in group) for group in groups]
    return [value - (1 << 64) if value >> 63 else value for value in values]


# All triples within each half of the eight bytes: five bytes put three in one half.
TRIPLES = _masks([*combinations(range(4), 3), *combinations(range(4, 8), 3)])
QUINTUPLES = _masks(list(combinations(range(BYTES), 5)))


def simhash(text: str, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of a text, 0 if it has no word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - width)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[min(width, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[start:end], SEED) for start, end in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of its whole text as a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(text, width) for text in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": pa.array(bits)})

    return map_docs(docs, work, "doc_id long, bits long")


def _group(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one that it reaches over links."""
    labels, open_ = np.full(len(bits), -1), np.arange(len(bits))
    while len(open_):
        first, reached, open_ = open_[0], open_[:1], open_[1:]
        labels[first] = first
        while len(reached) and len(open_):
            near, reached = reached[:64], reached[64:]
            differing = bits[near][:, None] ^ bits[open_][None]
            shared = (differing.view(np.uint8).reshape(len(near), len(open_), BYTES) == 0).sum(2, dtype=np.int8)
            a, b = np.nonzero(shared >= BYTES - distance)
            found = np.zeros(len(open_), bool)
            found[b[np.bitwise_count(differing[a, b]) <= distance]] = True
            labels[open_[found]] = first
            reached, open_ = np.concatenate((reached, open_[found])), open_[~found]
    return labels


def _link_lists(batches: Iterator[pa.RecordBatch], distance: int, longest: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each list of sorted postings, or the postings of lists over ``longest``."""

    def linked(keys, nodes, bits):
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, stops = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
        several = stops - starts > 1
        a, b = [], []
        for start, stop in zip(starts[several].tolist(), stops[several].tolist(), strict=True):
            if longest and stop - start > longest:
                a.append(nodes[start:stop])
                b.append(np.full(stop - start, -1))
                continue
            labels = _group(bits[start:stop], distance)
            moved = labels != np.arange(stop - start)
            a.append(nodes[start:stop][moved])
            b.append(nodes[start:stop][labels[moved]])
        whole = np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])
        return pa.record_batch({"a": pa.array(whole[0]), "b": pa.array(whole[1].astype(np.int64))})

    def passed_on(nodes):
        return pa.record_batch({"a": pa.array(nodes), "b": pa.array(np.full(len(nodes), -1))})

    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    endless = None  # key of the last list that went on beyond what is compared at once
    for batch in batches:
        if not batch.num_rows:
            continue
        triple, key, node, bits = (batch.column(name).to_numpy() for name in ("mask", "key", "node", "bits"))
        keys = np.stack((triple, key), axis=1)
        if endless is not None and (more := int(np.all(keys == endless, axis=1).sum())):
            yield passed_on(node[:more])
            keys, node, bits = keys[more:], node[more:], bits[more:]
            if not len(keys):
                continue
        last = int(np.flatnonzero(np.any(keys != keys[-1], axis=1))[-1]) + 1 if np.any(keys != keys[-1]) else 0
        if held and (last or np.any(held[0][0][0] != keys[0])):
            parts = [*held, (keys[:last], node[:last], bits[:last].view(np.uint64))]
            yield linked(*(np.concatenate(part) for part in zip(*parts, strict=True)))
            held = []
        elif last:
            yield linked(keys[:last], node[:last], bits[:last].view(np.uint64))
        held.append((keys[last:], node[last:], bits[last:].view(np.uint64)))
        if longest and sum(len(part[0]) for part in held) > 4 * longest:
            # Pass the postings of this list on as they come, those in later batches too.
            yield passed_on(np.concatenate([part[1] for part in held]))
            endless, held = held[0][0][0], []
    if held:
        yield linked(*(np.concatenate(part) for part in zip(*held, strict=True)))


def _links(nodes: DataFrame, masks: list[int], distance: int, longest: int | None) -> DataFrame:
    postings = nodes.select(
        "node", "bits", F.explode(F.array(*[F.lit(mask) for mask in masks])).alias("mask")
    ).withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
    return (
        postings.repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(lambda batches: _link_lists(batches, distance, longest), "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits (3 at most); ``component_id`` is the smallest ``doc_id`` that links reach.
    Equal fingerprints are one node of the graph, however many documents have it.
    Null and empty texts have fingerprint 0 and link like any other. A row without
    ``doc_id`` gets the component of its fingerprint, null if only such rows have it.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3: the index guarantees no more")
    marked = stored(fingerprints(docs, width), "fingerprints")
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    whole = stored(nodes.where("node is not null"), "nodes")
    links = stored(_links(whole, TRIPLES, distance, LIST_LENGTH), "lists")
    dense = links.where("b = -1").select(F.col("a").alias("node")).distinct()
    close = _links(whole.join(dense, "node", "left_semi"), QUINTUPLES, distance, None)
    component = connected_components(links.where("b <> -1").union(close))
    classes = nodes.join(component, "node", "left").select(
        F.col("bits").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, F.col("bits") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` but for those that repeat a document with a smaller ``doc_id``."""
    repeats = near_duplicates(docs, width, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
