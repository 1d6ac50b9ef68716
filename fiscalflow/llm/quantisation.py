"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The entries of a codebook stand in a geometric near-neighbour access tree. A node has
split points; every other entry belongs to the nearest of them, and for each split
point the node stores how near and how far the entries of every branch lie from it. A
search measures the distance to a split point and drops the branches in which, by the
triangle inequality, nothing can be as near as the best entry so far. Components are
integers, so distances compare exactly; roots are rounded so that no tie is ever dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.session import ship_package

SCALE = 4096
# Larger components would overflow the integer distances; such vectors take no part.
LARGEST = 1 << 16
SPLITS = 4
# More than the relative error of a square root and of the sum of two.
_SLACK = 1e-12


def squares(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors to one entry."""
    apart = parts - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Node:
    """Split points with the branches below them, and the distances from each split point to each branch."""

    splits: np.ndarray
    below: list[Node | None]
    near: np.ndarray
    far: np.ndarray


def build(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the ``members`` of ``entries``; split points are chosen far from each other."""
    members = np.arange(len(entries)) if members is None else members
    splits, apart = [members[0]], squares(entries[members], entries[members[0]])
    while len(splits) < min(SPLITS, len(members)):
        # An entry equal to a split point comes last, but is never left out.
        chosen = max((k for k in range(len(members)) if members[k] not in splits), key=lambda k: apart[k])
        splits.append(members[chosen])
        apart = np.minimum(apart, squares(entries[members], entries[members[chosen]]))
    rest = members[~np.isin(members, splits)]
    distances = np.array([squares(entries[rest], entries[split]) for split in splits])
    owner = distances.argmin(0) if len(rest) else np.zeros(0, int)
    sets = [np.append(rest[owner == k], split) for k, split in enumerate(splits)]
    roots = [[np.sqrt(squares(entries[own], entries[split])) for own in sets] for split in splits]
    return Node(
        np.array(splits), [build(entries, own[:-1]) if len(own) > 1 else None for own in sets],
        np.array([[root.min() for root in row] for row in roots]) * (1 - _SLACK),
        np.array([[root.max() for root in row] for row in roots]) * (1 + _SLACK),
    )


def search(tree: Node, entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; ties go to the lower number."""
    best, which = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    stack = [(tree, np.arange(len(parts)))]
    while stack:
        node, rows = stack.pop()
        open_ = np.ones((len(node.splits), len(rows)), bool)
        for k, split in enumerate(node.splits):
            here = np.flatnonzero(open_[k])
            own = rows[here]
            distance = squares(parts[own], entries[split])
            nearer = (distance < best[own]) | (distance == best[own]) & (split < which[own])
            best[own[nearer]], which[own[nearer]] = distance[nearer], split
            away, reach = np.sqrt(distance), np.sqrt(best[own])
            low, high = (away - reach) - away * _SLACK - reach * _SLACK, (away + reach) * (1 + _SLACK)
            # Split points before this one are measured already; their branches may still go.
            for other in range(len(node.splits)):
                if other != k:
                    open_[other, here] &= (high >= node.near[k, other]) & (low <= node.far[k, other])
        stack += [(below, rows[open_[k]]) for k, below in enumerate(node.below) if below and open_[k].any()]
    return which, best


@dataclass
class Codebooks:
    """Entries by part of the vector, number and component, all integers."""

    entries: np.ndarray

    @cached_property
    def trees(self) -> list[Node]:
        return [build(own) for own in self.entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for each vector and part."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [search(tree, own, part) for tree, own, part in zip(self.trees, self.entries, parts, strict=True)]
        return np.stack([which for which, _ in found], 1), np.stack([best for _, best in found], 1)

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))


def _integers(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch that can be used, and their components in steps of 1 / SCALE."""
    column = batch.column("embedding")
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, length)
    good = np.flatnonzero((np.abs(values) < LARGEST).all(1))
    return good, np.floor(values[good] * SCALE).astype(np.int64)


def _of_length(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length))


def train(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks of ``entries`` entries for ``parts`` equal parts of the vectors.

    They start as the vectors with the smallest ``vec_id``. Each round sums up the parts
    nearest to each entry over the whole table and moves the entry to their mean, rounded
    down. All vectors must be as long as the first, a multiple of ``parts``; others take no
    part, nor do rows without ``vec_id`` and vectors that are null or empty or hold null,
    infinite or very large components. Returns None if no vector is left.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").where(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(F.size("v") % parts == 0)
    first = rows.orderBy("vec_id", "v").first()
    if first is None:
        return None
    length = len(first["v"])
    start = np.array([row["v"] for row in rows.where(F.size("v") == length).orderBy("vec_id", "v").limit(entries).collect()])
    books = Codebooks(np.stack(np.split(np.floor(start * SCALE).astype(np.int64), parts, axis=1)))
    for _ in range(rounds):
        books = _moved(_of_length(vectors, length), books, length)
    return books


def _moved(vectors: DataFrame, books: Codebooks, length: int) -> Codebooks:
    parts, entries, width = books.entries.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            _, whole = _integers(batch, length)
            which, _ = books.assign(whole)
            for k, part in enumerate(np.split(whole, parts, axis=1)):
                counted = np.column_stack((part, np.ones(len(part), np.int64)))
                np.add.at(sums, which[:, k] + k * entries, counted)
        place = np.arange(sums.size)
        yield pa.record_batch({"place": pa.array(place), "total": pa.array(sums.ravel())})

    totals = vectors.select("embedding").mapInArrow(work, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in totals.collect():  # one row per component of the codebooks
        sums[row["place"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return Codebooks(np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books.entries))


def encode(vectors: DataFrame, books: Codebooks, carry: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits per part), ``error`` (squared distance, summed over parts) and columns to ``carry``.

    Vectors that could not have been learned from have no row.
    """
    ship_package(vectors.sparkSession)
    length = books.entries.shape[0] * books.entries.shape[2]
    carry = [name for name in carry if name not in ("vec_id", "embedding", "code", "error")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, whole = _integers(batch, length)
            which, errors = books.assign(whole)
            kept = batch.take(pa.array(good)).drop_columns("embedding")
            codes = [row.tobytes().hex() for row in which.astype(np.uint8)]
            yield kept.append_column("code", pa.array(codes, pa.string())).append_column("error", pa.array(errors.sum(1)))

    types = "".join(f", `{name}` {vectors.schema[name].dataType.simpleString()}" for name in carry)
    rows = _of_length(vectors, length).select(F.col("vec_id").cast("long"), "embedding", *(f"`{name}`" for name in carry))
    return rows.mapInArrow(work, f"vec_id long{types}, code string, error long")
