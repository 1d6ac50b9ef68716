"""Spelling variants: words that differ by one letter, tied to the most frequent of them.

The words of a corpus are arranged in a trie, not by their letters in turn but by how
often each of sixteen groups of letters occurs in them. One inserted, deleted or replaced
letter adds one to a single count, takes one from a single count, or does both. So a
depth-first search with a budget of one surplus and one deficit reaches every word that
is one edit away, and only the words at the leaves it reaches are compared letter by letter.

The upper part of the trie is shared out: each branch with a bounded number of words is
searched in a task of its own, and a word is sent to the branches its budget can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import map_docs, range_hashes, spread, stored, texts_of
from fiscalflow.session import ship_package

# Letters of each level of the trie, the common ones alone; other characters go by their code.
GROUPS = "e t a o i n s r hq lz dj cx uk mv fb pgwy".split()
LEVELS = len(GROUPS)
# Counts take four bits of a word's vector; more than fifteen letters of a group count as fifteen.
MOST = 15
# A branch of the trie with more words than this, or than its share of all words, is split.
BRANCH_WORDS, BRANCHES = 8192, 10_000
# Steps of the search, and letters of words, that are worked on at once.
AT_ONCE = 1 << 20


def letter_runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which runs of the letters A-Z, a-z and U+00C0 to U+00FF start and end in UTF-8 bytes."""
    folded = text | 0x20
    accented = text == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ((folded >= 97) & (folded <= 122) & (text < 128)) | accented
    inside[2:-1] |= accented[:-1]
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def fold(text: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and all else as it is."""
    return np.where((text >= 65) & (text <= 90), text + np.uint8(32), text)


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters with at least ``shortest`` letters that occur ``least`` times or more.

    A-Z are folded to lower case. Null texts have no words.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = fold(np.frombuffer("\n".join(texts_of(batch)).encode(), np.uint8))
            starts, ends = letter_runs(text)
            accents = np.append(0, np.cumsum(text == 0xC3))
            long = ends - starts - (accents[ends] - accents[starts]) >= shortest
            starts, ends = starts[long], ends[long]
            _, first, counts = np.unique(range_hashes(text, starts, ends), return_index=True, return_counts=True)
            whole = text.tobytes()
            words = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64())})

    counted = map_docs(docs, work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


class Words:
    """Words as one array of code points, with their vectors of letter-group counts."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)

    def vectors(self) -> np.ndarray:
        """For each word the counts of its letters by group, the first group in the highest bits."""
        group = np.arange(128) % LEVELS
        for k, letters in enumerate(GROUPS):
            group[[ord(letter) for letter in letters]] = k
        groups = np.where(self.letters < 128, group[self.letters & 127], self.letters % LEVELS).astype(np.int64)
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        counts = np.bincount(owner * LEVELS + groups, minlength=len(self.lengths) * LEVELS).reshape(-1, LEVELS)
        shifts = np.arange(60, -1, -4, dtype=np.uint64)
        return (np.minimum(counts, MOST).astype(np.uint64) << shifts).sum(1, dtype=np.uint64)

    def half_keys(self, which: np.ndarray, length: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Keys of the first and of the last half that words would share as words of ``length`` letters."""
        half, salt = length // 2, spread((leaf * 4096 + length).astype(np.uint64))
        first = range_hashes(self.letters, self.starts[which], self.starts[which] + half)
        last = range_hashes(self.letters, self.ends[which] - length + half, self.ends[which])
        return np.concatenate((first ^ salt, ~last ^ salt))


def _one_edit(own: Words, a: np.ndarray, other: Words, b: np.ndarray) -> np.ndarray:
    """Whether words ``b``, as long as words ``a`` or one letter longer, are one edit away from them."""
    result, order, at = np.zeros(len(a), bool), np.argsort(own.lengths[a], kind="stable"), 0
    while at < len(order):
        # Pairs of similar length together, so that a few very long words do not widen all rows.
        width = int(own.lengths[a[order[at]]])
        stop = np.searchsorted(own.lengths[a[order]], 2 * width, "right") if width else len(order)
        part = order[at : min(stop, at + max(1, AT_ONCE // max(1, 2 * width)))]
        width = int(own.lengths[a[part]].max())
        x, y, place = a[part], b[part], np.arange(width)
        inside, more = place < own.lengths[x][:, None], (other.lengths[y] > own.lengths[x])[:, None]
        letters = own.letters[np.minimum(own.starts[x][:, None] + place, len(own.letters) - 1)]
        there = other.starts[y][:, None] + place
        differs = (letters != other.letters[np.minimum(there, len(other.letters) - 1)]) & inside
        # From the first difference on, a longer word continues one letter later.
        later = np.logical_or.accumulate(differs, axis=1) & inside
        shifted = letters != other.letters[np.minimum(there + 1, len(other.letters) - 1)]
        result[part] = np.where(more[:, 0], ~(later & shifted).any(1), differs.sum(1) == 1)
        at += len(part)
    return result


def _steps(vectors: np.ndarray, depth: int, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ways down one level that the budget allows: the rows that take it, the count they look for, what is then spent."""
    own = (vectors >> np.uint64(60 - 4 * depth)).astype(np.int64) & MOST
    for change, bit in ((0, 0), (1, 1), (-1, 2)):
        open_ = np.flatnonzero(((spent & bit) == 0) & (own + change >= 0) & (own + change <= MOST))
        yield open_, own[open_] + change, spent[open_] | bit


def reach(vectors: np.ndarray, children: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of the trie for all vectors: which of them reach which leaves.

    ``children`` has a table per level with a row for each node and a column for each
    count. Rows are searched in bounded portions, the deepest first.
    """
    start = np.arange(len(vectors))
    stack = [(0, start, np.zeros_like(start), np.zeros_like(start))]
    while stack:
        depth, who, node, spent = stack.pop()
        if depth == len(children):
            yield who, node
            continue
        if len(who) > AT_ONCE:
            half = len(who) // 2
            stack += [(depth, who[:half], node[:half], spent[:half]), (depth, who[half:], node[half:], spent[half:])]
            continue
        found = []
        for rows, count, paid in _steps(vectors[who], depth, spent):
            below = children[depth][node[rows], count]
            there = np.flatnonzero(below >= 0)
            found.append((who[rows[there]], below[there], paid[there]))
        stack.append((depth + 1, *map(np.concatenate, zip(*found, strict=True))))


def build(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Tables of child nodes per level for a trie over ``vectors``, and the leaf of each."""
    nodes, parent = np.unique(vectors, return_inverse=True)
    leaf, tables = parent, []
    above = np.zeros(len(nodes), np.int64)
    for depth in range(LEVELS):
        prefixes, first, node = np.unique(nodes >> np.uint64(60 - 4 * depth), return_index=True, return_inverse=True)
        table = np.full((above.max(initial=0) + 1, MOST + 1), -1, np.int64)
        table[above[first], (prefixes & np.uint64(MOST)).astype(np.int64)] = np.arange(len(prefixes))
        tables.append(table)
        above = node
    return tables, leaf


def near_pairs(own: Words, asking: np.ndarray, held: Words, holding: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an asking word and a held one that is one edit away and no shorter.

    ``asking`` and ``holding`` are the words' vectors. Of the words at a leaf, only
    those are compared that share the first or the last half: one edit spares either.
    """
    tables, leaf = build(holding)
    which = np.tile(np.arange(len(holding)), 2)
    length = np.concatenate((held.lengths, held.lengths - 1))
    keys, which = held.half_keys(which, length, leaf[which]), np.tile(which, 2)
    order = np.argsort(keys)
    keys, which = keys[order], which[order]
    for who, node in reach(asking, tables):
        wanted = own.half_keys(who, own.lengths[who], node).reshape(2, -1)
        low, sizes = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        sizes -= low
        hits = np.flatnonzero(sizes.any(0))
        # Both halves of a word go together: a letter more in the middle spares either.
        for part in np.split(hits, np.flatnonzero(np.diff(np.cumsum(sizes[:, hits].sum(0)) // AT_ONCE)) + 1):
            n = sizes[:, part].ravel()
            a = np.repeat(np.tile(who[part], 2), n)
            b = which[np.repeat(low[:, part].ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())]
            a, b = np.divmod(np.unique(a * len(holding) + b), len(holding)) if len(a) else (a, b)
            right = _one_edit(own, a, held, b)
            yield a[right], b[right]


def branches(vectors: np.ndarray, split: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Branches that each vector's budget reaches: their depth and, by row, the vector, the counts above and whether it is its own.

    ``split`` has, for each depth, the nodes that are too large to be a branch.
    """
    who = np.arange(len(vectors))
    above, spent = np.zeros(len(vectors), np.uint64), np.zeros(len(vectors), np.int64)
    for depth in range(LEVELS + 1):
        large = np.isin(above, split[depth]) if depth < LEVELS else np.zeros(len(who), bool)
        yield depth, who[~large], above[~large], spent[~large] == 0
        who, above, spent = who[large], above[large], spent[large]
        if not len(who):
            return
        ways = [(who[rows], (above[rows] << np.uint64(4)) | count.astype(np.uint64), paid) for rows, count, paid in _steps(vectors[who], depth, spent)]
        who, above, spent = map(np.concatenate, zip(*ways, strict=True))


def _search_branch(table: pa.Table) -> pa.Table:
    """Near words of all words that reach a branch: how many it has for each, and the most frequent one."""
    held = np.flatnonzero(table["own"].to_numpy())
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    vectors = table["vector"].to_numpy().view(np.uint64)
    of, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(held):
        own, other = Words(words), Words([words[k] for k in held])
        for a, b in near_pairs(own, vectors, other, vectors[held]):
            longer = other.lengths[b] > own.lengths[a]
            b = held[b]
            # Words of equal length find each other; a longer one leaves it to the shorter.
            of += [a, b[longer]]
            near += [b, a[longer]]
    of, near = np.concatenate(of), np.concatenate(near)
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    return pa.table({
        "word": pa.array([words[k] for k in of[first]], pa.string()), "n_near": pa.array(np.diff(first, append=len(of)), pa.int64()),
        "less": pa.array(-n[near[first]], pa.int64()), "near": pa.array([words[k] for k in near[first]], pa.string()),
    })


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``, ``vector``) that has any: ``n_near`` and ``best``, its most frequent near word."""
    size = words.count()
    limit = max(BRANCH_WORDS, ceil(size / BRANCHES))
    depth = F.explode(F.sequence(F.lit(1), F.lit(LEVELS - 1))).alias("depth")
    nodes = words.select("vector", depth).select("depth", F.expr("shiftrightunsigned(vector, 64 - 4 * depth)").alias("node"))
    large = nodes.groupBy("depth", "node").count().where(F.col("count") > limit)
    # At most BRANCHES nodes of a depth can be larger than the limit.
    split: list[list[int]] = [[0] if size > limit else [], *([] for _ in range(LEVELS - 1))]
    for row in large.toLocalIterator() if size > limit else ():
        split[row["depth"]].append(row["node"])
    tables = [np.array(nodes, np.int64).view(np.uint64) for nodes in split]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, who, above, own in branches(batch.column("vector").to_numpy().view(np.uint64), tables):
                if len(who):
                    place = {"depth": pa.array(np.full(len(who), depth)), "node": pa.array(above.view(np.int64)), "own": pa.array(own)}
                    yield pa.record_batch(place | {name: batch.column(name).take(pa.array(who)) for name in ("word", "n", "vector")})

    sent = words.select("word", "n", "vector").mapInArrow(send, "depth long, node long, own boolean, word string, n long, vector long")
    found = sent.groupBy("depth", "node").applyInArrow(_search_branch, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Tie each word to the form it is likely a misspelling of.

    ``words`` has ``word`` and ``n``, its occurrences; those of repeated words add up, and
    rows without a word are left out. Words are near if one inserted, deleted or replaced
    character turns one into the other. Returns ``word``, ``n``, ``n_near``, and

    * ``form``, ``form_n``: the near word with the most occurrences (of equals the smallest),
      if it has at least ``ratio`` (over 1) times as many as the word; else null,
    * ``root``: where the forms of forms end; the word itself if it has no form.
    """
    ship_package(words.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("vector", pa.array(Words(batch.column("word").to_pylist()).vectors().view(np.int64)))

    distinct = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = stored(distinct.mapInArrow(describe, "word string, n long, vector long"), "words")
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    tied = stored(words.select("word", "n").join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n"),
    ), "forms")
    # Occurrences grow by the ratio from form to form, which bounds the chain; each round halves it.
    most = tied.agg(F.max("form_n")).first()[0] or 1
    roots = tied.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(1 + log(most, ratio), 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return tied.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
