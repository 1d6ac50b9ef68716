"""Document fingerprints that show whether, how far and where two texts differ.

A fingerprint is a Merkle tree written as text. Its root covers the sections, a
section covers its paragraphs (lines), and a paragraph lists digests of a few words
each. Which words end such a leaf depends on the words themselves, so an edit
changes only the leaves around it. Equal roots mean equal texts. Otherwise only
sections that differ need a closer look.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fiscalflow.llm.texts import map_docs, texts_of

# A section ends at a blank line, or after a paragraph whose digest is 0 modulo this.
PARAGRAPHS = 8
# A leaf ends after a word whose hash is 0 modulo WORDS, after LONGEST words, and after the
# first word of a line, so that short texts have branches too. It is written as eight
# hexadecimal digits of its digest and one for its number of words less one.
WORDS = 8
LONGEST = 16
LEAF = 9


def _paragraph(text: str) -> tuple[bytes, str]:
    """Digest of a line, and its leaves written one after the other."""
    words, leaves, start = text.split(" "), [], 0
    ends = [end for end, word in enumerate(words, 1) if end == 1 or xxhash.xxh32_intdigest(word) % WORDS == 0]
    for end in (*ends, len(words)):
        while start < end:
            own = words[start : min(end, start + LONGEST)]
            leaves.append(f"{xxhash.xxh32_hexdigest(' '.join(own))}{len(own) - 1:x}")
            start += len(own)
    return xxhash.xxh3_128_digest(text), "".join(leaves)


def fingerprint(text: str, known: dict[str, tuple[bytes, str]] | None = None) -> str:
    """``root:section=paragraph,paragraph;section=...`` of a text.

    ``known`` keeps the paragraphs that related texts share.
    """
    known = {} if known is None else known
    sections, digests, leaves, own = [], [], [], []
    lines = text.split("\n")
    for number, line in enumerate(lines, 1):
        if (node := known.get(line)) is None:
            node = known[line] = _paragraph(line)
        own.append(node[0])
        leaves.append(node[1])
        if number == len(lines) or not line.strip() or node[0][0] % PARAGRAPHS == 0:
            digests.append(xxhash.xxh3_128_digest(b"".join(own)))
            sections.append(f"{digests[-1].hex()[:16]}={','.join(leaves)}")
            own, leaves = [], []
    return f"{xxhash.xxh3_128_hexdigest(b''.join(digests))}:{';'.join(sections)}"


def _branches(mark: str) -> list[tuple[str, list[str]]]:
    sections = (section.split("=") for section in mark.partition(":")[2].split(";"))
    return [(digest, leaves.split(",")) for digest, leaves in sections]


def _weigh(sections: list[tuple[str, list[str]]]) -> dict[str, int]:
    """Leaves with the number of words that each stands for."""
    weights: dict[str, int] = defaultdict(int)
    for _, paragraphs in sections:
        for leaves in paragraphs:
            for at in range(0, len(leaves), LEAF):
                weights[leaves[at : at + LEAF]] += int(leaves[at + LEAF - 1], 16) + 1
    return weights


def likeness(a: str, b: str) -> float:
    """Share of two texts, from 0 to 1, that their fingerprints have in common."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    one, two = _weigh(_branches(a)), _weigh(_branches(b))
    common = sum(min(weight, two[leaf]) for leaf, weight in one.items() if leaf in two)
    return 2 * common / (sum(one.values()) + sum(two.values()))


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of the new text that the old one doesn't have."""
    before = _branches(old)
    same, there = {digest for digest, _ in before}, {leaves for _, paragraphs in before for leaves in paragraphs}
    changed, number = [], 0
    for digest, paragraphs in _branches(new):
        if digest not in same:
            changed += [number + k for k, leaves in enumerate(paragraphs) if leaves not in there]
        number += len(paragraphs)
    return changed


def fingerprint_documents(docs: DataFrame, *versions: str, carry: Iterable[str] = ()) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, and how other versions of its text compare.

    For each further text column in ``versions`` the result has ``<name>_fingerprint``,
    ``<name>_likeness`` (0 to 1) and ``<name>_changed``, the numbers of the paragraphs
    that are new in it. Columns to ``carry`` come along. Null texts count as empty.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [[text or "" for text in batch.column(name).to_pylist()] for name in versions]
            rows = []
            for text, *more in zip(texts_of(batch), *others, strict=True):
                known: dict[str, tuple[bytes, str]] = {}
                own = fingerprint(text, known)
                marks = [fingerprint(other, known) for other in more]
                rows.append((own, *(x for mark in marks for x in (mark, likeness(own, mark), changed_paragraphs(own, mark)))))
            columns = list(zip(*rows, strict=True))
            made = {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(columns[0], pa.string())}
            for k, name in enumerate(versions):
                made[f"{name}_fingerprint"] = pa.array(columns[3 * k + 1], pa.string())
                made[f"{name}_likeness"] = pa.array(columns[3 * k + 2], pa.float64())
                made[f"{name}_changed"] = pa.array(columns[3 * k + 3], pa.list_(pa.int32()))
            yield pa.record_batch(made)

    more = "".join(f", {name}_fingerprint string, {name}_likeness double, {name}_changed array<int>" for name in versions)
    return map_docs(docs, work, f"doc_id long, fingerprint string{more}", *versions, carry=carry)
