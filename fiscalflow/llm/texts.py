"""Helpers shared by the corpus operators: texts in Arrow batches, word spans and hashes."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.session import cap_arrow_batches, run_dir, ship_package
from fiscalflow.sources.tables import stage

DOCS_PER_BATCH = 1000
# Texts are worked on in portions of about so many bytes; one longer text is a portion of its own.
PORTION_BYTES = 2 << 20

# Letter case and word rules below are those of ASCII: `bytes.lower` folds A-Z
# and `bytes.split` cuts at blanks and the characters tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = {}


def free_unused_memory() -> None:
    """Give back what this Python worker has freed; its allocators would keep it while other tasks need memory."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps memory this way, and only it has the function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_docs(docs: DataFrame, work: Work, schema: str, *columns: str, carry: Iterable[str] = ()) -> DataFrame:
    """Run ``work`` over Arrow batches of ``doc_id``, ``text`` and further ``columns``.

    Columns to ``carry`` come along unchanged, unless the result has their name;
    ``work`` must then give one batch of as many rows for each that it takes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cap_arrow_batches(spark, DOCS_PER_BATCH)
    made = {field.split()[0] for field in schema.split(", ")}
    along = [name for name in carry if name not in made]
    more = [name for name in dict.fromkeys([*columns, *along]) if name not in ("doc_id", "text")]
    types = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in along)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: list[pa.RecordBatch] = []

        def source() -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                taken[:] = [batch]
                yield batch

        for batch in work(source()):
            for name in along:
                batch = batch.append_column(name, taken[0].column(name))
            yield batch
        free_unused_memory()

    return docs.select(F.col("doc_id").cast("long"), "text", *(f"`{name}`" for name in more)).mapInArrow(run, schema + types)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size, however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    return stage(df, run_dir(df.sparkSession, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    with open(tokenizer_file(name, folder), encoding="utf-8") as file:
        return file.read()


def drawn(column: str, share: float):
    """A condition that keeps about ``share`` of the rows, the same ones in every run."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(1 << 30)) < int(share * (1 << 30))


def texts_of(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values so that any of them can pick a partition."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * _BASE


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS.get("size", 0) < size:
        size = max(size, 1 << 16)
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        _POWERS.update(size=size, up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _POWERS["up"], _POWERS["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``, equal for equal sequences wherever they stand."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=sums[1:])
    return spread((sums[ends] - sums[starts]) * down[starts])


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of UTF-8 bytes start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[text]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in turn, and the number of words of each text."""
    raw = [text.encode() for text in texts]
    joined = np.frombuffer(b"\n".join(raw), np.uint8)
    starts, ends = word_spans(joined)
    stops = np.cumsum([len(text) + 1 for text in raw])
    counts = np.diff(np.searchsorted(starts, stops), prepend=0)
    # No byte may count as zero: words that differ only in NUL characters at the end would be equal.
    return range_hashes(joined + np.uint8(1), starts, ends), counts
