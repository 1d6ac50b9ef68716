"""ZIP archives of exported CSV files.

An archive comes as one row of name and content, as Spark's ``binaryFile``
source gives it.  Its central directory says where each member lies, so one
task cuts the packed bytes of the members apart without unpacking any; they are
then dealt out, and every member is unpacked and read in a task of its own
choosing.  Only top-level members are used: names inside folders are skipped.
"""

from __future__ import annotations

import csv
import io
import os
import shutil
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.session import ship_package, whole_executor

PACKED_SCHEMA = "archive string, member string, method int, crc long, packed binary"
MEMBER_SCHEMA = "archive string, member string, content binary"
CSV_ROW_SCHEMA = "archive string, member string, linha long, cells array<string>"

# Rows handed back to Spark per Arrow batch when parsing CSV members, and bytes unpacked at once.
_BATCH_ROWS = 5000
_CHUNK = 1 << 20
# The fixed part of the header in front of a member ends with the lengths of its name and extra field.
_LOCAL_HEADER = 30


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per archive file: ``(path, content)``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def _packed_members(content: bytes, suffixes: tuple[str, ...]) -> Iterator[tuple[str, int, int, bytes]]:
    """Name, packing method, checksum and packed bytes of the top-level members with one of the suffixes."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if info.is_dir() or "/" in info.filename or "\\" in info.filename or not info.filename.endswith(suffixes):
                continue
            if info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED) or info.flag_bits & 1:
                yield info.filename, zipfile.ZIP_STORED, info.CRC, archive.read(info)
                continue
            name, extra = struct.unpack_from("<2H", content, info.header_offset + _LOCAL_HEADER - 4)
            start = info.header_offset + _LOCAL_HEADER + name + extra
            yield info.filename, info.compress_type, info.CRC, content[start : start + info.compress_size]


class _Unpacked(io.RawIOBase):
    """The bytes of a member, unpacked as they are read; fails at the end if their checksum is wrong."""

    def __init__(self, member: str, method: int, crc: int, packed: bytes | pa.Buffer):
        self.member, self.crc, self.sum = member, crc, 0
        self.packed, self.at = memoryview(packed), 0
        self.inflate = zlib.decompressobj(-15) if method == zipfile.ZIP_DEFLATED else None

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        data, size = b"", min(len(target), _CHUNK)
        while not data and (self.at < len(self.packed) or self.inflate and self.inflate.unconsumed_tail):
            if self.inflate is None:
                data = bytes(self.packed[self.at : self.at + size])
                self.at += size
                continue
            packed = self.inflate.unconsumed_tail or self.packed[self.at : self.at + _CHUNK]
            self.at += 0 if self.inflate.unconsumed_tail else _CHUNK
            data = self.inflate.decompress(packed, size)
        self.sum = zlib.crc32(data, self.sum)
        if not data and self.sum != self.crc:
            raise zipfile.BadZipFile(f"checksum of {self.member} is wrong")
        target[: len(data)] = data
        return len(data)


def _whole(member: _Unpacked) -> pa.Array:
    """All bytes of a member as a column of one value, without a second copy of them."""
    content = io.BytesIO()
    shutil.copyfileobj(member, content, _CHUNK)
    ends = pa.array([0, content.tell()], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), 1, [None, ends, pa.py_buffer(content.getbuffer())])


def packed_members(archives: DataFrame, *suffixes: str) -> DataFrame:
    """Packed bytes of each top-level member that ends with one of ``suffixes`` (case-sensitive), dealt out member by member."""
    ship_package(archives.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for member in _packed_members(bytes(content), suffixes):
                    yield pd.DataFrame([(os.path.basename(str(path)), *member)], columns=["archive", "member", "method", "crc", "packed"])

    # In turn, not by a hash of the name: members of one archive go to different tasks while there are any.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.mapInPandas(cut, PACKED_SCHEMA).repartition(tasks)


def unpack_archives(archives: DataFrame, suffix: str = ".csv") -> DataFrame:
    """``(archive, member, content)`` for each top-level member ending with ``suffix`` (case-sensitive)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member, method, crc, packed in zip(*batch.columns):
                content = _whole(_Unpacked(member.as_py(), method.as_py(), crc.as_py(), packed.as_buffer()))
                yield pa.RecordBatch.from_arrays([pa.array([archive.as_py()]), pa.array([member.as_py()]), content], ["archive", "member", "content"])

    # Spark copies the bytes of a row several times on their way to a file.
    return packed_members(archives, suffix).mapInArrow(unpack, MEMBER_SCHEMA, profile=whole_executor(archives.sparkSession))


def archived_csv_rows(archives: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Data rows of CSV members: ``(archive, member, linha, cells)``.

    ``labels`` has, for each member suffix to read, the header labels whose cells are
    wanted; ``cells`` holds them in that order, null for a label that a member lacks.
    ``linha`` counts from 1 under the header row.  UTF-8, comma-separated, ``"`` quoting
    (quoted fields may span lines); an empty cell is null.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for row in batch.itertuples():
                wanted = next(own for suffix, own in labels.items() if row.member.endswith(suffix))
                text = io.TextIOWrapper(io.BufferedReader(_Unpacked(row.member, row.method, row.crc, row.packed), _CHUNK), "utf-8-sig", newline="")
                lines = csv.reader(text)
                header = next(lines, [])
                places = [header.index(label) if label in header else None for label in wanted]
                rows = []
                for number, cells in enumerate(lines, start=1):
                    picked = [cells[k] or None if k is not None and k < len(cells) else None for k in places]
                    rows.append((row.archive, row.member, number, picked))
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=["archive", "member", "linha", "cells"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["archive", "member", "linha", "cells"])

    return packed_members(archives, *labels).mapInPandas(parse, CSV_ROW_SCHEMA)


def named_cells(labels: list[tuple[str, str]]) -> list[Column]:
    """Columns of the ``cells`` read for these labels, under the names that go with them."""
    return [F.col("cells")[k].alias(name) for k, (_, name) in enumerate(labels)]
