"""Stored tables: plain Parquet tables, and versioned tables that are replaced
or appended to without readers ever seeing a partial state.

A versioned table is a folder of version folders ``v<number>-<token>``.  A
version is written completely by Spark, whose commit protocol writes the
``_SUCCESS`` marker last; readers take the highest-numbered version that has
it.  A failed write therefore leaves the previous version in force, and
replacing a table with a result computed from itself is safe, because the
old files are never touched (``mode("overwrite")`` would delete them first).
Appends add a new version holding only the new rows; a version may name its
base version, so a read is the union of a chain.  Streams, which append over and
over, fold a long chain into one version.  One writer is assumed.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.sources import fs

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")
_MANIFESTS = "_manifests"
# Versions that a read may have to put together before they are folded into one.
LONGEST_CHAIN = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` (one file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back with the same schema.

    Cuts the lineage (later use never recomputes ``df``) and works for an
    empty result too, where no data file exists to infer a schema from.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(_stored_schema(df, partition_by)).parquet(path)


def _stored_schema(df: DataFrame, partition_by: tuple[str, ...]) -> T.StructType:
    """The schema a written table reads back with: partition columns last."""
    fields = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
    return T.StructType(fields)


def _version_names(spark: SparkSession, root: str) -> list[str]:
    """Names of all version folders, committed or not, the newest first."""
    return sorted(filter(_VERSION.match, fs.list_names(spark, root)), reverse=True)


def _next_number(spark: SparkSession, root: str) -> int:
    return max((int(_VERSION.match(name)[1]) for name in _version_names(spark, root)), default=0) + 1


def _tag_token(tag: str | None) -> str:
    return hashlib.sha256(tag.encode()).hexdigest()[:16] if tag is not None else ""


class VersionedTable:
    """A table under ``root`` whose versions are published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def current_version(self) -> str | None:
        return next(filter(self._committed, _version_names(self.spark, self.root)), None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def _manifest(self, version: str) -> dict:
        text = fs.read_text(self.spark, f"{self.root}/{_MANIFESTS}/{version}.json")
        return json.loads(text) if text else {}

    def _chain(self, version: str) -> list[str]:
        chain = []
        while version:
            chain.append(version)
            version = self._manifest(version).get("base")
        return chain

    def read_version(self, name: str) -> DataFrame:
        """Only the rows written by one version (not its base chain)."""
        schema = self._manifest(name).get("schema")
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(schema))) if schema else self.spark.read
        return reader.parquet(f"{self.root}/{name}")

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        parts = [self.read_version(v) for v in reversed(self._chain(version))]
        return reduce(lambda a, b: a.unionByName(b), parts)

    def pieces(self) -> int:
        """Number of data files that a read opens."""
        return len(self.read().inputFiles())

    def compact(self) -> str:
        """Fold an append chain into one version that holds the same rows in files of the advised size.

        Readers keep the chain they have begun to read, and find the new version once it is complete.
        """
        columns = tuple(self._manifest(self.current_version()).get("partition_by", ()))
        return self.replace(self.read().hint("rebalance", *columns), partition_by=columns)

    def compact_when_long(self) -> None:
        """Compact if a read puts together more than ``LONGEST_CHAIN`` versions."""
        version = self.current_version()
        if version and len(self._chain(version)) > LONGEST_CHAIN:
            self.compact()

    def _write(self, df: DataFrame, base: str | None, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
        # The name ends in a token of the tag, which finds a tagged version by listing the folder.
        name = f"v{_next_number(self.spark, self.root):08d}-{uuid.uuid4().hex[:8]}{_tag_token(tag)}"
        # The manifest (naming the base of an appended version) is written
        # before the data, and read only once the data has committed.
        manifest = json.dumps(
            {"base": base, "tag": tag, "schema": _stored_schema(df, partition_by).json(), "partition_by": partition_by}
        )
        fs.write_text(self.spark, f"{self.root}/{_MANIFESTS}/{name}.json", manifest)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}")
        return name

    def replace(self, df: DataFrame, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
        """Publish ``df`` as the whole new contents; returns the version name."""
        return self._write(df, base=None, tag=tag, partition_by=partition_by)

    def append(self, df: DataFrame, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
        """Publish a version holding the current rows plus ``df``'s rows."""
        return self._write(df, base=self.current_version(), tag=tag, partition_by=partition_by)

    def find_tag(self, tag: str) -> str | None:
        """The committed version written with ``tag`` (e.g. a micro-batch id), if any."""
        token = _tag_token(tag)
        found = (name for name in _version_names(self.spark, self.root) if name.endswith(token))
        return next((name for name in found if self._committed(name) and self._manifest(name).get("tag") == tag), None)

    def append_counted(self, df: DataFrame) -> int:
        """Append ``df`` without de-duplicating; returns the number of rows appended.

        The count is observed while the rows are written, not by a second job.
        """
        observation = Observation("append")
        self.append(df.observe(observation, F.count(F.lit(1)).alias("rows")))
        return int(observation.get["rows"])


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint; a new checkpoint has another."""
    return json.loads(fs.read_text(spark, f"{checkpoint}/metadata") or "{}").get("id", "")


class VersionedTables:
    """Several tables published together: all of a version or none of it.

    Each version folder holds one sub-folder per table and a ``_COMMITTED``
    marker written after every table has been written; readers take the
    newest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        names = _version_names(self.spark, self.root)
        return next((name for name in names if fs.exists(self.spark, f"{self.root}/{name}/_COMMITTED")), None)

    def read(self, table: str) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schemas = json.loads(fs.read_text(self.spark, f"{self.root}/{version}/_COMMITTED") or "{}")
        schema = schemas.get(table) if isinstance(schemas, dict) else None
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(schema))) if schema else self.spark.read
        return reader.parquet(f"{self.root}/{version}/{table}")

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, tuple[str, ...]] | None = None) -> str:
        name = f"v{_next_number(self.spark, self.root):08d}-{uuid.uuid4().hex[:8]}"
        stored = {}
        for table, df in tables.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(table, ())
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.root}/{name}/{table}")
            stored[table] = _stored_schema(df, cols).json()
        # The marker lists every table with the schema it reads back with.
        fs.write_text(self.spark, f"{self.root}/{name}/_COMMITTED", json.dumps(stored))
        return name
