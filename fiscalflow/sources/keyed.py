"""A stored table with one row per key, into which batches are merged.

The table lies in parts, and a function of the key says which part a row is in.
A merge rewrites only the parts in which a row is new or replaced; all others
stay the files they are. What belongs to the table is written in a manifest,
which names the folder of every part. It is published last and under a new
number, so readers see the table before a merge or after it, never between, and
a merge that fails leaves the table as it was. One writer is assumed; a second
one that publishes the same number fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.sources import fs
from fiscalflow.sources.tables import stage

PART = "_part"
_MANIFEST = re.compile(r"^(\d{8})\.json$")


@dataclass(frozen=True)
class Merged:
    """Rows of a merged batch by what became of them, and the rows stored afterwards."""

    new: int
    replaced: int
    ignored: int
    stored: int


class KeyedTable:
    """The table under ``root``, keyed by the column ``key``; rows with a later ``order`` replace earlier ones.

    ``part`` turns the key into a short text of letters and digits. It must spread
    large tables over many parts, and should put keys that arrive together into few.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: str, part: Callable[[Column], Column]):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.order, self.part = key, order, part

    def _manifest(self) -> dict:
        numbers = [name for name in fs.list_names(self.spark, f"{self.root}/_manifests") if _MANIFEST.match(name)]
        if not numbers:
            return {"number": 0, "parts": {}, "rows": 0, "schema": None}
        return json.loads(fs.read_text(self.spark, f"{self.root}/_manifests/{max(numbers)}"))

    def version(self) -> int:
        """Number of the newest version; 0 before the first merge."""
        return self._manifest()["number"]

    def _publish(self, manifest: dict) -> None:
        name = f"{manifest['number']:08d}.json"
        hidden, target = f"{self.root}/_manifests/.{name}.{uuid.uuid4().hex[:8]}", f"{self.root}/_manifests/{name}"
        fs.write_text(self.spark, hidden, json.dumps(manifest))
        if fs.exists(self.spark, target) or not fs.rename(self.spark, hidden, target):
            raise RuntimeError(f"another writer has published {target}")

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"nothing has been merged into {self.root} yet")
        return self._read(manifest, manifest["parts"])

    def _read(self, manifest: dict, parts) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(manifest["schema"]))
        folders = [f"{self.root}/{manifest['parts'][part]}" for part in sorted(parts)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame) -> Merged:
        """Merge ``batch``, which has each key once, and tell what became of its rows.

        A row is new if its key isn't stored, and replaces the stored one if its ``order``
        is later; any order is later than none. Otherwise the stored row stays. A batch
        that changes nothing writes no version.
        """
        manifest = self._manifest()
        schema = manifest["schema"] or batch.schema.json()
        batch = batch.select(*T.StructType.fromJson(json.loads(schema)).names).withColumn(PART, self.part(F.col(self.key)))
        touched = {row[PART] for row in batch.select(PART).distinct().collect()} & set(manifest["parts"])
        stored = self._read(manifest | {"schema": schema}, touched)
        known = stored.select(self.key, F.struct(self.order).alias("_known"))
        # An absent key has no struct; a stored row without an order has one that holds null.
        later = F.when(F.col("_known").isNull(), "new").when(F.struct(self.order) > F.col("_known"), "replaced").otherwise("ignored")
        name = f"{manifest['number'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        decided = stage(batch.join(known, self.key, "left").withColumn("_change", later).drop("_known"), f"{self.root}/_merging/{name}")
        counts = {(row[PART], row["_change"]): row["count"] for row in decided.groupBy(PART, "_change").count().collect()}
        total = {change: sum(n for (_, own), n in counts.items() if own == change) for change in ("new", "replaced", "ignored")}
        changed = {part for part, change in counts if change != "ignored"}
        if changed:
            winners = decided.where("_change <> 'ignored'").drop("_change")
            kept = self._read(manifest | {"schema": schema}, changed & touched).withColumn(PART, self.part(F.col(self.key)))
            rows = kept.join(winners.select(self.key), self.key, "left_anti").unionByName(winners)
            # Parts come out in files of the advised size, however large or many they are.
            rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.root}/{name}")
            parts = manifest["parts"] | {part: f"{name}/{PART}={part}" for part in changed}
            number = manifest["number"] + 1
            self._publish({"number": number, "parts": parts, "rows": manifest["rows"] + total["new"], "schema": schema})
        return Merged(**total, stored=manifest["rows"] + total["new"])
