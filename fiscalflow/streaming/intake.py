"""Continuous document intake on Structured Streaming.

Uploads arrive as files in a landing folder.  Each micro-batch runs the same
intake decision as the batch job, against the registry as it stands: the
registry itself (plus the log of uploads that were not registered) decides
what is a duplicate, not a time window, so a hash whose row was deleted may
register again.  Per batch, the outcomes are written and the registered
rows appended to the registry, each tagged with the batch id; a batch
replayed after a failure reuses its written outcome and appends nothing
twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.operators import registry as reg
from fiscalflow.operators.ids import with_row_index
from fiscalflow.operators.documents import Extractor, replay_recorded_reply
from fiscalflow.plans import intake
from fiscalflow.plans.documents import stored_settings_prompt
from fiscalflow.sources.tables import VersionedTable, stream_id

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mime", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("reply", T.StringType()),
    ]
)


class IntakeStore:
    """The registry and the outcome log of a running intake, under one root folder.

    Every batch is extracted with the prompt saved under ``settings_root`` at that time.
    """

    def __init__(self, spark: SparkSession, root: str, settings_root: str | None = None):
        self.spark = spark
        self.settings_root = settings_root
        self.root = root.rstrip("/")
        self.registry = VersionedTable(spark, f"{self.root}/registry")
        self.outcomes = VersionedTable(spark, f"{self.root}/outcomes")

    def initialise(self, stored_registry: DataFrame) -> None:
        """Seed the registry with the stored rows (typed) unless already seeded."""
        if not self.registry.exists():
            self.registry.replace(reg.typed_registry(stored_registry), tag="seed")

    def seen_hashes(self) -> DataFrame | None:
        if not self.outcomes.exists():
            return None
        log = self.outcomes.read()
        return log.filter(F.col("motivo").isin(*intake.SEEN_REASONS)).select("imagem_hash").distinct()

    def next_upload_id(self) -> int:
        """One more than the largest upload id in the log, which outlives any checkpoint."""
        return 1 + (self.outcomes.read().agg(F.max("upload_id")).first()[0] or 0) if self.outcomes.exists() else 1

    def process_batch(self, batch: DataFrame, batch_id: int, extractor: Extractor, extra: tuple[str, ...], stream: str = "") -> None:
        tag = f"batch-{stream}-{batch_id}"
        version = self.outcomes.find_tag(tag)
        if version is None:
            work = f"{self.root}/work/{tag}-{uuid.uuid4().hex[:8]}"
            outcome = intake.decide_intake(
                self.spark, batch, self.registry.read(), extractor, work, seen_hashes=self.seen_hashes(), extra=extra,
                reply_cache=f"{self.root}/reply_cache",
                stored_prompt=self.settings_root and stored_settings_prompt(self.spark, self.settings_root),
            )
            version = self.outcomes.append(outcome.select(*intake.OUTCOME_COLUMNS), tag=tag)
        if self.registry.find_tag(tag) is None:
            written = self.outcomes.read_version(version)
            self.registry.append(intake.registered_rows(written), tag=tag)
        for table in (self.outcomes, self.registry):
            table.compact_when_long()


def start_intake_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    stored_registry: DataFrame,
    extractor: Extractor = replay_recorded_reply,
    extra: tuple[str, ...] = ("reply",),
    files_per_batch: int = 1,
    available_now: bool = True,
    settings_root: str | None = None,
):
    """Start the intake stream over Parquet upload files landing in ``landing``."""
    store = IntakeStore(spark, root, settings_root)
    store.initialise(stored_registry)
    uploads = (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(landing)
    )
    writer = uploads.writeStream.foreachBatch(
        lambda batch, batch_id: store.process_batch(batch, batch_id, extractor, extra, stream_id(spark, checkpoint))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("motivo", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("imagem_hash", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("data_emissao", T.DateType()),
        T.StructField("valor_total", T.DecimalType(18, 2)),
        T.StructField("tipo_despesa", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

def _shape_files(batch: DataFrame, first_id: int) -> DataFrame:
    """Raw files as uploads, numbered from ``first_id`` in path order."""
    shaped = batch.select(
        "path",
        F.lit(None).cast("string").alias("mime"),
        "content",
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("reply"),
    )
    ided = with_row_index(shaped, ["path"], "_pos")
    return ided.select(
        (F.lit(first_id) + F.col("_pos")).cast("long").alias("upload_id"),
        "path", "mime", "content", "arrived_at", "reply",
    )


def start_intake_file_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    stored_registry: DataFrame,
    extractor: Extractor,
    glob: str = "*",
    files_per_batch: int = 100,
    available_now: bool = True,
    settings_root: str | None = None,
):
    """Start the intake stream over raw document files landing in ``landing`` (``binaryFile``).

    The MIME type comes from each file's extension and the arrival time from
    its modification time.
    """
    store = IntakeStore(spark, root, settings_root)
    store.initialise(stored_registry)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .load(landing)
    )
    writer = files.writeStream.foreachBatch(
        lambda batch, batch_id: store.process_batch(_shape_files(batch, store.next_upload_id()), batch_id, extractor, (), stream_id(spark, checkpoint))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def intake_results(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, registry)`` of an intake so far (no outcomes before the first batch)."""
    store = IntakeStore(spark, root)
    if not store.outcomes.exists():
        outcomes = spark.createDataFrame([], OUTCOME_SCHEMA)
    else:
        outcomes = store.outcomes.read().select(*intake.OUTCOME_COLUMNS)
    return outcomes, store.registry.read()
