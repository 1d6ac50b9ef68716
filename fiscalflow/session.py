"""Session settings and the shared folder that jobs write to.

Written tables, checkpoints and exported files live under the folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the session; only
when it is unset on a local master (tests, a laptop) is a fresh folder made
and registered, so that a cluster job never falls back to machine-local disk.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.resource import ResourceProfile, ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import SparkSession

from fiscalflow.sources import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on for its plans; applied with ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Small Arrow batches: document bytes can be large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library's plans assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (web UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fiscalflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When unset on a local master, a new folder is created and registered as
    the checkpoint directory.  On a cluster an unset value is an error.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return str(value).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="fiscalflow-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Jobs that run Python on executors (reply parsing, extractors, archive and
    workbook readers) call this once per Spark application: the package is
    zipped in memory, written to the shared folder and added with
    ``addPyFile``, so executors fetch it from shared storage.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{shared_dir(spark)}/pyfiles/fiscalflow-{uuid.uuid4().hex[:12]}.zip"
    fs.write_bytes(spark, target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def whole_executor(spark: SparkSession) -> ResourceProfile | None:
    """Task needs that give an executor one task at a time, for rows that take a good part of its memory.

    None where tasks cannot have needs of their own (a local master) or the executors' cores are not known.
    """
    master, cores = spark.sparkContext.master, spark.sparkContext.getConf().get("spark.executor.cores")
    if master.startswith("local-cluster["):
        cores = cores or master.split(",")[1]
    elif master.startswith("local"):
        return None
    return ResourceProfileBuilder().require(TaskResourceRequests().cpus(int(cores))).build if cores else None


ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def cap_arrow_batches(spark: SparkSession, rows: int) -> None:
    """Lower the Arrow batch size to at most ``rows`` (never raise it).

    Jobs that hand whole documents to Python call this so one batch of bytes
    stays small whatever the partition size.
    """
    current = int(spark.conf.get(ARROW_BATCH_CONF, "10000"))
    if current <= 0 or current > rows:
        spark.conf.set(ARROW_BATCH_CONF, str(rows))
