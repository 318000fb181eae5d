"""Spark session settings and the shared working folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cinekpi.outputDir"
#: Whether Spark drops the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "cinekpi", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the catalogue jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew handling splits an oversized shuffle partition.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    A local session without one gets a fresh private folder, which is also
    registered as its checkpoint folder. A cluster session without one is an
    error: a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cinekpi-")
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let executors drop the shuffle files of each query as soon as it ends.

    For queries whose results are stored or collected, so that nothing reads the
    files again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results read by several branches of one plan,
    so the large input behind them is scanned once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    with short_lived_shuffles(spark):
        # A plan of its own: ``df`` may run again, and keeps its files if it has any.
        return df.select("*").checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a compressed table in the shared folder.

    For results that grow with the input: a table takes a fraction of a checkpoint's
    disk, and later queries read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored/{uuid.uuid4().hex}"
    with short_lived_shuffles(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so a rerun finds its state."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cinekpi/{job}/{digest}"
