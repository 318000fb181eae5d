"""Keeping the KPIs current while catalogue rows arrive as Parquet files.

Every KPI stream has the same shape. Structured Streaming reads new files from
the source folder, explodes the genres and maintains the extended
decade-by-genre rollup in its state store: one row of sums and counts per
(decade, genre) pair, however many rows have arrived. Rows count once whatever
their ``loaded_at``, so late rows need no watermark; the state is bounded by
the number of pairs, not by time.

After each micro-batch the complete rollup (a few thousand rows) is handed to
``foreachBatch``, which derives the KPI with the same functions as the batch
jobs and writes it as a new version of the result table (see
``cinekpi.sources.storage``). The checkpoint records which files were read and
the state after each batch, so a stopped job restarted with the same
checkpoint resumes where it stopped: no row is lost or counted twice. A batch
replayed after a failure rewrites the same result, which readers may take.

``stream_latest_records`` keeps the newest version of each film instead; see
its docstring.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinekpi.operators.versions import latest_by_key
from cinekpi.plans import kpis
from cinekpi.plans.rollup import ROLLUP_COLUMNS, mention_measures
from cinekpi.schema import FILM_ID, LOADED_AT, MOVIES_SCHEMA
from cinekpi.sources import storage


def read_catalogue_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files in ``source_dir`` as a stream of catalogue rows."""
    reader = spark.readStream.schema(MOVIES_SCHEMA).option("maxFileAge", storage.ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def rollup_state(rows: DataFrame) -> DataFrame:
    """The extended rollup as a streaming aggregation over arriving rows."""
    first_runtime = F.when(F.col("_first"), F.col("_runtime"))
    return (
        mention_measures(rows)
        .groupBy("decennie", "genres_final")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum("_runtime").alias("runtime_sum"),
            F.count("_runtime").alias("runtime_count"),
            F.sum("_roi").alias("roi_sum"),
            F.count("_roi").alias("roi_count"),
            F.count_if(F.col("_first")).alias("rows"),
            F.sum(first_runtime).alias("row_runtime_sum"),
            F.count(first_runtime).alias("row_runtime_count"),
        )
    )


# KPIs a rollup stream can keep current, each derived from the complete rollup.
ROLLUP_DERIVED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "decade_genre_rollup": lambda r: r.select(*ROLLUP_COLUMNS),
    "runtime_by_decade": kpis.runtime_by_decade_from_rollup,
    "genre_share_all": lambda r: kpis.genre_share_from_rollup(r, None),
    "genre_share": lambda r: kpis.genre_share_from_rollup(r, kpis.GENRE_SHARE_TOP),
    "genre_share_by_decade_all": lambda r: kpis.genre_share_by_decade_from_rollup(r, None),
    "roi_by_genre_all": lambda r: kpis.roi_by_genre_from_rollup(r, None),
}


def run_rollup_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    result_root: str,
    kpi: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``source_dir`` and stop (``availableNow``).

    Run it on a schedule, or replace the trigger by a processing-time one to
    keep it running; either way the checkpoint carries progress across runs.
    """
    derive = ROLLUP_DERIVED[kpi]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            storage.write_batch_version(derive(batch), result_root, batch_id)
        finally:
            batch.unpersist()

    query = (
        rollup_state(read_catalogue_stream(spark, source_dir, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_latest_records(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Upsert arriving rows into a table of the newest version of each film.

    The stream keeps no state. Each micro-batch is reduced to its newest row of
    each film (``latest_by_key``: greatest ``loaded_at``, ties broken by the row's
    values) and added to the table under its batch id. Folding batches together,
    and reading the table, reduce the rows in the same way, so a late row with an
    older ``loaded_at`` never replaces a newer one, and a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        storage.append_batch(_latest(batch), table_root, batch_id, fold=_latest)

    query = (
        read_catalogue_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, FILM_ID, LOADED_AT).select(*MOVIES_SCHEMA.names)


def read_latest_records(spark: SparkSession, table_root: str) -> DataFrame:
    """The upserted table: the newest row of each film over a few folders."""
    paths = storage.batch_folders(table_root)
    if not paths:
        return spark.createDataFrame([], MOVIES_SCHEMA)
    return _latest(spark.read.schema(MOVIES_SCHEMA).parquet(*paths))


def read_stream_result(spark: SparkSession, result_root: str) -> DataFrame:
    """The newest committed result a KPI stream has written."""
    return storage.read_current(spark, result_root)
