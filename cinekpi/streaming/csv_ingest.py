"""Ingesting catalogue CSV exports as they land in a folder.

The stream watches the folder with Spark's ``binaryFile`` source, selecting
only each new file's path, so the file source's checkpointed log decides which
files are new. Each micro-batch parses its files with the batch reader
(``read_catalogue_csv``: per-file headers, missing tokens, strict numbers)
and appends the records under the batch's id. A stopped job restarted with the
same checkpoint skips the files already committed; a batch replayed after a
failure writes the same records again under the same id, and the reader keeps
one copy per batch id, so every record counts exactly once. Batches are folded
into ever larger folders, so a read opens few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinekpi.schema import CSV_RECORD_SCHEMA
from cinekpi.sources import storage
from cinekpi.sources.catalogue_csv import read_catalogue_csv

# The fixed schema of Spark's binaryFile source; only ``path`` is selected, so
# file contents are never read by the stream itself.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_catalogue_csv(
    spark: SparkSession,
    watch_dir: str,
    checkpoint: str,
    table_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Append the records of every export file now in ``watch_dir``, then stop."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFileAge", storage.ANY_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    new_files = reader.load(watch_dir).select("path")

    def append(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(storage.literal_path(r.path) for r in batch.collect())
        if paths:
            storage.append_batch(read_catalogue_csv(spark, paths), table_root, batch_id)

    query = (
        new_files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """Every record ingested so far, one copy per micro-batch."""
    paths = storage.batch_folders(table_root)
    if not paths:
        return spark.createDataFrame([], CSV_RECORD_SCHEMA)
    return spark.read.schema(CSV_RECORD_SCHEMA).parquet(*paths)
