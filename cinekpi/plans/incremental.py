"""Refreshing the stored decade-by-genre rollup in scheduled batch runs.

The catalogue grows by new Parquet files. Each run lists the source folder,
reads only the files that no committed run has counted yet, aggregates them
and adds the result to the stored rollup. Rows count once whatever their
``loaded_at``, so late rows in a new file are simply counted in that run.

A run writes the merged rollup first and then commits by adding the names of its
files, with the rollup they belong to, to a list. A run stopped part way has
added no names, so the next run starts again from the last committed one: nothing
is added twice and nothing is lost. The list only grows by new names; older ones
are folded together now and then, so reading it opens few folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinekpi.plans.rollup import ROLLUP_COLUMNS, decade_genre_rollup, merge_rollups
from cinekpi.schema import MOVIES_SCHEMA
from cinekpi.sources import storage

COUNTED_SCHEMA = "path string, run long, rollup string"


def refresh_rollup(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Add the rows of not yet counted files to the stored rollup; return it.

    Only the names of new files reach the driver.
    """
    counted_root = f"{root.rstrip('/')}/counted_files"
    folders = storage.batch_folders(counted_root)
    files = spark.read.format("binaryFile").load(source_dir).select("path")
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], COUNTED_SCHEMA)
    newest = spark.read.schema(COUNTED_SCHEMA).parquet(folders[0]).orderBy("run", ascending=False).first() if folders else None
    new_files = [r.path for r in files.join(counted, "path", "left_anti").collect()]
    if not new_files:
        if newest:
            return spark.read.parquet(newest.rollup).select(*ROLLUP_COLUMNS)
        return spark.createDataFrame([], decade_genre_rollup_schema(spark))
    delta = decade_genre_rollup(spark.read.schema(MOVIES_SCHEMA).parquet(*map(storage.literal_path, new_files)))
    stacked = spark.read.parquet(newest.rollup).unionByName(delta) if newest else delta
    rollup = storage.write_version(merge_rollups(stacked), f"{root.rstrip('/')}/rollup")
    run = newest.run + 1 if newest else 0
    added = spark.createDataFrame([(f, run, rollup) for f in new_files], COUNTED_SCHEMA).coalesce(1)
    storage.append_batch(added, counted_root, run, fold=lambda names: names.coalesce(1))
    return spark.read.parquet(rollup).select(*ROLLUP_COLUMNS)


def decade_genre_rollup_schema(spark: SparkSession):
    return decade_genre_rollup(spark.createDataFrame([], MOVIES_SCHEMA)).schema
