"""Reading the catalogue's Parquet tables from a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Reads are lazy: Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinekpi.schema import FILM_ID

MOVIES = "movies"
FILMS_CLEAN = "films_clean"
CATALOGUE_LINES = "catalogue_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged catalogue, one row per film version."""
    return read_table(spark, tables_dir, MOVIES)


def read_films_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalogue, its id renamed to the catalogue's ``movie_id``."""
    return read_table(spark, tables_dir, FILMS_CLEAN).withColumnRenamed("film_id", FILM_ID)
