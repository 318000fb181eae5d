"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

The table folder holds ``movies.parquet``, ``films_clean.parquet`` and the
other catalogue tables (see ``cinekpi.sources.tables``). Jobs that store
results write under the session's shared folder (``cinekpi.session``), in a
sub-folder fixed by the job and its input, so that running a job again over
the same input supersedes its earlier output instead of mixing with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinekpi.operators.versions import distinct_rows, latest_by_key, version_churn
from cinekpi.plans import approx, catalogues, changes, cleaning, incremental, kpis, profiling, reports
from cinekpi.plans import rollup
from cinekpi.schema import CSV_RECORD_SCHEMA, DECADE, FILM_ID, FILMS_CLEAN_SCHEMA, LOADED_AT
from cinekpi.session import job_dir
from cinekpi.sources import catalogue_csv, storage
from cinekpi.streaming import catalogue_streams, csv_ingest
from cinekpi.sources.tables import read_films_clean, read_movies

# ------------------------------------------------------------ KPI tables


def runtime_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.runtime_by_decade(read_movies(spark, tables_dir))


def genre_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_share(read_movies(spark, tables_dir), kpis.GENRE_SHARE_TOP)


def genre_share_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_share(read_movies(spark, tables_dir), None)


def genre_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_share_by_decade(read_movies(spark, tables_dir), kpis.GENRE_SHARE_BY_DECADE_TOP)


def genre_share_by_decade_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_share_by_decade(read_movies(spark, tables_dir), None)


def roi_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.roi_by_genre(read_movies(spark, tables_dir), kpis.ROI_BY_GENRE_TOP)


def roi_by_genre_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.roi_by_genre(read_movies(spark, tables_dir), None)


def roi_by_genre_min_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.roi_by_genre_min_budget(read_movies(spark, tables_dir))


def runtime_by_decade_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.runtime_by_decade_genre(read_movies(spark, tables_dir), kpis.RUNTIME_BY_DECADE_GENRE_TOP)


def runtime_by_decade_genre_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.runtime_by_decade_genre(read_movies(spark, tables_dir), None)


def runtime_by_decade_genre_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.runtime_by_decade_genre(
        read_films_clean(spark, tables_dir), kpis.RUNTIME_BY_DECADE_GENRE_TOP
    )


def decade_genre_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.decade_genre_rollup(read_movies(spark, tables_dir))


def films_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.films_per_decade(read_movies(spark, tables_dir))


def roi_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.roi_by_decade(read_movies(spark, tables_dir))


def roi_by_decade_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.roi_by_decade_genre(read_movies(spark, tables_dir))


def runtime_by_numeric_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.runtime_by_numeric_decade(read_movies(spark, tables_dir))


def genre_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.genre_frequencies(read_movies(spark, tables_dir))


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_genres(read_movies(spark, tables_dir), 8)


def keep_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.keep_top_genres(read_movies(spark, tables_dir), 6)


def decade_mention_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.decade_mention_totals(read_movies(spark, tables_dir))


# ------------------------------------------------------- building blocks


def select_catalogue_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.select_kpi_columns(read_movies(spark, tables_dir))


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.split_genres(read_movies(spark, tables_dir))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.explode_genres(read_movies(spark, tables_dir))


def drop_missing_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.drop_missing_amounts(read_movies(spark, tables_dir))


def keep_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.keep_positive_amounts(read_movies(spark, tables_dir))


def film_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.film_roi(read_movies(spark, tables_dir))


def decade_to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.decade_to_number(read_movies(spark, tables_dir))


# ---------------------------------------------------------- data quality


def catalogue_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.catalogue_quality_profile(read_movies(spark, tables_dir))


def genre_label_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.genre_label_anomalies(read_movies(spark, tables_dir))


def genre_share_by_normal_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.genre_share_by_normal_form(read_movies(spark, tables_dir))


def decade_label_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.decade_label_anomalies(read_movies(spark, tables_dir))


def repeated_genre_in_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_genre_in_film(read_movies(spark, tables_dir))


def genre_film_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.genre_film_share(read_movies(spark, tables_dir))


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.genre_pairs(read_movies(spark, tables_dir))


def genre_share_by_decade_normal_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.genre_share_by_decade_normal_form(read_movies(spark, tables_dir))


def duplicate_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogues.duplicate_films(read_movies(spark, tables_dir))


# ---------------------------------------------------------- two catalogues


def compare_catalogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement per column; the differing films are stored with both values."""
    version = f"{job_dir(spark, 'compare_catalogues', tables_dir)}/{storage.new_version_name()}"
    films = catalogues.films_side_by_side(read_movies(spark, tables_dir), read_films_clean(spark, tables_dir))
    films.write.parquet(f"{version}/films")
    films = spark.read.parquet(f"{version}/films")
    catalogues.differing_films(films).write.parquet(f"{version}/differing_films")
    return catalogues.agreement_by_column(films)


def build_complete_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged catalogue and its KPI tables; return the catalogue."""
    root = job_dir(spark, "build_complete_catalogue", tables_dir)
    merged = catalogues.complete_catalogue(read_movies(spark, tables_dir), read_films_clean(spark, tables_dir))
    complete = spark.read.parquet(storage.write_version(merged, f"{root}/catalogue"))
    reports.write_kpi_report(spark, complete.withColumnRenamed("decennie_num", DECADE), f"{root}/report")
    return complete


def clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned catalogue and its KPI tables; return the catalogue."""
    root = job_dir(spark, "clean_catalogue", tables_dir)
    path = storage.write_version(cleaning.clean_catalogue(read_movies(spark, tables_dir)), f"{root}/catalogue")
    reports.write_kpi_report(spark, spark.read.parquet(path), f"{root}/report")
    return spark.read.parquet(path)


def merge_duplicate_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue with one row per film, and its KPI tables.

    Returns each film id with the id it was merged into.
    """
    root = job_dir(spark, "merge_duplicate_films", tables_dir)
    movies = read_movies(spark, tables_dir)
    ids = spark.read.parquet(storage.write_version(cleaning.main_ids(movies), f"{root}/ids"))
    merged = spark.read.parquet(storage.write_version(cleaning.merge_films(movies, ids), f"{root}/catalogue"))
    reports.write_kpi_report(spark, merged, f"{root}/report")
    return ids


# ------------------------------------------------------------ KPI changes


def kpi_history_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every KPI as it stood at the end of each month, stored as a table."""
    root = job_dir(spark, "kpi_history_by_month", tables_dir)
    return spark.read.parquet(storage.write_version(changes.kpi_history(read_movies(spark, tables_dir)), root))


def runtime_change_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each genre adds to its decade's change in mean runtime."""
    return changes.runtime_change_by_genre(read_movies(spark, tables_dir))


# ------------------------------------------------------ catalogue versions


def dedupe_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(read_movies(spark, tables_dir))


def write_latest_records(catalogue: DataFrame, root: str) -> DataFrame:
    """Write the latest version of each film as a table clustered by film id.

    Rows are hash-partitioned on ``movie_id`` and sorted within each file, so
    a lookup or a join on the id reads few row groups.
    """
    latest = latest_by_key(catalogue, FILM_ID, LOADED_AT)
    clustered = latest.repartition(FILM_ID).sortWithinPartitions(FILM_ID)
    path = storage.write_version(clustered, root)
    return catalogue.sparkSession.read.parquet(path)


def runtime_by_decade_latest_clean_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-decade runtime of each film's latest version next to the cleaned catalogue."""
    latest = latest_by_key(read_movies(spark, tables_dir), FILM_ID, LOADED_AT)
    return kpis.runtime_by_decade_compare(latest, read_films_clean(spark, tables_dir))


def catalogue_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: deliveries, distinct versions, arrival span and changed columns."""
    return version_churn(read_movies(spark, tables_dir), FILM_ID, LOADED_AT)


def latest_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "latest_film_records", tables_dir)
    return write_latest_records(read_movies(spark, tables_dir), root)


# ---------------------------------------------------------------- reports


def film_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPI tables over the merged catalogue; returns the manifest."""
    root = job_dir(spark, "film_kpi_report", tables_dir)
    return reports.write_kpi_report(spark, read_movies(spark, tables_dir), root)


def film_kpi_report_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPI tables over the cleaned catalogue (numeric decades)."""
    root = job_dir(spark, "film_kpi_report_clean", tables_dir)
    return reports.write_kpi_report(spark, read_films_clean(spark, tables_dir), root)


def film_kpi_report_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPI tables over the latest version of each film."""
    root = job_dir(spark, "film_kpi_report_latest", tables_dir)
    latest = write_latest_records(read_movies(spark, tables_dir), f"{root}/latest_catalogue")
    return reports.write_kpi_report(spark, latest, f"{root}/report")


def write_kpi_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every genre's share as a table and return it as read back."""
    root = job_dir(spark, "write_kpi_result", tables_dir)
    result = kpis.genre_share(read_movies(spark, tables_dir), None)
    return spark.read.parquet(storage.write_version(result, root))


# -------------------------------------------------------- approximations


def approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_genres(read_movies(spark, tables_dir), 10)


def approx_genre_share_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_genre_share_all(read_movies(spark, tables_dir))


def approx_distinct_films_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_films_by_genre(read_movies(spark, tables_dir))


# ------------------------------------------------------ CSV export folders


def export_catalogue_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as one CSV file; return its rows as read back."""
    root = job_dir(spark, "export_catalogue_csv", tables_dir)
    rows = read_movies(spark, tables_dir).select(*CSV_RECORD_SCHEMA.names)
    path = catalogue_csv.write_single_csv(rows, root, f"catalogue-{storage.new_version_name()}.csv")
    return catalogue_csv.read_catalogue_csv(spark, storage.literal_path(path))


def read_catalogue_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """The typed catalogue from a folder of CSV export files."""
    return catalogue_csv.read_catalogue_csv(spark, export_dir)


def convert_catalogue_export(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """Parse the export once into a Parquet table; return the stored rows.

    Later KPI runs read the columns they need instead of re-parsing the text.
    """
    path = storage.write_version(catalogue_csv.read_catalogue_csv(spark, export_dir), root)
    return spark.read.parquet(path)


def validate_catalogue_export(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """Write valid records as a catalogue table and bad ones to a quarantine.

    The export is parsed once into a checked table (every record with its
    file, start line, text and problem); both outputs come from it.
    The quarantine is written last, so a run is complete once it is committed.
    Returns the quarantine.
    """
    version = f"{root.rstrip('/')}/{storage.new_version_name()}"
    catalogue_csv.check_records(spark, export_dir).write.parquet(f"{version}/checked")
    checked = spark.read.parquet(f"{version}/checked")
    catalogue_csv.valid_records(checked).write.parquet(f"{version}/catalogue")
    catalogue_csv.bad_records(checked).write.parquet(f"{version}/quarantine")
    return spark.read.parquet(f"{version}/quarantine")


def report_from_catalogue_export(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """The five KPI tables straight from the CSV export, parsed in one pass."""
    return reports.write_kpi_report(spark, catalogue_csv.read_catalogue_csv(spark, export_dir), root)


def refresh_catalogue_from_exports(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """One current record per film from dated deliveries, and the KPIs over it.

    A film's last valid record counts, by file name and then line. Each run
    writes a new version folder with ``checked`` (every record), ``quarantine``
    (bad ones), ``catalogue`` and ``report`` (the five KPI tables). It is
    complete once the report's manifest is committed, so a stopped run is
    simply run again. Returns the catalogue.
    """
    version = f"{root.rstrip('/')}/{storage.new_version_name()}"
    catalogue_csv.check_records(spark, export_dir, id_required=True).write.parquet(f"{version}/checked")
    checked = spark.read.parquet(f"{version}/checked")
    catalogue_csv.bad_records(checked).write.parquet(f"{version}/quarantine")
    catalogue_csv.current_records(checked).write.parquet(f"{version}/catalogue")
    catalogue = spark.read.parquet(f"{version}/catalogue")
    reports.write_kpi_report(spark, catalogue, f"{version}/report")
    return catalogue


def report_delivery_changes(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """What each dated delivery brought in new, changed and bad records.

    A run stores ``checked`` (every record), ``films`` (each delivered film beside
    its earlier values) and ``changed_films`` (those that differ, with old and
    new values) in a new version folder.
    """
    version = f"{root.rstrip('/')}/{storage.new_version_name()}"
    catalogue_csv.check_records(spark, export_dir, id_required=True).write.parquet(f"{version}/checked")
    checked = spark.read.parquet(f"{version}/checked")
    changes.delivered_films(checked).write.parquet(f"{version}/films")
    films = spark.read.parquet(f"{version}/films")
    films.where("before is not null and not (before <=> now)").write.parquet(f"{version}/changed_films")
    return changes.delivery_changes(catalogue_csv.list_files(spark, export_dir), checked, films)


def convert_clean_catalogue_export(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """The cleaned catalogue, one record per line in files of any size, as a table."""
    rows = catalogue_csv.read_single_line_csv(spark, export_dir, FILMS_CLEAN_SCHEMA)
    return spark.read.parquet(storage.write_version(rows, root))


# ------------------------------------------------ arriving catalogue rows


def keep_kpi_current(spark: SparkSession, source_dir: str, root: str, kpi: str, files_per_batch: int | None = None) -> DataFrame:
    """Fold newly arrived catalogue files into the KPI's stream; return the result."""
    catalogue_streams.run_rollup_stream(
        spark, source_dir, f"{root}/checkpoint", f"{root}/result", kpi, files_per_batch=files_per_batch
    )
    return catalogue_streams.read_stream_result(spark, f"{root}/result")


def keep_latest_records_current(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert newly arrived rows into the latest-version table; return the table."""
    catalogue_streams.stream_latest_records(
        spark, source_dir, f"{root}/checkpoint", f"{root}/table", files_per_batch=files_per_batch
    )
    return catalogue_streams.read_latest_records(spark, f"{root}/table")


def ingest_catalogue_export(spark: SparkSession, watch_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Append newly arrived export files' records; return all ingested records."""
    csv_ingest.ingest_catalogue_csv(spark, watch_dir, f"{root}/checkpoint", f"{root}/table", files_per_batch=files_per_batch)
    return csv_ingest.read_ingested(spark, f"{root}/table")


def refresh_rollup_table(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Add rows of newly arrived files to the stored rollup; return it."""
    return incremental.refresh_rollup(spark, source_dir, root)
