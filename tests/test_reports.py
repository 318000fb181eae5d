"""The KPI report writes five whole tables, and a stopped run is never read."""

from __future__ import annotations

import os

import pytest

from cinekpi import jobs
from cinekpi.plans import kpis, reports
from cinekpi.sources import storage
from cinekpi.sources.tables import read_movies
from tests.compare import assert_same_rows

SINGLE = {
    "runtime_by_decade": jobs.runtime_by_decade,
    "genre_share": jobs.genre_share,
    "genre_share_by_decade": jobs.genre_share_by_decade,
    "roi_by_genre": jobs.roi_by_genre,
    "runtime_by_decade_genre": jobs.runtime_by_decade_genre,
}


@pytest.fixture()
def report_root(scratch_dir):
    return os.path.join(scratch_dir, "report")


def test_written_tables_equal_the_queries(spark, tables, report_root):
    manifest = reports.write_kpi_report(spark, read_movies(spark, tables), report_root)
    counts = {r.kpi: r.rows for r in manifest.collect()}
    assert list(counts) == list(SINGLE)
    for name, job in SINGLE.items():
        written = reports.read_report_table(spark, report_root, name)
        expected = job(spark, tables).collect()
        assert counts[name] == len(expected)
        assert_same_rows(written.collect(), expected)


def test_stopped_run_is_never_current(spark, small_tables, report_root):
    movies = read_movies(spark, small_tables)
    reports.write_kpi_report(spark, movies, report_root)
    first = reports.current_report(report_root)
    # A run that stopped after two tables: no manifest was committed.
    stopped = f"{report_root}/{storage.new_version_name()}"
    kpis.runtime_by_decade(movies).write.parquet(f"{stopped}/runtime_by_decade")
    kpis.genre_share(movies).write.parquet(f"{stopped}/genre_share")
    assert reports.current_report(report_root) == first
    reports.write_kpi_report(spark, movies, report_root)
    current = reports.current_report(report_root)
    assert current not in (first, stopped)
    tables = sorted(n for n in os.listdir(current) if not n.startswith(("_", ".")))
    assert tables == sorted([*SINGLE, reports.MANIFEST])


def test_clean_catalogue_report_has_numeric_decades(spark, tables):
    manifest = jobs.film_kpi_report_clean(spark, tables).collect()
    assert len(manifest) == 5
    clean = jobs.runtime_by_decade_genre_clean(spark, tables).collect()
    assert {r.rows for r in manifest if r.kpi == "runtime_by_decade_genre"} == {len(clean)}
    assert all(r.decennie_num == float(r.decennie) for r in clean)


def test_latest_report_counts_each_film_once(spark, tables):
    manifest = {r.kpi: r.rows for r in jobs.film_kpi_report_latest(spark, tables).collect()}
    latest = jobs.latest_film_records(spark, tables)
    assert latest.count() == latest.select("movie_id").distinct().count()
    assert manifest["runtime_by_decade"] == kpis.runtime_by_decade(latest).count()
