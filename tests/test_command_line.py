"""Jobs started from the command line on a folder of CSV exports."""

from __future__ import annotations

from cinekpi.__main__ import available_jobs, run_job
from cinekpi.plans import kpis
from cinekpi.plans.reports import read_report_table
from cinekpi.schema import CSV_RECORD_SCHEMA
from cinekpi.sources.catalogue_csv import write_single_csv
from tests.compare import assert_same_rows


def test_report_from_exports_equals_the_kpis(spark, small_tables, scratch_dir):
    assert {"genre_share", "read_catalogue_export", "refresh_catalogue_from_exports"} <= set(available_jobs())
    movies = spark.read.parquet(f"{small_tables}/movies.parquet").select(*CSV_RECORD_SCHEMA.names)
    write_single_csv(movies, f"{scratch_dir}/parts", "films.csv")
    run_job(spark, "report_from_catalogue_export", f"{scratch_dir}/parts/films.csv", f"{scratch_dir}/out")
    catalogue = run_job(spark, "read_catalogue_export", f"{scratch_dir}/parts/films.csv")
    expected = {
        "runtime_by_decade": kpis.runtime_by_decade(catalogue),
        "genre_share": kpis.genre_share(catalogue, kpis.GENRE_SHARE_TOP),
        "genre_share_by_decade": kpis.genre_share_by_decade(catalogue, kpis.GENRE_SHARE_BY_DECADE_TOP),
        "roi_by_genre": kpis.roi_by_genre(catalogue, kpis.ROI_BY_GENRE_TOP),
        "runtime_by_decade_genre": kpis.runtime_by_decade_genre(catalogue, kpis.RUNTIME_BY_DECADE_GENRE_TOP),
    }
    for name, table in expected.items():
        assert_same_rows(read_report_table(spark, f"{scratch_dir}/out", name).collect(), table.collect())
