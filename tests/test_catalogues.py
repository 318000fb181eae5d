"""Merging, comparing and pairing jobs on small catalogues worked out by hand."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cinekpi import jobs
from cinekpi.plans import approx, catalogues, profiling
from cinekpi.schema import CSV_RECORD_SCHEMA, FILMS_CLEAN_SCHEMA, MOVIES_SCHEMA
from tests.compare import assert_same_rows

NAN = float("nan")
OLD, NEW = datetime(2024, 1, 1), datetime(2025, 1, 1)
# Films made up for the test.
MOVIES = [
    (1, "Un  Film", "1990.0", 100.0, "Drama,drama,Drama", 10.0, 0.0, OLD),
    (1, "un film ", " 1990", NAN, "Drama,Comedy", 0.0, 30.0, NEW),
    (1, "un film ", " 1990", NAN, "Drama,Comedy", 0.0, 30.0, NEW),
    (2, "UN FILM", "1990", 80.0, "", 5.0, None, OLD),
    (3, None, "1990s", None, None, None, None, OLD),
]
CLEAN = [(1, "un film ", 1990, 95.0, "Drama", 7.0, 30.0), (4, "Quatre", 2000, 70.0, "Action", 1.0, 0.0)]


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(MOVIES, MOVIES_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(CLEAN, FILMS_CLEAN_SCHEMA).withColumnRenamed("film_id", "movie_id")


def test_complete_catalogue_fills_each_column_on_its_own(movies, clean):
    assert_same_rows(
        catalogues.complete_catalogue(movies, clean).collect(),
        [
            (1, "un film ", 1990.0, 100.0, "Drama,Comedy", 10.0, 30.0),
            (2, "UN FILM", 1990.0, 80.0, None, 5.0, None),
            (3, None, None, None, None, None, None),
            (4, "Quatre", 2000.0, 70.0, "Action", 1.0, None),
        ],
    )


def test_agreement_counts_each_common_film_once(movies, clean):
    films = catalogues.films_side_by_side(movies, clean)
    assert_same_rows(
        catalogues.agreement_by_column(films).collect(),
        [
            ("movie_id", 1, 0, 2, 1, 0),
            ("title", 1, 0, 0, 0, 0),
            ("decennie", 1, 0, 0, 0, 0),
            ("runtime_final", 0, 0, 0, 1, 0),
            ("genres_final", 0, 1, 0, 0, 0),
            ("budget_tmdb", 0, 1, 0, 0, 0),
            ("revenue_tmdb", 1, 0, 0, 0, 0),
        ],
    )
    assert [r.movie_id for r in catalogues.differing_films(films).collect()] == [1]


def test_duplicate_films_ignore_case_and_spacing(movies):
    assert_same_rows(
        catalogues.duplicate_films(movies).collect(), [("un film", 1990.0, 1, 2), ("un film", 1990.0, 2, 2)]
    )


def test_only_titles_of_several_ids_are_grouped(spark):
    rows = [(i, f"Film {i}", "1990") for i in range(50)]
    rows += [(60, "Zero", "0"), (61, "ZERO ", "-0"), (61, "zero", "0.0"), (61, "zero", "0.0"), (62, "zero", "1990")]
    rows += [(70, None, "1990"), (71, None, "1990"), (72, " \n", "1990"), (73, "", "1990"), (74, "A", None), (75, "A", "old")]
    found = catalogues.duplicate_films(spark.createDataFrame(rows, "movie_id long, title string, decennie string"))
    assert_same_rows(found.collect(), [("zero", 0.0, 60, 2), ("zero", 0.0, 61, 2)])
    # Only the four rows titled "zero" in decade 0 are left to group.
    assert spark.read.parquet(*found.inputFiles()).count() == 4


def test_genre_pairs_count_each_row_once(movies):
    # Four rows have genres: Drama in three, Comedy in two, drama in one.
    assert_same_rows(
        profiling.genre_pairs(movies).collect(),
        [("Comedy", "Drama", 2, 2 * 4 / (2 * 3)), ("Drama", "drama", 1, 1 * 4 / (3 * 1))],
    )


def test_decade_shares_by_normal_form(movies):
    assert_same_rows(
        profiling.genre_share_by_decade_normal_form(movies).collect(),
        [
            ("1990.0", "drama", 3, 3, 100.0, 2, 1),
            (" 1990", "drama", 2, 4, 50.0, 1, 0),
            (" 1990", "comedy", 2, 4, 50.0, 1, 0),
            ("1990", "", 1, 1, 100.0, 1, 0),
        ],
    )


@pytest.mark.parametrize("job", [profiling.genre_film_share, profiling.genre_pairs, approx.approx_genre_share_all])
def test_genre_jobs_read_each_row_once(spark, small_tables, job):
    movies = spark.read.parquet(f"{small_tables}/movies.parquet")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(genres):
        read.add(1)
        return genres

    job(movies.withColumn("genres_final", seen.asNondeterministic()("genres_final"))).collect()
    assert 0 < read.value <= movies.count()


def test_quality_profile_reads_one_column_at_a_time(spark, small_tables):
    result = profiling.catalogue_quality_profile(spark.read.parquet(f"{small_tables}/movies.parquet"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    columns = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "Expand" not in plan and len(columns) == 8 and all("," not in c for c in columns)


def test_exported_file_reads_back_exactly(spark, tmp_path):
    rows = [(1, ' a "b", \\\n\nç\r', " 1990", 1.5, "Drama, ", NAN, 1e7), (1, "", "NA", None, '"', 0.0, -1.0)]
    table = spark.createDataFrame([(*r, OLD) for r in rows], MOVIES_SCHEMA)
    table.write.parquet(str(tmp_path / "movies.parquet"))
    back = jobs.export_catalogue_csv(spark, str(tmp_path))
    assert back.schema.names == CSV_RECORD_SCHEMA.names
    assert_same_rows(back.collect(), [(*rows[0][:5], None, 1e7), (1, None, None, None, '"', 0.0, -1.0)])
