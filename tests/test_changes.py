"""Cleaning, merging and change reports on small catalogues worked out by hand.

All films are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from cinekpi import jobs
from cinekpi.operators.components import smallest_linked
from cinekpi.plans import changes, cleaning
from cinekpi.schema import MOVIES_SCHEMA
from tests.compare import assert_same_rows

NAN = float("nan")
JANUARY, FEBRUARY, APRIL = datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1), datetime(2024, 4, 2)


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_linked_ids_find_their_smallest(spark, shape):
    rng = random.Random(shape)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "star": [(i, 99) for i in range(60)],
        "random": [(rng.randrange(80), rng.randrange(80)) for _ in range(60)],
    }[shape]
    group = list(range(100))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    found = {r.id: r.main for r in smallest_linked(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: g for i, g in enumerate(group) if g != i}


def test_cleaned_labels_and_ties(spark):
    rows = [
        (1, " A\n", " 1990.0", NAN, "drama, Drama ,,COMEDY", 1.0, None, APRIL),
        (1, None, "1990s", 80.0, "Comedy", NAN, 2.0, JANUARY),
        (2, "", "'90s", 70.0, " ,", 0.0, 5.0, JANUARY),
        (2, None, None, NAN, None, 3.0, NAN, JANUARY),
        (3, "C", "1980s", None, "Drama,Comedy", None, None, JANUARY),
    ]
    cleaned = cleaning.clean_catalogue(spark.createDataFrame(rows, MOVIES_SCHEMA))
    want = [
        (1, "A", 1990, None, "Drama,Comedy", 1.0, None),
        (2, None, None, 70.0, None, 3.0, 5.0),
        (3, "C", 1980, None, "Drama,Comedy", None, None),
    ]
    assert_same_rows(cleaned.collect(), want)
    again = spark.createDataFrame([(*r[:2], str(r[2]) if r[2] else None, *r[3:], APRIL) for r in want], MOVIES_SCHEMA)
    assert_same_rows(cleaning.clean_catalogue(again).collect(), want)


def test_cleaning_moves_each_film_once(spark):
    genres = ["Drama, Comedy", "Drama,comedy,Drama", None, "", " , ", "Comedy,drama, DRAMA,Comedy", "Drama"]
    rows = [(i, "A", "1990", 90.0, g, None, None, JANUARY) for i, g in enumerate(genres)]
    cleaned = cleaning.clean_catalogue(spark.createDataFrame(rows + rows, MOVIES_SCHEMA))
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    want = ["Drama,Comedy", "Drama,Comedy", None, None, None, "Comedy,Drama", "Drama"]
    assert {r.film_id: r.genres_final for r in cleaned.collect()} == dict(enumerate(want))


def test_merged_films_keep_the_newest_row(spark):
    rows = [
        (5, "One  Film", "1990", 90.0, None, None, None, JANUARY),
        (3, "one film ", "1990.0", 90.0, None, None, None, APRIL),
        (3, "Other", "1990", 80.0, None, None, None, JANUARY),
        (9, "OTHER", "1990", 80.0, "Drama", None, None, datetime(2025, 1, 1)),
        (4, "one film", "1990", 0.0, None, None, None, APRIL),
    ]
    movies = spark.createDataFrame(rows, MOVIES_SCHEMA)
    ids = cleaning.main_ids(movies)
    assert_same_rows(ids.collect(), [(3, 3, 3), (5, 3, 3), (9, 3, 3), (4, 4, 1)])
    assert_same_rows(cleaning.merge_films(movies, ids).collect(), [(3, *rows[3][1:]), rows[4]])


def test_history_keeps_earlier_months(spark):
    rows = [
        (1, None, "1990", 100.0, "Drama", 1.0, 2.0, JANUARY),
        (1, None, "1990", 60.0, "Drama", 1.0, 4.0, APRIL),
        (2, None, "1990", 80.0, "Drama", None, None, FEBRUARY),
    ]
    found = changes.kpi_history(spark.createDataFrame(rows, MOVIES_SCHEMA)).where("kpi in ('runtime_by_decade', 'roi_by_genre_all')")
    assert sorted((str(r.month), r.kpi[:3], r.value) for r in found.collect()) == [
        ("2024-01-01", "roi", 1.0), ("2024-01-01", "run", 100.0), ("2024-02-01", "roi", 1.0),
        ("2024-02-01", "run", 90.0), ("2024-04-01", "roi", 3.0), ("2024-04-01", "run", 70.0),
    ]


def test_delivery_report_counts_films_once(spark, tmp_path):
    header = "movie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n"
    files = {
        "2024-01 a+b.csv": "1,A,1990,95,Drama,1,2\n1,A,1990,96,Drama,1,2\n2,B,,,,,\nx,C,,,,,\n",
        "2024-02 é%.csv": "1,A,1990,96.0,Drama,1,2\n2,B,1990,,,,\n3,C,,,,,\n4,D\n",
        "2024-03.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(header + text)
    (tmp_path / "2024-04.csv").write_text("")
    report = jobs.report_delivery_changes(spark, str(tmp_path), str(tmp_path.parent / "out"))
    assert_same_rows(
        report.collect(),
        [("2024-01 a+b.csv", 4, 1, 2, 0, 0), ("2024-02 é%.csv", 4, 1, 1, 1, 1), ("2024-03.csv", 0, 0, 0, 0, 0), ("2024-04.csv", 0, 0, 0, 0, 0)],
    )
