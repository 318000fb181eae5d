"""Version churn per film on hand-built catalogue rows."""

from __future__ import annotations

import datetime as dt

from cinekpi.operators.versions import latest_by_key, version_churn
from tests.compare import assert_same_rows

SCHEMA = (
    "movie_id bigint, title string, decennie string, runtime_final double, genres_final string, "
    "budget_tmdb double, revenue_tmdb double, loaded_at timestamp"
)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_version_churn_counts_versions_and_changed_columns(spark):
    nan = float("nan")
    rows = [
        # Film 1: delivered twice unchanged, then its runtime and genres change.
        (1, "A", "1990", 100.0, "Drama", 10.0, nan, at(1)),
        (1, "A", "1990", 100.0, "Drama", 10.0, nan, at(1)),
        (1, "A", "1990", 110.0, "Drama,Comedy", 10.0, nan, at(5)),
        # Film 2: a budget goes from null to a number; NaN revenue stays NaN.
        (2, None, "2000", None, None, None, nan, at(2)),
        (2, None, "2000", None, None, 5.0, nan, at(3)),
        # Film 3: one delivery.
        (3, "C", None, 90.0, "Action", 1.0, 2.0, at(4)),
        # Film 4: same content re-delivered later; not a new version.
        (4, "D", "2010", 80.0, "Horror", 1.0, 1.0, at(1)),
        (4, "D", "2010", 80.0, "Horror", 1.0, 1.0, at(9)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = version_churn(df, "movie_id", "loaded_at").collect()
    expected = [
        (1, 3, 2, at(1), at(5), ["runtime_final", "genres_final"]),
        (2, 2, 2, at(2), at(3), ["budget_tmdb"]),
        (3, 1, 1, at(4), at(4), []),
        (4, 2, 1, at(1), at(9), []),
    ]
    assert_same_rows(got, expected)


def test_latest_by_key_breaks_ties_the_same_way_every_time(spark):
    rows = [
        (1, "A", "1990", 100.0, "Drama", 1.0, 1.0, at(1)),
        # Two differing rows tied on the newest load time; the greater row wins.
        (1, "A", "1990", 120.0, "Drama", 1.0, 1.0, at(3)),
        (1, "A", "1990", 110.0, "Drama", 1.0, 1.0, at(3)),
        (2, "B", None, None, None, None, None, at(2)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 3):
        got = latest_by_key(df.repartition(parts), "movie_id", "loaded_at").collect()
        assert_same_rows(got, [rows[1], rows[3]])
