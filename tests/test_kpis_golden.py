"""Hand-derived answers on a ten-row edge catalogue.

The rows cover several genres per film, a padded token, a repeated token, an
empty token, null decades, genres and runtimes, and zero, missing and
negative amounts. Expected values were worked out by hand from the rules.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinekpi.plans import kpis, profiling
from cinekpi.plans.rollup import decade_genre_rollup
from tests.compare import assert_same_rows

EDGE_ROWS = [
    (1, 1990, 100.0, "Drama,Comedy", 10.0, 30.0),
    (2, 1990, 120.0, "Drama", 100.0, 50.0),
    (3, 1990, None, "Comedy", 0.0, 40.0),
    (4, 2000, 90.0, "Action,Drama", 20.0, 100.0),
    (5, 2000, 110.0, None, 10.0, 20.0),
    (6, None, 80.0, "Action", 5.0, 5.0),
    (7, 2000, 130.0, "Comedy, Drama", None, 10.0),
    (8, 2010, None, "Horror,Horror", 1.0, 101.0),
    (9, 2000, 70.0, "Action,", 10.0, 0.0),
    (10, 2010, None, "Drama", -5.0, 10.0),
]
EDGE_SCHEMA = (
    "movie_id bigint, decennie bigint, runtime_final double, genres_final string, "
    "budget_tmdb double, revenue_tmdb double"
)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_runtime_by_decade(edge):
    rows = kpis.runtime_by_decade(edge).collect()
    assert_same_rows(rows, [(1990, 110.0), (2000, 100.0), (2010, None)], ordered=True)


def test_genre_share_counts_mentions_and_keeps_tokens(edge):
    rows = kpis.genre_share(edge).collect()
    expected = [
        ("Drama", 400 / 14),
        ("Action", 300 / 14),
        ("Comedy", 300 / 14),
        ("Horror", 200 / 14),
        ("", 100 / 14),
        (" Drama", 100 / 14),
    ]
    assert_same_rows(rows, expected, ordered=True)


def test_genre_share_by_decade_total_before_cut(edge):
    rows = kpis.genre_share_by_decade(edge, 2).collect()
    expected = [
        (1990, "Drama", 2, 4, 50.0),
        (2000, "Action", 2, 6, 100 * 2 / 6),
        (2000, "Drama", 1, 6, 100 / 6),
        (2010, "Drama", 1, 3, 100 / 3),
    ]
    assert_same_rows(rows, expected, ordered=True)


def test_roi_by_genre_is_mean_of_ratios(edge):
    rows = kpis.roi_by_genre(edge).collect()
    expected = [("Horror", 100.0), ("Action", 2.0), ("Comedy", 2.0), ("Drama", 11 / 6)]
    assert_same_rows(rows, expected, ordered=True)


def test_runtime_by_decade_genre_top_two(edge):
    rows = kpis.runtime_by_decade_genre(edge, 2).collect()
    expected = [
        (1990, "Drama", 110.0, 1990.0),
        (2000, "Action", 80.0, 2000.0),
        (2000, "Drama", 90.0, 2000.0),
        (2010, "Drama", None, 2010.0),
    ]
    assert_same_rows(rows, expected, ordered=True)


def test_uncut_shares_sum_to_100(edge):
    total = kpis.genre_share(edge, None).agg(F.sum("proportion")).first()[0]
    assert math.isclose(total, 100.0)
    per_decade = kpis.genre_share_by_decade(edge, None).groupBy("decennie").agg(F.sum("pourcentage").alias("s"))
    assert all(math.isclose(r.s, 100.0) for r in per_decade.collect())


def test_cut_does_not_change_surviving_rows(edge):
    cut = {tuple(r) for r in kpis.genre_share_by_decade(edge, 2).collect()}
    full = {tuple(r) for r in kpis.genre_share_by_decade(edge, None).collect()}
    assert cut <= full


def test_repartitioning_changes_nothing(edge):
    a = kpis.roi_by_genre(edge, None).collect()
    b = kpis.roi_by_genre(edge.repartition(7), None).collect()
    assert_same_rows(a, b, ordered=True)


def test_rollup_sums_to_genre_frequencies(edge):
    rollup = decade_genre_rollup(edge)
    by_genre = rollup.where("genres_final is not null").groupBy("genres_final").agg(F.sum("mentions"))
    assert_same_rows(by_genre.collect(), kpis.genre_frequencies(edge).collect())


def test_empty_catalogue_gives_no_rows(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    for df in (
        kpis.runtime_by_decade(empty),
        kpis.genre_share(empty),
        kpis.genre_share_by_decade(empty),
        kpis.roi_by_genre(empty),
        kpis.runtime_by_decade_genre(empty),
    ):
        assert df.count() == 0


def test_nan_counts_as_missing(spark):
    rows = spark.createDataFrame(
        [(1, "1990", 1.0, "Drama", float("nan"), 10.0), (2, "1990", float("nan"), "Drama", 2.0, 6.0)],
        EDGE_SCHEMA.replace("decennie bigint", "decennie string"),
    )
    assert kpis.runtime_by_decade(rows).first().runtime_final == 1.0
    assert_same_rows(kpis.roi_by_genre(rows).collect(), [("Drama", 2.0)])
    assert kpis.keep_positive_amounts(rows).count() == 1


def test_text_decades_keep_their_group(spark):
    rows = spark.createDataFrame(
        [(1, "1990.0", 100.0, "Drama", 1.0, 2.0), (2, " 2000", 90.0, "Drama", 1.0, 2.0), (3, "1990s", 80.0, "Drama", 1.0, 2.0)],
        EDGE_SCHEMA.replace("decennie bigint", "decennie string"),
    )
    got = {r.decennie: r.decennie_num for r in kpis.runtime_by_decade_genre(rows, None).collect()}
    assert got == {"1990.0": 1990.0, " 2000": 2000.0, "1990s": None}
    merged = kpis.runtime_by_numeric_decade(rows).collect()
    assert_same_rows(merged, [(1990.0, 100.0, 1), (2000.0, 90.0, 1)])


def test_label_anomalies(spark):
    rows = spark.createDataFrame(
        [(1, "1990", 1.0, "Drama,drama, Drama,,Comédie", 1.0, 1.0)],
        EDGE_SCHEMA.replace("decennie bigint", "decennie string"),
    )
    got = profiling.genre_label_anomalies(rows).collect()
    assert_same_rows(got, [("", "", 1), (" Drama", "drama", 1), ("Drama", "drama", 1), ("drama", "drama", 1)])
    repeats = profiling.repeated_genre_in_film(
        spark.createDataFrame([(1, "1990", 1.0, "War,War,,", 1.0, 1.0)], EDGE_SCHEMA.replace("decennie bigint", "decennie string"))
    ).collect()
    assert [tuple(r) for r in repeats] == [(1, "War,War,,", 2)]


def test_shares_survive_storage(spark, edge, scratch_dir):
    result = kpis.genre_share(edge, None)
    result.write.parquet(f"{scratch_dir}/shares")
    back = spark.read.parquet(f"{scratch_dir}/shares")
    assert_same_rows(back.collect(), result.collect())
    assert "" in {r.genres_final for r in back.collect()}


def test_genre_share_by_normal_form_merges_case_and_padding(edge, spark):
    # One made-up row adds an upper-cased label and one padded with a no-break space.
    extra = spark.createDataFrame([(11, 2010, 95.0, "DRAMA,\u00a0comedy ", 1.0, 2.0)], EDGE_SCHEMA)
    rows = profiling.genre_share_by_normal_form(edge.unionByName(extra)).collect()
    expected = [
        ("drama", 3, 6, 600 / 16),
        ("comedy", 2, 4, 400 / 16),
        ("action", 1, 3, 300 / 16),
        ("horror", 1, 2, 200 / 16),
        ("", 1, 1, 100 / 16),
    ]
    assert_same_rows(rows, expected, ordered=True)


def test_runtime_by_decade_compare_keeps_labels_of_either_side(spark):
    schema = "movie_id bigint, decennie string, runtime_final double"
    latest = spark.createDataFrame(
        [(1, "1990", 100.0), (2, "1990", float("nan")), (3, "1990s", 80.0), (4, None, 50.0)], schema
    )
    clean = spark.createDataFrame(
        [(1, 1990, 90.0), (2, 1990, 110.0), (5, 2000, 95.0)],
        "movie_id bigint, decennie bigint, runtime_final double",
    )
    rows = kpis.runtime_by_decade_compare(latest, clean).collect()
    expected = [
        ("1990", 100.0, 2, 100.0, 2, 0.0),
        ("1990s", 80.0, 1, None, 0, None),
        ("2000", None, 0, 95.0, 1, None),
    ]
    assert_same_rows(rows, expected, ordered=True)


def test_roi_by_genre_min_budget_drops_small_budgets_first(edge):
    rows = kpis.roi_by_genre_min_budget(edge, min_budget=10.0).collect()
    expected = [("Action", 4.0), ("Comedy", 2.0), ("Drama", (2.0 - 0.5 + 4.0) / 3)]
    assert_same_rows(rows, expected, ordered=True)
