"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import pytest

from cinekpi import jobs
from cinekpi.plans import kpis
from cinekpi.sources.tables import read_movies

PLANNED = [
    "runtime_by_decade",
    "genre_share",
    "genre_share_all",
    "genre_share_by_decade",
    "genre_share_by_decade_all",
    "roi_by_genre",
    "runtime_by_decade_genre",
    "decade_genre_rollup",
    "films_per_decade",
    "roi_by_decade",
    "keep_top_genres",
    "genre_film_share",
    "catalogue_quality_profile",
    "dedupe_catalogue",
    "approx_top_genres",
    "approx_distinct_films_by_genre",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, small_tables, name):
    plan = plan_text(getattr(jobs, name)(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_top_k_cut_is_a_broadcast_semi_join(spark, small_tables):
    plan = plan_text(kpis.runtime_by_decade_genre(read_movies(spark, small_tables), 6))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = plan_text(jobs.keep_positive_amounts(spark, small_tables))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "title" not in scan and "genres_final" not in scan
    assert "PushedFilters: [IsNotNull(budget_tmdb)" in scan


def test_rollup_aggregates_before_the_shuffle(spark, small_tables):
    plan = plan_text(jobs.decade_genre_rollup(spark, small_tables))
    assert "partial_count" in plan
    first_exchange = plan.index("Exchange")
    assert plan.index("partial_count") > first_exchange  # the partial step sits below it


def test_share_total_reuses_the_counts(spark, small_tables):
    df = jobs.genre_share_all(spark, small_tables)
    df.collect()
    assert "ReusedExchange" in plan_text(df)
