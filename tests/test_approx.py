"""Approximate genre statistics stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinekpi.plans import approx, kpis
from cinekpi.sources.tables import read_movies


def test_approx_top_genres_within_bounds(spark, tables):
    movies = read_movies(spark, tables)
    exact = {r.genres_final: r["count"] for r in kpis.genre_frequencies(movies).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = {r.genres_final: r["count"] for r in approx.approx_top_genres(movies).collect()}
    assert len(got) == 10
    for g, est in got.items():
        assert exact[g] >= c10 - 0.001 * n
        assert abs(est - exact[g]) <= 0.001 * n
    for g, c in exact.items():
        if c > c10 + 0.001 * n:
            assert g in got


def test_approx_shares_cover_frequent_genres(spark, tables):
    movies = read_movies(spark, tables)
    exact = {r.genres_final: r.proportion for r in kpis.genre_share(movies, None).collect()}
    got = {r.genres_final: r.proportion for r in approx.approx_genre_share_all(movies).collect()}
    for g, p in exact.items():
        if p >= 0.5:
            assert g in got
    for g, p in got.items():
        assert abs(p - exact[g]) <= 0.05


def test_approx_distinct_films_within_five_percent(spark, tables):
    movies = read_movies(spark, tables)
    mentions = kpis.explode_genres(movies).where(F.col("genres_final").isNotNull())
    counts = mentions.groupBy("genres_final").agg(F.count_distinct("movie_id").alias("n"))
    exact = {r.genres_final: r.n for r in counts.collect()}
    got = {r.genres_final: r.films for r in approx.approx_distinct_films_by_genre(movies).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n
