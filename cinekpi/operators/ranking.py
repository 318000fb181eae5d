"""Ordering, top-k cuts and membership in a top-k key set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_descending(df: DataFrame, measure: str, ties: list[str]) -> DataFrame:
    """Largest measure first, missing last, ties by the given keys ascending."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(t) for t in ties])


def sort_ascending(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending on every column, missing values last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def top_rows(df: DataFrame, measure: str, ties: list[str], k: int | None) -> DataFrame:
    """The k rows with the largest measure; all rows, ordered, when k is None.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own k best rows and only those are shuffled.
    """
    ordered = sort_descending(df, measure, ties)
    return ordered if k is None else ordered.limit(k)


def most_frequent(counts: DataFrame, col: str, count: str, k: int) -> DataFrame:
    """The k values with the highest count, ties by value ascending.

    ``counts`` holds one row per value. The result has at most k rows, which is
    what lets ``keep_keys`` broadcast it safely.
    """
    return top_rows(counts, count, [col], k).select(col, count)


def keep_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in ``keys`` (a semi-join).

    ``keys`` must be a top-k result: its size is bounded by k, so it is
    broadcast and ``df`` is filtered where it lies, with no shuffle.
    """
    return df.join(F.broadcast(keys.select(on)), on=on, how="left_semi")
