"""Grouped aggregates, frequency tables and group totals.

Every aggregate here is decomposable, so Spark combines it map-side before the
shuffle: a key holding a third of all rows costs one partial row per task, not
a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinekpi.functions.scalars import col_of, missing_to_null, percentage


def non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are all present; Spark would otherwise keep a null group."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def mean_by_keys(df: DataFrame, keys: list[str], value: str, *, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per observed key combination, NaN and null skipped.

    A group whose values are all missing keeps its row with a null mean.
    """
    return (
        non_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.avg(missing_to_null(value)).alias(name or value))
    )


def count_by_keys(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Row count per observed non-null key combination."""
    return non_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequencies(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Count per non-null value, largest first, ties by value ascending."""
    return count_by_keys(df, [col], name).orderBy(F.desc(name), F.asc(col))


def grand_total(df: DataFrame, value: str) -> Column:
    """The sum of ``value`` over the whole frame as a scalar subquery.

    Spark runs the subquery once and inlines the number, so no join and no
    single-partition window is needed to divide by a table-wide total.
    """
    return df.select(F.sum(value)).scalar()


def relative_frequencies(counts: DataFrame, value: str, name: str) -> DataFrame:
    """Each row's share of the table-wide sum of ``value``, in percent."""
    return counts.withColumn(name, percentage(value, grand_total(counts, value)))


def partition_total(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Attach the sum of ``value`` over each key group to each of its rows.

    Meant for aggregated input (one row per group member), where a group
    holds at most one row per label rather than one per source row.
    """
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*keys)))


def ratio_of_sums(sum_col: str | Column, count_col: str | Column) -> Column:
    """A mean rebuilt from a stored sum and count; null when the count is 0."""
    return F.when(col_of(count_col) > 0, col_of(sum_col) / col_of(count_col))
