"""The shared decade-by-genre aggregate every genre KPI derives from.

Exploding the genre list multiplies the rows by the number of genres per film,
but the aggregate right after it has one row per observed (decade, genre)
pair: a few thousand rows however large the catalogue. Spark computes it with
a partial aggregate in every scan task, so the only shuffle carries one row per
pair per task. Null decades and null genres stay as their own groups, because
the top-genre ranking counts mentions whatever their decade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import missing_to_null, positive_amount
from cinekpi.operators.labels import explode_labels
from cinekpi.schema import BUDGET, DECADE, GENRES, REVENUE, RUNTIME

ROLLUP_COLUMNS = [
    DECADE,
    GENRES,
    "mentions",
    "runtime_sum",
    "runtime_count",
    "roi_sum",
    "roi_count",
]

# Measures counted once per catalogue row rather than once per mention; they
# let the per-decade runtime KPI come from the same single pass.
ROW_COLUMNS = ["rows", "row_runtime_sum", "row_runtime_count"]


def mention_measures(catalogue: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per genre mention with its runtime and ROI, missing as null.

    ``keys`` are further columns to keep.

    ``_first`` marks the first mention of each catalogue row, so row-level
    measures can be summed over mentions without counting a film twice.
    """
    base = catalogue.select(*keys, DECADE, RUNTIME, GENRES, BUDGET, REVENUE)
    mentions = explode_labels(base, GENRES, position="_pos")
    counts_for_roi = positive_amount(BUDGET) & positive_amount(REVENUE)
    roi = F.when(counts_for_roi, (F.col(REVENUE) - F.col(BUDGET)) / F.col(BUDGET))
    return mentions.select(
        *keys,
        DECADE,
        GENRES,
        missing_to_null(RUNTIME).alias("_runtime"),
        roi.alias("_roi"),
        (F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("_first"),
    )


def extended_rollup(catalogue: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rollup plus the row-level runtime measures, in one aggregation.

    With ``keys``, each combination of their values has a rollup of its own.
    """
    first_runtime = F.when(F.col("_first"), F.col("_runtime"))
    return (
        mention_measures(catalogue, keys)
        .groupBy(*keys, DECADE, GENRES)
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum("_runtime").alias("runtime_sum"),
            F.count("_runtime").alias("runtime_count"),
            F.sum("_roi").alias("roi_sum"),
            F.count("_roi").alias("roi_count"),
            F.count_if(F.col("_first")).alias("rows"),
            F.sum(first_runtime).alias("row_runtime_sum"),
            F.count(first_runtime).alias("row_runtime_count"),
        )
    )


def decade_genre_rollup(catalogue: DataFrame) -> DataFrame:
    """Mentions, runtime and ROI sums and counts per (decade, genre) pair.

    Sums are null when their count is 0. Summing ``mentions`` over decades
    gives each genre's mention count.
    """
    first = (
        mention_measures(catalogue)
        .groupBy(DECADE, GENRES)
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum("_runtime").alias("runtime_sum"),
            F.count("_runtime").alias("runtime_count"),
            F.sum("_roi").alias("roi_sum"),
            F.count("_roi").alias("roi_count"),
        )
    )
    return first.select(*ROLLUP_COLUMNS)


def merge_rollups(rollup: DataFrame) -> DataFrame:
    """Re-aggregate rollup rows that share a (decade, genre) pair.

    Used when partial rollups of disjoint row sets are stacked, as by the
    incremental and streaming refreshes.
    """
    return (
        rollup.groupBy(DECADE, GENRES)
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("runtime_sum").alias("runtime_sum"),
            F.sum("runtime_count").alias("runtime_count"),
            F.sum("roi_sum").alias("roi_sum"),
            F.sum("roi_count").alias("roi_count"),
        )
        .select(*ROLLUP_COLUMNS)
    )
