"""Bounded-error genre statistics for catalogues too large to count exactly.

Each is one scan with mergeable sketches built in every task and combined
after a single small shuffle; memory per task is fixed by the sketch size, not
by the number of distinct labels.

* Frequent genres use Spark's ``approx_top_k``, a frequent-items sketch
  (Misra-Gries family). With ``max_items`` tracked slots its count estimates
  are within about ``3.5 / M * N`` of the truth, M being ``max_items`` rounded
  up to a power of two and N the number of mentions: about 0.02% of N at the
  default 10,000.
* Distinct films per genre use HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import percentage
from cinekpi.operators.labels import explode_labels
from cinekpi.operators.ranking import sort_ascending, top_rows
from cinekpi.schema import FILM_ID, GENRES

DEFAULT_TRACKED = 10000
# Sketches merged in parallel before the last merge.
MERGE_GROUPS = 64


def _genre_mentions(catalogue: DataFrame, *extra: str) -> DataFrame:
    return explode_labels(catalogue.select(*extra, GENRES), GENRES).where(F.col(GENRES).isNotNull())


def _frequent_items(mentions: DataFrame, k: int, max_items: int) -> DataFrame:
    """The k heaviest genres, their estimated counts and the exact total.

    Each scan task builds one sketch; groups of tasks merge theirs in parallel
    before the last merge.
    """
    merged = mentions.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_group")).agg(
        F.expr(f"approx_top_k_accumulate({GENRES}, {int(max_items)})").alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    whole = merged.agg(F.expr(f"approx_top_k_combine(_sketch, {int(max_items)})").alias("_sketch"), F.sum("_n").alias("total"))
    return whole.select("total", F.expr(f"inline(approx_top_k_estimate(_sketch, {int(k)}))")).select(
        F.col("item").alias(GENRES), F.col("count").cast("bigint").alias("count"), "total"
    )


def approx_top_genres(catalogue: DataFrame, k: int = 10, max_items: int = DEFAULT_TRACKED) -> DataFrame:
    """The k most mentioned genres with estimated mention counts."""
    items = _frequent_items(_genre_mentions(catalogue), k, max_items).drop("total")
    return top_rows(items, "count", [GENRES], k)


def approx_genre_share_all(
    catalogue: DataFrame, min_share: float = 0.5, max_items: int = DEFAULT_TRACKED
) -> DataFrame:
    """Estimated shares of every genre holding at least ``min_share`` percent.

    At most ``100 / min_share`` genres can reach the threshold, so that many
    candidates are asked of the sketch; the total mention count is exact and
    comes from the same pass.
    """
    items = _frequent_items(_genre_mentions(catalogue), int(100 / min_share) + 1, max_items)
    return top_rows(items.select(GENRES, percentage("count", "total").alias("proportion")), "proportion", [GENRES], None)


def approx_distinct_films_by_genre(catalogue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct film ids per genre (relative standard error ``rsd``)."""
    mentions = _genre_mentions(catalogue, FILM_ID)
    return sort_ascending(
        mentions.groupBy(GENRES).agg(F.approx_count_distinct(FILM_ID, rsd).alias("films")),
        [GENRES],
    )
