"""The catalogue KPI tables.

Each KPI is a lazy DataFrame over a catalogue frame with the columns of
``cinekpi.schema``. The genre KPIs are written against the decade-by-genre
rollup (``*_from_rollup``) so that a report can compute the rollup once and
derive all of them from a few thousand rows; the catalogue-level functions
simply build the rollup first.

Semantics shared by all of them:

* a mention is one comma-separated piece of ``genres_final``, kept exactly as
  written (spaces, case, repeats and empty pieces all count);
* null keys are left out of every grouping, but top genres are ranked over all
  mentions, including those with a null decade;
* NaN counts as missing; shares are percentages of mentions, taken before any
  top-k cut; ties in a ranking go to the smaller genre text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import (
    decade_number,
    missing_to_null,
    percentage,
    positive_amount,
    roi,
    split_labels,
)
from cinekpi.operators.aggregates import (
    mean_by_keys,
    non_null_keys,
    partition_total,
    ratio_of_sums,
    relative_frequencies,
)
from cinekpi.operators.filters import drop_missing, keep_positive
from cinekpi.operators.labels import explode_labels
from cinekpi.operators.ranking import keep_keys, most_frequent, sort_ascending, top_rows
from cinekpi.plans.rollup import decade_genre_rollup
from cinekpi.schema import BUDGET, DECADE, FILM_ID, GENRES, KPI_COLUMNS, REVENUE, RUNTIME, decade_type
from cinekpi.session import materialize

# Default cuts of the five report KPIs.
GENRE_SHARE_TOP = 10
GENRE_SHARE_BY_DECADE_TOP = 8
ROI_BY_GENRE_TOP = 10
RUNTIME_BY_DECADE_GENRE_TOP = 6
# Smallest budget the floored ROI ranking counts as a real amount; budgets of a
# few units are placeholders whose ROI runs into the thousands.
ROI_MIN_BUDGET = 1000.0


# ---------------------------------------------------------------- row level


def runtime_by_decade(catalogue: DataFrame) -> DataFrame:
    """Mean runtime per decade label, each catalogue row counted once."""
    return sort_ascending(mean_by_keys(catalogue, [DECADE], RUNTIME), [DECADE])


def runtime_by_decade_from_rollup(extended: DataFrame) -> DataFrame:
    """The same KPI from an extended rollup's row-level runtime measures."""
    return sort_ascending(
        non_null_keys(extended, [DECADE])
        .groupBy(DECADE)
        .agg(
            ratio_of_sums(F.sum("row_runtime_sum"), F.sum("row_runtime_count")).alias(RUNTIME)
        ),
        [DECADE],
    )


def runtime_by_decade_compare(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean runtime and row count per decade in two catalogues, side by side.

    Labels match by the number they stand for, so ``2010``, ``2010.0`` and
    `` 2010`` are one decade; a label that is no whole number keeps a row of its
    own. A decade of one catalogue only has null runtime and zero rows on the
    other side. Each side is
    aggregated to one row per decade before the join, so the join moves a
    handful of rows; adaptive execution broadcasts a side once its measured
    size is small, and sort-merges otherwise.
    """

    def per_decade(df: DataFrame, side: str) -> DataFrame:
        number = decade_number(DECADE, df.schema[DECADE].dataType.simpleString())
        whole = F.when(number == F.floor(number), number.try_cast("long").cast("string"))
        return (
            non_null_keys(df, [DECADE])
            .groupBy(F.coalesce(whole, F.col(DECADE).cast("string")).alias(DECADE))
            .agg(
                F.avg(missing_to_null(RUNTIME)).alias(f"runtime_{side}"),
                F.count(F.lit(1)).alias(f"rows_{side}"),
            )
        )

    joined = per_decade(latest, "latest").join(per_decade(clean, "clean"), on=DECADE, how="full")
    out = joined.select(
        DECADE,
        "runtime_latest",
        F.coalesce("rows_latest", F.lit(0)).alias("rows_latest"),
        "runtime_clean",
        F.coalesce("rows_clean", F.lit(0)).alias("rows_clean"),
        (F.col("runtime_latest") - F.col("runtime_clean")).alias("runtime_change"),
    )
    return sort_ascending(out, [DECADE])


def films_per_decade(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows and distinct film ids per decade label."""
    return sort_ascending(
        non_null_keys(catalogue, [DECADE])
        .groupBy(DECADE)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(FILM_ID).alias("films")),
        [DECADE],
    )


def roi_by_decade(catalogue: DataFrame) -> DataFrame:
    """Mean ROI per decade over rows whose budget and revenue are both positive."""
    counted = catalogue.where(
        F.col(DECADE).isNotNull() & positive_amount(BUDGET) & positive_amount(REVENUE)
    )
    return sort_ascending(
        counted.groupBy(DECADE).agg(
            F.avg(roi(REVENUE, BUDGET)).alias("roi"), F.count(F.lit(1)).alias("films")
        ),
        [DECADE],
    )


def runtime_by_numeric_decade(catalogue: DataFrame) -> DataFrame:
    """Mean runtime per decade, labels merged by numeric value (1990 = '1990.0')."""
    numbered = catalogue.select(
        decade_number(DECADE, decade_type(catalogue)).alias("decennie_num"), RUNTIME
    ).where(F.col("decennie_num").isNotNull())
    return sort_ascending(
        numbered.groupBy("decennie_num").agg(
            F.avg(missing_to_null(RUNTIME)).alias(RUNTIME), F.count(F.lit(1)).alias("rows")
        ),
        ["decennie_num"],
    )


# ------------------------------------------------------------- from rollup


def genre_counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """Mentions per non-null genre over all decades, null decades included."""
    return (
        non_null_keys(rollup, [GENRES])
        .groupBy(GENRES)
        .agg(F.sum("mentions").alias("count"))
    )


def top_genres_from_rollup(rollup: DataFrame, k: int) -> DataFrame:
    """The k most mentioned genres with their count, ties by genre text."""
    return most_frequent(genre_counts_from_rollup(rollup), GENRES, "count", k)


def genre_frequencies_from_rollup(rollup: DataFrame) -> DataFrame:
    return top_rows(genre_counts_from_rollup(rollup), "count", [GENRES], None)


def genre_share_from_rollup(rollup: DataFrame, k: int | None = GENRE_SHARE_TOP) -> DataFrame:
    """Each genre's percentage of all non-null mentions, cut to the top k."""
    shares = relative_frequencies(genre_counts_from_rollup(rollup), "count", "proportion")
    return top_rows(shares, "proportion", [GENRES], k).select(GENRES, "proportion")


def decade_pairs_from_rollup(rollup: DataFrame) -> DataFrame:
    """Rollup rows with both a decade and a genre."""
    return non_null_keys(rollup, [DECADE, GENRES])


def decade_mention_totals_from_rollup(rollup: DataFrame) -> DataFrame:
    return sort_ascending(
        decade_pairs_from_rollup(rollup)
        .groupBy(DECADE)
        .agg(F.sum("mentions").alias("total_decennie")),
        [DECADE],
    )


def genre_share_by_decade_from_rollup(
    rollup: DataFrame, k: int | None = GENRE_SHARE_BY_DECADE_TOP
) -> DataFrame:
    """Each genre's share of its decade's mentions, kept for the overall top k.

    The decade total is taken over every genre before the cut. The window runs
    over aggregated pairs, so a decade's partition holds one row per genre.
    """
    pairs = decade_pairs_from_rollup(rollup).select(DECADE, GENRES, F.col("mentions").alias("nb_films"))
    shares = partition_total(pairs, [DECADE], "nb_films", "total_decennie").withColumn(
        "pourcentage", percentage("nb_films", "total_decennie")
    )
    if k is not None:
        shares = keep_keys(shares, top_genres_from_rollup(rollup, k), GENRES)
    return sort_ascending(shares, [DECADE, GENRES]).select(
        DECADE, GENRES, "nb_films", "total_decennie", "pourcentage"
    )


def roi_by_genre_from_rollup(rollup: DataFrame, k: int | None = ROI_BY_GENRE_TOP) -> DataFrame:
    """Unweighted mean ROI of each genre's mentions, cut to the k highest."""
    per_genre = (
        non_null_keys(rollup, [GENRES])
        .groupBy(GENRES)
        .agg(F.sum("roi_sum").alias("_sum"), F.sum("roi_count").alias("_n"))
        .where(F.col("_n") > 0)
        .select(GENRES, (F.col("_sum") / F.col("_n")).alias("roi"))
    )
    return top_rows(per_genre, "roi", [GENRES], k)


def roi_by_decade_genre_from_rollup(rollup: DataFrame) -> DataFrame:
    return sort_ascending(
        decade_pairs_from_rollup(rollup)
        .where(F.col("roi_count") > 0)
        .select(
            DECADE,
            GENRES,
            (F.col("roi_sum") / F.col("roi_count")).alias("roi"),
            F.col("roi_count").alias("mentions"),
        ),
        [DECADE, GENRES],
    )


def runtime_by_decade_genre_from_rollup(
    rollup: DataFrame, k: int | None = RUNTIME_BY_DECADE_GENRE_TOP
) -> DataFrame:
    """Mean runtime per (decade, genre) for the overall top k genres.

    ``decennie_num`` is the decade read as a number, null for labels such as
    ``1990s``; rows are ordered by it, unreadable labels last.
    """
    pairs = decade_pairs_from_rollup(rollup)
    if k is not None:
        pairs = keep_keys(pairs, top_genres_from_rollup(rollup, k), GENRES)
    out = pairs.select(
        DECADE,
        GENRES,
        ratio_of_sums("runtime_sum", "runtime_count").alias(RUNTIME),
        decade_number(DECADE, decade_type(rollup)).alias("decennie_num"),
    )
    return sort_ascending(out, ["decennie_num", DECADE, GENRES])


# ---------------------------------------------------------- catalogue level


def genre_frequencies(catalogue: DataFrame) -> DataFrame:
    return genre_frequencies_from_rollup(decade_genre_rollup(catalogue))


def top_genres(catalogue: DataFrame, k: int = GENRE_SHARE_BY_DECADE_TOP) -> DataFrame:
    return top_genres_from_rollup(decade_genre_rollup(catalogue), k)


def shared_rollup(catalogue: DataFrame) -> DataFrame:
    """The rollup computed once, for KPIs that read it from two plan branches.

    A top-k cut ranks genres over all decades, while the rows it filters keep
    only pairs with a decade. Catalyst pushes that decade filter below the
    aggregate, so the two branches differ and cannot share an exchange;
    materialising the rollup (a few thousand rows) keeps the catalogue to a
    single scan.
    """
    return materialize(decade_genre_rollup(catalogue))


def genre_share(catalogue: DataFrame, k: int | None = GENRE_SHARE_TOP) -> DataFrame:
    """Top-k genre shares; the total's subquery reuses the main branch's exchange."""
    return genre_share_from_rollup(decade_genre_rollup(catalogue), k)


def genre_share_by_decade(catalogue: DataFrame, k: int | None = GENRE_SHARE_BY_DECADE_TOP) -> DataFrame:
    rollup = decade_genre_rollup(catalogue) if k is None else shared_rollup(catalogue)
    return genre_share_by_decade_from_rollup(rollup, k)


def decade_mention_totals(catalogue: DataFrame) -> DataFrame:
    return decade_mention_totals_from_rollup(decade_genre_rollup(catalogue))


def roi_by_genre(catalogue: DataFrame, k: int | None = ROI_BY_GENRE_TOP) -> DataFrame:
    return roi_by_genre_from_rollup(decade_genre_rollup(catalogue), k)


def roi_by_genre_min_budget(
    catalogue: DataFrame, min_budget: float = ROI_MIN_BUDGET, k: int | None = None
) -> DataFrame:
    """Mean ROI per genre over films whose budget is at least ``min_budget``.

    Without a floor, a few films with budgets of 1 to 300 decide the genre
    ranking. The floor is a plain filter on the budget column, so it reaches
    the Parquet scan and row groups below it are skipped.
    """
    return roi_by_genre(catalogue.where(F.col(BUDGET) >= min_budget), k)


def roi_by_decade_genre(catalogue: DataFrame) -> DataFrame:
    return roi_by_decade_genre_from_rollup(decade_genre_rollup(catalogue))


def runtime_by_decade_genre(
    catalogue: DataFrame, k: int | None = RUNTIME_BY_DECADE_GENRE_TOP
) -> DataFrame:
    rollup = decade_genre_rollup(catalogue) if k is None else shared_rollup(catalogue)
    return runtime_by_decade_genre_from_rollup(rollup, k)


# ------------------------------------------------------------ mention rows


def select_kpi_columns(catalogue: DataFrame) -> DataFrame:
    """The five columns the KPIs read, bound by name and left unchanged."""
    return catalogue.select(*KPI_COLUMNS)


def split_genres(catalogue: DataFrame) -> DataFrame:
    """Each row's genre text as an array of pieces, with its film id."""
    return catalogue.select(FILM_ID, split_labels(GENRES).alias("genres"))


def explode_genres(catalogue: DataFrame) -> DataFrame:
    """The mention table: one row per genre piece, the row's other columns repeated."""
    base = catalogue.select(FILM_ID, DECADE, RUNTIME, GENRES, BUDGET, REVENUE)
    return explode_labels(base, GENRES).select(FILM_ID, DECADE, RUNTIME, GENRES, BUDGET, REVENUE)


def drop_missing_amounts(catalogue: DataFrame) -> DataFrame:
    """Mentions whose genre, budget and revenue are present (zero and negative stay)."""
    mentions = explode_labels(catalogue.select(FILM_ID, GENRES, BUDGET, REVENUE), GENRES)
    return drop_missing(mentions, [GENRES, BUDGET, REVENUE], numeric=[BUDGET, REVENUE]).select(
        FILM_ID, GENRES, BUDGET, REVENUE
    )


def keep_positive_amounts(catalogue: DataFrame) -> DataFrame:
    """Rows whose budget and revenue are both present and above zero."""
    return keep_positive(catalogue.select(FILM_ID, BUDGET, REVENUE), [BUDGET, REVENUE])


def film_roi(catalogue: DataFrame) -> DataFrame:
    """Each row's ROI, null when an amount is missing or the budget is zero."""
    return catalogue.select(FILM_ID, roi(REVENUE, BUDGET).alias("roi"))


def keep_top_genres(catalogue: DataFrame, k: int = RUNTIME_BY_DECADE_GENRE_TOP) -> DataFrame:
    """Mentions whose genre is among the k most mentioned overall."""
    mentions = explode_labels(catalogue.select(FILM_ID, DECADE, RUNTIME, GENRES), GENRES)
    return keep_keys(mentions, top_genres(catalogue, k), GENRES).select(
        FILM_ID, DECADE, RUNTIME, GENRES
    )


def decade_to_number(catalogue: DataFrame) -> DataFrame:
    """Each distinct decade label, how it reads as a number, and its row count."""
    counts = non_null_keys(catalogue, [DECADE]).groupBy(DECADE).agg(F.count(F.lit(1)).alias("rows"))
    return sort_ascending(
        counts.select(
            DECADE, decade_number(DECADE, decade_type(catalogue)).alias("decennie_num"), "rows"
        ),
        [DECADE],
    )
