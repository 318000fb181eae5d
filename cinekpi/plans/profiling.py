"""Data-quality checks run on the catalogue before the KPIs.

They surface what silently distorts the KPIs: missing and NaN amounts, genre
labels that split one genre into several, decade labels that are not plain
decades, and genres listed twice within one film.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinekpi.functions.scalars import (
    is_plain_decade,
    normal_form,
    parse_decimal,
    percentage,
    split_labels,
    strip_edges,
)
from cinekpi.operators.aggregates import grand_total, partition_total, relative_frequencies
from cinekpi.operators.labels import explode_labels
from cinekpi.operators.ranking import sort_ascending, top_rows
from cinekpi.plans.kpis import genre_counts_from_rollup
from cinekpi.plans.rollup import decade_genre_rollup
from cinekpi.schema import DECADE, FILM_ID, GENRES
from cinekpi.session import materialize

PROFILE_COLUMNS = ["column_name", "null_rows", "nan_rows", "zero_rows", "negative_rows", "distinct_values"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def catalogue_quality_profile(catalogue: DataFrame) -> DataFrame:
    """Nulls, NaNs, zeros, negatives and distinct values of every column.

    Each column is counted on its own, and its scan reads no other: equal values
    are counted together first, so a value that fills most rows is one row per
    task in the shuffle. Zero and negative counts are null for text and timestamp
    columns; NaN counts one distinct value.
    """
    profiles = []
    for field in catalogue.schema.fields:
        c = F.col("value")
        numeric = isinstance(field.dataType, _NUMERIC)
        floating = isinstance(field.dataType, _FLOATING)
        values = catalogue.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        none = F.lit(None).cast("bigint")
        profiles.append(
            values.agg(
                rows_where(c.isNull()).alias("null_rows"),
                (rows_where(F.isnan(c)) if floating else F.lit(0).cast("bigint")).alias("nan_rows"),
                (rows_where(c == 0) if numeric else none).alias("zero_rows"),
                (rows_where(c < 0) if numeric else none).alias("negative_rows"),
                F.count(c).alias("distinct_values"),
            ).select(F.lit(field.name).alias("column_name"), *PROFILE_COLUMNS[1:])
        )
    return reduce(DataFrame.union, profiles)


def genre_label_anomalies(catalogue: DataFrame) -> DataFrame:
    """Genre pieces that are empty, padded, or collide with another piece
    once trimmed and lower-cased (``Drama``, ``drama`` and `` Drama``).

    Works on the distinct pieces only, a table the size of the label
    vocabulary, never on the mention rows.
    """
    pieces = genre_counts_from_rollup(decade_genre_rollup(catalogue)).select(
        GENRES, normal_form(GENRES).alias("normal_form"), F.col("count").alias("mentions")
    )
    same_form = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    flagged = pieces.withColumn("_forms", same_form).where(
        (F.col(GENRES) == "") | (F.col(GENRES) != strip_edges(GENRES)) | (F.col("_forms") > 1)
    )
    return sort_ascending(flagged.select(GENRES, "normal_form", "mentions"), ["normal_form", GENRES])


def genre_share_by_normal_form(catalogue: DataFrame) -> DataFrame:
    """Genre shares after merging labels that agree once trimmed and lower-cased.

    Set beside the plain genre share, this shows how far label drift moves the
    genre chart: ``labels`` counts the raw labels merged into each form. The
    merge runs on the per-label counts, a table the size of the vocabulary,
    so the mention rows are aggregated once, map-side, before any shuffle.
    """
    forms = (
        genre_counts_from_rollup(decade_genre_rollup(catalogue))
        .groupBy(normal_form(GENRES).alias("normal_form"))
        .agg(F.count(F.lit(1)).alias("labels"), F.sum("count").alias("mentions"))
    )
    shares = relative_frequencies(forms, "mentions", "proportion")
    return top_rows(shares, "proportion", ["normal_form"], None).select(
        "normal_form", "labels", "mentions", "proportion"
    )


def decade_label_anomalies(catalogue: DataFrame) -> DataFrame:
    """Decade labels other than four plain digits, with their numeric reading."""
    text = F.col(DECADE).cast("string")
    odd = catalogue.select(text.alias(DECADE)).where(F.col(DECADE).isNotNull() & ~is_plain_decade(DECADE))
    return sort_ascending(
        odd.groupBy(DECADE)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(DECADE, "rows", parse_decimal(DECADE).alias("decennie_num")),
        [DECADE],
    )


def repeated_genre_in_film(catalogue: DataFrame) -> DataFrame:
    """Rows listing one genre piece more than once; ``repeats`` is how many extra."""
    pieces = split_labels(GENRES)
    extra = (F.size(pieces) - F.size(F.array_distinct(pieces))).cast("int")
    return (
        catalogue.where(F.col(GENRES).isNotNull())
        .select(FILM_ID, GENRES, extra.alias("repeats"))
        .where(F.col("repeats") > 0)
    )


def genre_film_share(catalogue: DataFrame) -> DataFrame:
    """Percentage of rows with genres that list each piece at least once.

    A film-based reading of the genre mix: a piece repeated in one row counts
    once, so shares may sum above 100. A row's first piece also counts the row
    itself, and both counts are stored, so the table is scanned once.
    """
    films = materialize(
        catalogue.select(F.posexplode(F.array_distinct(split_labels(GENRES))).alias("_pos", GENRES))
        .groupBy(GENRES)
        .agg(F.count(F.lit(1)).alias("films"), F.count_if(F.col("_pos") == 0).alias("_rows"))
    )
    out = films.select(GENRES, "films", percentage("films", grand_total(films, "_rows")).alias("pct_films"))
    return sort_ascending(out, [GENRES])


def genre_pairs(catalogue: DataFrame) -> DataFrame:
    """Genres listed together, and how much more often than chance.

    Equal genre texts are counted first and stored, so the table is scanned once
    and pairs are formed once per distinct text rather than once per film.
    """
    texts = materialize(
        catalogue.where(F.col(GENRES).isNotNull())
        .groupBy(GENRES)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.array_sort(F.array_distinct(split_labels(GENRES))).alias("_pieces"), "n")
    )
    listed = texts.select(F.explode("_pieces").alias("genre"), "n").groupBy("genre").agg(F.sum("n").alias("n"))
    pieces = F.col("_pieces")
    later = F.transform(
        pieces,
        lambda a, i: F.transform(
            F.slice(pieces, i + 2, F.size(pieces)), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
        ),
    )
    pairs = texts.select("n", F.inline(F.flatten(later))).groupBy("genre_a", "genre_b").agg(F.sum("n").alias("films"))
    with_a = pairs.join(listed.select(F.col("genre").alias("genre_a"), F.col("n").alias("_a")), "genre_a")
    with_both = with_a.join(listed.select(F.col("genre").alias("genre_b"), F.col("n").alias("_b")), "genre_b")
    expected = F.col("_a").cast("double") * F.col("_b") / grand_total(texts, "n")
    return with_both.select("genre_a", "genre_b", "films", (F.col("films") / expected).alias("lift"))


def genre_share_by_decade_normal_form(catalogue: DataFrame) -> DataFrame:
    """Per-decade genre shares over trimmed, lower-cased labels.

    ``raw_labels`` counts the labels merged into a form in that decade, and
    ``variant_mentions`` the mentions written otherwise than the form's most
    frequent label. All steps after the first work on one row per label and
    decade.
    """
    counts = (
        explode_labels(catalogue.select(DECADE, GENRES), GENRES)
        .where(F.col(GENRES).isNotNull())
        .groupBy(DECADE, GENRES)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_form", normal_form(GENRES))
    )
    main = (
        counts.groupBy("normal_form", GENRES)
        .agg(F.sum("n").alias("n"))
        .groupBy("normal_form")
        .agg(F.min(F.struct(-F.col("n"), F.col(GENRES).alias("label"))).getField("label").alias("_main"))
    )
    forms = (
        counts.where(F.col(DECADE).isNotNull())
        .join(main, "normal_form")
        .groupBy(DECADE, "normal_form")
        .agg(
            F.sum("n").alias("nb_films"),
            F.count(F.lit(1)).alias("raw_labels"),
            F.sum(F.when(F.col(GENRES) != F.col("_main"), F.col("n")).otherwise(0)).alias("variant_mentions"),
        )
    )
    return partition_total(forms, [DECADE], "nb_films", "total_decennie").select(
        DECADE,
        "normal_form",
        "nb_films",
        "total_decennie",
        percentage("nb_films", "total_decennie").alias("pourcentage"),
        "raw_labels",
        "variant_mentions",
    )
