"""Comparing and merging the film catalogue with the earlier cleaned one, and
finding films entered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import decade_number, missing_to_null, positive_amount
from cinekpi.schema import BUDGET, DECADE, FILM_ID, GENRES, LOADED_AT, REVENUE, RUNTIME, TITLE
from cinekpi.session import store

COMPARED = [TITLE, DECADE, RUNTIME, GENRES, BUDGET, REVENUE]
OUTCOMES = ["equal", "different", "only_movies", "only_clean", "both_missing"]


def _decade(df: DataFrame) -> Column:
    return decade_number(DECADE, df.schema[DECADE].dataType.simpleString())


def _comparable(df: DataFrame) -> dict[str, Column]:
    """Each compared column with NaN as null and the decade as a number."""
    amounts = {c: missing_to_null(c) for c in (RUNTIME, BUDGET, REVENUE)}
    return {TITLE: F.col(TITLE), DECADE: _decade(df), GENRES: F.col(GENRES), **amounts}


def films_side_by_side(catalogue: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per film id of either catalogue, with its values in both.

    ``movies`` holds the values of the film's newest row; among tied rows the
    greatest value counts. It is null for a film that only ``clean`` has, and
    the other way round.
    """
    values = _comparable(catalogue)
    newest = catalogue.groupBy(FILM_ID).agg(*[F.max(F.struct(LOADED_AT, values[c].alias("value"))).alias(c) for c in COMPARED])
    ours = newest.select(FILM_ID, F.struct(*[F.col(f"{c}.value").alias(c) for c in COMPARED]).alias("movies"))
    values = _comparable(clean)
    theirs = clean.select(FILM_ID, F.struct(*[values[c].alias(c) for c in COMPARED]).alias("clean"))
    return ours.join(theirs, FILM_ID, "full")


def agreement_by_column(films: DataFrame) -> DataFrame:
    """How many films agree, differ or miss a value, per column.

    Only films of both catalogues count, but for the row ``movie_id``, which
    counts films found in both or in one.
    """
    ours, theirs = F.col("movies").isNotNull(), F.col("clean").isNotNull()
    none = F.lit(False)
    tests = {FILM_ID: [ours & theirs, none, ours & ~theirs, ~ours & theirs, none]}
    for c in COMPARED:
        a, b = F.col(f"movies.{c}"), F.col(f"clean.{c}")
        both = ours & theirs
        tests[c] = [
            both & (a == b),
            both & (a != b),
            both & a.isNotNull() & b.isNull(),
            both & a.isNull() & b.isNotNull(),
            both & a.isNull() & b.isNull(),
        ]
    counts = films.agg(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.count_if(t).alias(o) for t, o in zip(ts, OUTCOMES)]).alias(c)
            for c, ts in tests.items()
        ]
    )
    return counts.select(F.inline(F.array(*tests)))


def differing_films(films: DataFrame) -> DataFrame:
    """Films of both catalogues in which any compared value differs."""
    return films.where(F.col("movies").isNotNull() & F.col("clean").isNotNull() & (F.col("movies") != F.col("clean")))


def complete_catalogue(catalogue: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per film of either catalogue with every value that either knows.

    Each column is filled on its own: from the newest row that has it, the
    greatest value among tied rows, else from ``clean``. Empty text, NaN and
    amounts not above 0 count as missing.
    """

    def known(df: DataFrame) -> dict[str, Column]:
        return {
            TITLE: F.nullif(F.col(TITLE), F.lit("")),
            "decennie_num": _decade(df),
            RUNTIME: missing_to_null(RUNTIME),
            GENRES: F.nullif(F.col(GENRES), F.lit("")),
            BUDGET: F.when(positive_amount(BUDGET), F.col(BUDGET)),
            REVENUE: F.when(positive_amount(REVENUE), F.col(REVENUE)),
        }

    ours = catalogue.groupBy(FILM_ID).agg(
        *[F.max(F.when(v.isNotNull(), F.struct(LOADED_AT, v.alias("value")))).alias(c) for c, v in known(catalogue).items()]
    )
    values = known(clean)
    theirs = clean.select(FILM_ID, *[v.alias(f"clean_{c}") for c, v in values.items()])
    return ours.join(theirs, FILM_ID, "full").select(
        FILM_ID, *[F.coalesce(F.col(f"{c}.value"), F.col(f"clean_{c}")).alias(c) for c in values]
    )


def title_form(c: str) -> Column:
    """A title in lower case, with runs of blanks as one space and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(c), r"[ \t\n\r]+", " "))


def duplicate_films(catalogue: DataFrame) -> DataFrame:
    """Film ids that share a title, whatever its case and spacing, and a decade.

    Most films share theirs with no other id. They are left out first, by a number
    for each title and decade; two may have the same, so this keeps every film that
    counts and perhaps a few more. The numbers kept are stored, so that Spark knows
    their size and moves the titles of all films only if they are many.

    Versions and repeats collapse to one row per id before groups are counted,
    and the count is joined back, so a large group can be split.
    """
    group = ["title_form", "decennie_num"]
    films = catalogue.select(title_form(TITLE).alias("title_form"), _decade(catalogue).alias("decennie_num"), FILM_ID)
    films = store(films).where("title_form <> '' and decennie_num is not null")
    number = F.xxhash64(*group)
    ids = films.groupBy(number.alias("number")).agg(F.min(FILM_ID).alias("first"), F.max(FILM_ID).alias("last"))
    shared = store(ids.where("first < last").select("number"))
    # Stored too, so that no task sorts titles for the join and removes repeats at once.
    films = store(films.join(shared, number == F.col("number"), "left_semi")).distinct()
    counts = films.groupBy(*group).agg(F.count(F.lit(1)).alias("films")).where("films > 1")
    return films.join(counts, group).select(*group, FILM_ID, "films")
