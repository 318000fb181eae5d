"""The catalogue as delivered, cleaned: one row per film and one spelling per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import DECIMAL_PATTERN, col_of, decade_number, positive_amount, split_labels
from cinekpi.operators.components import smallest_linked
from cinekpi.operators.versions import latest_by_key, newest_values
from cinekpi.plans.catalogues import title_form
from cinekpi.schema import BUDGET, DECADE, FILM_ID, FILMS_CLEAN_SCHEMA, GENRES, LOADED_AT, REVENUE, RUNTIME, TITLE, decade_type
from cinekpi.session import materialize, store

BLANKS = " \t\n\r"


def _trimmed(c: str | Column) -> Column:
    return F.btrim(col_of(c), F.lit(BLANKS))


def whole_decade(c: str | Column) -> Column:
    """A decade label as a whole number: ``1990``, ``1990.0`` and ``1990s`` are 1990."""
    text = _trimmed(c)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    plural = F.regexp_extract(text, r"\A([0-9]{4})s\z", 1).try_cast("bigint")
    return F.coalesce(F.when(number == F.floor(number), number.try_cast("bigint")), plural)


def _labels(c: str | Column) -> Column:
    return F.filter(F.transform(split_labels(c), _trimmed), lambda label: label != "")


def usual_spellings(catalogue: DataFrame) -> DataFrame:
    """The most frequent spelling of each genre, by its lower-cased ``form``."""
    spelled = catalogue.select(F.explode(_labels(GENRES)).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # The greatest count wins, then the first text: the least of negated counts.
    return spelled.groupBy(F.lower("label").alias("form")).agg(F.min(F.struct((-F.col("n")).alias("n"), "label")).label.alias("label"))


def respelled_genres(catalogue: DataFrame) -> DataFrame:
    """Each genre text with a label not in its usual spelling, beside its ``clean`` text."""
    spellings = store(usual_spellings(catalogue)).withColumnRenamed("label", "usual")
    labels = catalogue.select(GENRES).distinct().select(GENRES, F.posexplode(_labels(GENRES)).alias("place", "label"))
    spelled = labels.withColumn("form", F.lower("label")).join(spellings, "form")
    texts = spelled.groupBy(GENRES).agg(
        F.bool_or(F.col("label") != F.col("usual")).alias("differs"),
        F.array_sort(F.collect_list(F.struct("place", "usual"))).usual.alias("labels"),
    )
    return texts.where("differs").select(GENRES, F.array_join(F.array_distinct("labels"), ",").alias("clean"))


def clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """One row per film from its newest row, with clean labels.

    Titles are trimmed, decades become whole numbers, and each genre is named
    once, in the spelling that the whole catalogue uses most. Values that cannot
    be read are null. Cleaning a cleaned catalogue changes nothing.

    Only genre texts in unusual spelling are looked up. They are stored first, so
    that Spark knows their size and moves the films only if these texts are many.
    """
    films = newest_values(catalogue, [FILM_ID], LOADED_AT).join(store(respelled_genres(catalogue)), GENRES, "left")
    as_written = F.nullif(F.array_join(F.array_distinct(_labels(GENRES)), ","), F.lit(""))
    clean = {
        "film_id": F.col(FILM_ID),
        TITLE: F.nullif(_trimmed(TITLE), F.lit("")),
        DECADE: whole_decade(DECADE),
        GENRES: F.coalesce("clean", as_written),
    }
    return films.select(*[clean.get(c, F.col(c)).alias(c) for c in FILMS_CLEAN_SCHEMA.names])


def main_ids(catalogue: DataFrame) -> DataFrame:
    """Every film id with the smallest id of the same film, and how many ids it has.

    Two ids are one film if any of their rows agree in title, whatever its case
    and spacing, in decade and in runtime. Such links carry over.
    """
    keys = ["title", "decade", "runtime"]
    rows = catalogue.select(
        title_form(TITLE).alias("title"),
        decade_number(DECADE, decade_type(catalogue)).alias("decade"),
        F.when(positive_amount(RUNTIME), F.col(RUNTIME)).alias("runtime"),
        FILM_ID,
    )
    entries = materialize(rows.where("title <> '' and decade is not null and runtime is not null").distinct())
    shared = entries.groupBy(*keys).agg(F.min(FILM_ID).alias("first"), F.max(FILM_ID).alias("last")).where("first < last")
    linked = smallest_linked(entries.join(shared, keys).select(FILM_ID, "first"))
    ids = catalogue.select(FILM_ID).distinct().join(linked.withColumnRenamed("id", FILM_ID), FILM_ID, "left")
    ids = materialize(ids.select(FILM_ID, F.coalesce("main", FILM_ID).alias("main_id")))
    return ids.join(ids.groupBy("main_id").agg(F.count(F.lit(1)).alias("ids")), "main_id").select(FILM_ID, "main_id", "ids")


def merge_films(catalogue: DataFrame, ids: DataFrame) -> DataFrame:
    """The newest row of each film over all its ids, under its main id."""
    merged = catalogue.join(ids.select(FILM_ID, "main_id"), FILM_ID).withColumn(FILM_ID, F.col("main_id")).drop("main_id")
    return latest_by_key(merged, FILM_ID, LOADED_AT)
