"""Repeated rows and superseded versions of a keyed record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import missing_to_null


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    Grouping treats null as equal to null and normalises NaN, so NaN equals
    NaN; text compares exactly. It plans as a hash aggregate with a map-side
    partial step, so a row repeated a billion times is collapsed before the
    shuffle.
    """
    return df.dropDuplicates()


def newest_row(order: str, columns: list[str]) -> Column:
    """Aggregate: the row with the greatest ``order``, as a struct of ``columns``.

    ``max`` of a struct compares field by field, ``order`` first. Among rows
    tied on the greatest ``order`` the greatest row by its own values wins, so
    the pick is the same on every run, retry and replay.
    """
    return F.max(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in columns]))


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key``, the whole row with the greatest ``order`` value.

    ``max`` is a partial aggregate, so each task reduces its rows to one
    candidate per key before the shuffle, whatever the skew of the key.
    Differing rows tied on the greatest ``order`` yield the greatest of them
    (see ``newest_row``), the same one on every run.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(newest_row(order, others).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def newest_values(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key, the values of the row with the greatest ``order`` value.

    If several rows tie on it, each column takes their greatest value that is
    neither null nor NaN. Missing values come out null. Partial maxima leave one
    row per key and task before the shuffle.
    """
    others = [c for c in df.columns if c not in (*keys, order)]
    known = {c: missing_to_null(c) if df.schema[c].dataType.simpleString() == "double" else F.col(c) for c in others}
    newest = [F.max(F.struct(F.col(order), known[c].alias("value"))).alias(c) for c in others]
    found = df.groupBy(*keys).agg(F.max(order).alias(order), *newest)
    return found.select(*[F.col(f"{c}.value").alias(c) if c in others else c for c in df.columns])


def version_churn(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key``: rows delivered, distinct versions, first and last ``order``
    value, and the columns whose value differs between versions.

    A version is a distinct value of every column but ``key`` and ``order``;
    an exact re-delivery is not a new version. Null and NaN count as values,
    so a column going from null to a number has changed. Both steps are
    partial aggregates: repeats of one version collapse map-side, then each
    key's versions reduce to min and max per column, so a key holding a large
    share of the rows never lands whole in one task.
    """
    content = [c for c in df.columns if c not in (key, order)]
    versions = df.groupBy(key, *content).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    # A column changed when its least and greatest value differ; wrapping it
    # in a struct makes null an ordinary, comparable value.
    bounds = []
    for i, c in enumerate(content):
        bounds += [F.min(F.struct(c)).alias(f"_lo{i}"), F.max(F.struct(c)).alias(f"_hi{i}")]
    per_key = versions.groupBy(key).agg(
        F.sum("_rows").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias(f"first_{order}"),
        F.max("_last").alias(f"last_{order}"),
        *bounds,
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")), F.lit(c)) for i, c in enumerate(content)])
    )
    return per_key.select(
        key, "deliveries", "versions", f"first_{order}", f"last_{order}", changed.alias("changed_columns")
    )
