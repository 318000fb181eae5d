"""Row filters over catalogue amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cinekpi.functions.scalars import col_of, positive_amount, present_amount


def drop_missing(df: DataFrame, cols: list[str], *, numeric: list[str] = ()) -> DataFrame:
    """Drop a row when any listed column is null, or NaN for ``numeric`` ones."""
    conds = [col_of(c).isNotNull() for c in cols if c not in numeric]
    conds += [present_amount(c) for c in numeric]
    return df.where(reduce(lambda a, b: a & b, conds))


def keep_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep a row when every listed amount is present, not NaN and above 0.

    Spark orders NaN above every number, so ``NaN > 0`` alone would keep it.
    """
    return df.where(reduce(lambda a, b: a & b, [positive_amount(c) for c in cols]))
