"""Multi-valued label columns: split and explode into one row per mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.functions.scalars import split_labels


def split_label_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """Replace comma-joined text in ``col`` by an array in ``out``."""
    return df.withColumn(out, split_labels(col))


def explode_labels(df: DataFrame, col: str, *, position: str | None = None) -> DataFrame:
    """One row per comma-separated piece of ``col``, other columns repeated.

    Pieces keep their spaces, case and repeats, and empty pieces count. A null
    text keeps one row with a null piece, as ``explode_outer`` does. With
    ``position`` set, the piece's index within its row (null for a null text)
    is kept in that column, which lets later steps count each source row once.
    """
    others = [c for c in df.columns if c != col]
    pieces = split_labels(col)
    if position is None:
        return df.select(*others, F.explode_outer(pieces).alias(col))
    return df.select(*others, F.posexplode_outer(pieces).alias(position, col))
