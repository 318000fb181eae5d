"""Joining rows to a table of counts when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds one of this many equal shares of all rows, so
#: there are never more hot keys than this.
SHARES = 10_000


def join_counts(rows: DataFrame, counts: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """``rows`` joined to ``counts``, which has one row for each of its ``keys``.

    ``weight`` is a column of ``counts`` that no key's number of rows exceeds,
    and ``total`` the sum of weights. Hot keys are broadcast, so that their rows stay
    where they are; all others are shuffled, each a small share of a task.
    """
    is_hot = F.col(weight) >= max(total // SHARES, 1)
    hot = F.broadcast(counts.where(is_hot))
    others = rows.join(F.broadcast(counts.where(is_hot).select(*keys)), keys, "left_anti")
    columns = [*rows.columns, *[c for c in counts.columns if c not in keys]]
    return rows.join(hot, keys).select(*columns).union(others.join(counts.where(~is_hot), keys).select(*columns))
