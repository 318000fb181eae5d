"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each id to the smallest of them and itself.

    Only the minimum is taken per id and joined back, so an id with very many
    links never meets them all in one task.
    """
    if larger_only:
        sides = links.union(links.select("b", "a"))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    joined = sides.join(smallest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as ``id`` and ``main``.

    ``links`` has two columns of ids. Links are replaced in turns by links to
    smaller ids until every group is a star around its smallest id, which takes
    a number of passes that grows with the logarithm of the group's size. Ids that
    are the smallest of their group are left out.
    """
    links = materialize(links.toDF("a", "b").where("a <> b").distinct())
    state = None
    while True:
        stars = materialize(_to_smallest(_to_smallest(links, larger_only=True), larger_only=False))
        # Equal sets of links have equal counts and sums of hashes.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.toDF("id", "main")
        links, state = stars, now
