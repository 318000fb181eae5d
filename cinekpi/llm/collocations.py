"""Phrases whose words occur together more often than their parts suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinekpi.llm.hot_keys import join_counts
from cinekpi.llm.phrase_counts import count_phrases
from cinekpi.session import materialize

#: A phrase is left out when a longer one takes up this share of its
#: occurrences, in percent.
PART_OF_LONGER = 50
#: Groups that a language's phrases are ranked in first.
RANKING_GROUPS = 64


def _words(first: int, n: int | None = None):
    """``n`` words of the phrase from the ``first`` one on, or all of them."""
    words = F.split("phrase", " ")
    return F.array_join(F.slice(words, first, F.size(words) if n is None else F.lit(n)), " ")


def find_collocations(docs: DataFrame, text: str, lang: str, least: int = 10) -> DataFrame:
    """Phrases of two or three words that occur ``least`` times or more, scored.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the
    two parts that explain it best, ``n`` words in the language, and ``score``:
    a million times a * a / (l * r), rounded down. Phrases that are mostly part of a longer
    one are left out. An empty table has none.
    """
    counts = materialize(count_phrases(docs, text, lang, least))
    total = counts.where("n_words > 0").agg(F.sum("times")).first()[0] or 0
    known = counts.where("n_words > 0")
    phrases = known.where("n_words > 1").select("lang", "phrase", "n_words", F.col("times").alias("a"))

    longer = phrases.where("n_words = 3").select("lang", F.explode(F.array(_words(1, 2), _words(2, 2))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {PART_OF_LONGER} * a")

    cut = lambda k: F.struct(F.lit(k).alias("k"), _words(1, k).alias("left"), _words(k + 1).alias("right"))
    cuts = apart.select("lang", "phrase", "a", F.inline(F.when(F.col("n_words") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))))
    for side, count in (("left", "l"), ("right", "r")):
        part = known.select("lang", F.col("phrase").alias(side), F.col("times").alias(count))
        cuts = join_counts(cuts, part, ["lang", side], count, total)
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    scored = cuts.withColumns({"over": wide("a") * wide("a") * 1_000_000, "under": wide("l") * wide("r")})
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("best"))
    words = counts.where("n_words = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    return best.join(words, "lang").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def rank_collocations(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language with their ``rank``, from 1.

    A language is ranked in groups first, so that no task sorts all of its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))).orderBy(*order)
    ahead = found.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= most)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most)
