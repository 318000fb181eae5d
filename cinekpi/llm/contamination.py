"""Benchmark passages in training texts, found with spaced seeds.

A seed is a window of words in which a fixed mask ignores some positions. Its
hash stays the same when an ignored word is replaced, so a passage with some
substituted words still shares seeds with the benchmark. Each shared seed aligns
a text with a benchmark item, and the words around it are then compared.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.session import materialize

#: A text holds a passage when this many consecutive words are compared ...
OVERLAP = 13
#: ... and this share of them is equal. Shorter items are compared whole.
EQUAL = 0.8

#: Word positions that count (1) and that are ignored (0), by an item's words.
#: However the accepted number of words is replaced, a mask fits beside them.
#: Items of fewer than 5 words must be equal in all of them.
MASKS = {
    **{words: ("1" * words,) for words in range(1, 5)},
    5: ("11011", "1111", "10111", "11101"),
    6: ("111011", "101111", "11111", "110111", "111101"),
    7: ("111101", "111011", "1001111"),
    8: ("1110111", "1011111", "11101011", "11110101"),
    9: ("11111011", "11101111", "111101101", "101110111", "110111011"),
    10: ("1101111", "11110011", "110011011", "111111", "110101011"),
    11: ("1111011", "101001111", "11100000111", "1011100011", "110100111"),
    12: ("11110111", "100111111", "11110100101", "11011101001", "110010011101"),
    OVERLAP: ("1101101011", "1010111011", "1111100101", "1100111101", "1111110001"),
}

#: Letters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"

#: Most seeds of a benchmark that are broadcast at once, about 50 bytes each.
BLOCK_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """One row for each position and mask of ``words``, as ``at`` and ``seed``.

    ``masks`` tells for each mask which rows use it.
    """
    last = F.size("words") - min(map(len, masks))
    placed = rows.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    hashes = [
        F.when(
            used & (F.col("at") + len(mask) <= F.size("words")),
            F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]),
        )
        for mask, used in masks.items()
    ]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row for each document and item: ``doc_id``, ``item_id``,
    ``first_word`` (where the item would start in the text, counted in words,
    negative if its start is missing) and ``equal_words`` over the whole item.
    Words are runs of letters and digits in any case, and single letters of
    scripts without spaces. Null texts and items, and items without a word, match
    nothing. Repeated rows give one.

    The benchmark's seeds are counted and broadcast. A benchmark with more than
    ``BLOCK_SEEDS`` of them is taken in blocks, each against all documents, so
    no text is shuffled however large the benchmark is.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), _words(F.col("text")).alias("item")).distinct()
    items = materialize(items.where(F.size("item") > 0))
    width = F.least(F.size("item"), F.lit(OVERLAP))
    sizes = {r.width: r.words for r in items.groupBy(width.alias("width")).agg(F.sum(F.size("item")).alias("words")).collect()}
    seeds = sum(words * len(MASKS[width]) for width, words in sizes.items())
    blocks = max(1, -(-seeds // BLOCK_SEEDS))
    texts = docs.select(F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words"))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_matches(texts, items.where(block == number), sorted(sizes) or [OVERLAP]) for number in range(blocks)]
    return reduce(DataFrame.union, found)


def _matches(texts: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """Matches of items that have these numbers of words, or ``OVERLAP`` and more."""
    masks = sorted({mask for width in widths for mask in MASKS[width]})
    width = F.least(F.size("words"), F.lit(OVERLAP))
    own = {mask: width.isin([w for w in widths if mask in MASKS[w]]) for mask in masks}
    wanted = _seeds(items.withColumnRenamed("item", "words"), own).select(
        "seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("item_words")
    )
    first = F.col("at") - F.col("item_at")
    missing = F.greatest(-first, F.lit(0))  # words of the item before the text's start
    window = F.slice("words", first + missing + 1, F.col("item_words") - missing)
    hits = _seeds(texts, dict.fromkeys(masks, F.lit(True))).join(F.broadcast(wanted), "seed")
    places = hits.select("doc_id", "item_id", first.alias("first_word"), missing.alias("missing"), window.alias("window")).distinct()
    same = F.transform("item", lambda word, i: F.coalesce((F.get("window", i - F.col("missing")) == word).cast("int"), F.lit(0)))
    compared = places.join(F.broadcast(items), "item_id").select("doc_id", "item_id", "first_word", same.alias("same"))
    width = F.least(F.lit(OVERLAP), F.size("same"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda a, b: a + b)
    starts = F.sequence(F.lit(1), F.size("same") - width + 1)
    close = F.exists(starts, lambda start: total(F.slice("same", start, width)) >= F.ceil(width * EQUAL))
    best = F.max(F.struct(total("same").alias("equal_words"), (-F.col("first_word")).alias("at")))
    return (
        compared.where(close)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.at")).alias("first_word"), "best.equal_words")
    )
