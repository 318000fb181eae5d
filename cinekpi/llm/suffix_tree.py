"""Language-model scores from a probabilistic suffix tree over words.

A text is a sequence of words and one end. The tree predicts each word from the
words before it. A context stays in the tree when it is frequent and what follows
diverges from what the shorter context predicts. Scoring uses the longest context
in the tree, and falls back to shorter ones for words that it never saw there.

The tree has two parts:

* The top has at most 10,000 symbols: the most frequent words, and one symbol
  for all others. It predicts from up to ``DEPTH`` symbols, and every task holds it
  whole. Within the shared symbol a word's chance follows its count, and words
  that the training texts lack share the chance of words seen once.
* Below it are the contexts of ``DEPTH`` to ``LONGEST`` exact words, rare or not.
  ``MIN_COUNT`` occurrences are enough, so this part grows with the texts. It is a
  partitioned table (see :mod:`cinekpi.llm.long_contexts`) that scoring joins.

Every table that tasks hold whole has a proven size bound: a word or context
with a share of at least s of all tokens is one of at most 1/s. Rarer ones are
counted and looked up by shuffled aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.llm import long_contexts
from cinekpi.llm.long_contexts import DIVERGENCE, MIN_COUNT, KeyFilter, KnownGains
from cinekpi.llm.text_blocks import SPACES, SortedKeys, TextBlock, limit_batches, mix, slices
from cinekpi.session import short_lived_shuffles, store

#: Symbols in the longest context of the top.
DEPTH = 2
#: Words with this share of all tokens are symbols: at most 10,000.
SYMBOL_SHARE = 1e-4
#: Words with this share of all tokens are looked up without a join: at most 1,000,000,
#: and as many again that are frequent only outside the training texts.
WORD_SHARE = 1e-6
#: Contexts that precede this share of all tokens may enter the top.
CONTEXT_SHARE = 1e-5

_END = np.uint64(1)  # key of the token that ends every text
_REST, _START = 0, (1 << 14) - 1  # symbols of all other words, and before the first
_BITS = 14
_TOP = -1
_HELD_ROWS = 1 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key and text of every word, with one end after each text's words."""
    block = TextBlock.of(texts).lower()
    begins, ends = block.runs(SPACES)
    owner = block.owners(begins)
    keys = np.full(len(begins) + len(block), _END)
    keys[np.arange(len(begins)) + owner] = block.hashes(begins, ends)
    return keys, np.repeat(np.arange(len(block)), np.bincount(owner, minlength=len(block)) + 1)


def _grouped(columns: list[np.ndarray]) -> np.ndarray:
    """An order in which equal rows stand together, among those that differ in the last column alone."""
    *first, last = (c.astype(np.uint64) for c in columns)
    if not first:
        return np.argsort(last)
    group = np.zeros(len(last), np.uint64)
    for column in first:
        group = mix(group + column + np.uint64(1))
    half = np.uint64(32)
    return np.argsort(group >> half << half | mix(last) >> half)


def _summed(columns: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Add up ``values`` over rows that are equal in all ``columns``.

    Where hashes collide, a few equal rows may stay apart. All rows are added up again later.
    """
    order = _grouped(columns)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], [np.add.reduceat(v[order], starts) if len(starts) else v for v in values]


class _Sums:
    """Counts of a task's rows, added up before they are shuffled."""

    def __init__(self, names: list[str], keys: int):
        self.names, self.keys, self.parts, self.rows = names, keys, [], 0

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append(columns)
        self.rows += len(columns[0])
        if self.rows > _HELD_ROWS:
            self._fold()
            if self.rows > _HELD_ROWS // 2:
                yield from self.flush()

    def _fold(self) -> None:
        joined = [np.concatenate(c) for c in zip(*self.parts)]
        keys, values = _summed(joined[: self.keys], joined[self.keys :])
        self.parts, self.rows = [(*keys, *values)], len(keys[0])

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self._fold()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in self.parts[0]], self.names)
        self.parts, self.rows = [], 0


def word_counts(docs: DataFrame) -> DataFrame:
    """Tokens of ``text`` by ``word`` key: ``n`` where ``training``, and ``n_all``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums(["word", "n", "n_all"], 1)
        for part in (p for b in batches for p in slices(b, "text")):
            keys, owner = _tokens(part.column("text"))
            training = part.column("training").to_numpy(zero_copy_only=False)[owner]
            words, place = np.unique(keys, return_inverse=True)
            n = np.bincount(place, training, len(words)).astype(np.int64)
            yield from sums.add(words.view(np.int64), n, np.bincount(place, minlength=len(words)))
        yield from sums.flush()

    counted = docs.select("text", "training").mapInArrow(count, "word long, n long, n_all long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


class Lexicon:
    """Frequent words in a sorted array, with their symbols and counts."""

    def __init__(self, words: pd.DataFrame, tokens: int, distinct: int, once: int):
        words = words.assign(key=words["word"].to_numpy().view(np.uint64)).sort_values("key")
        # The last entry is for keys that are not there.
        self.keys, self.n = SortedKeys(words["key"].to_numpy()), np.append(words["n"].to_numpy(), 0)
        self.tokens, self.distinct = tokens, distinct
        own = self.n >= SYMBOL_SHARE * max(1, tokens)
        self.symbols = np.where(own, np.cumsum(own), _REST)
        self.rest = max(1, tokens - int(self.n[own].sum()))
        self.new = min(0.5, (once + 1) / (self.rest + 2))  # chance that a word of the rest is new

    def symbols_of(self, keys: np.ndarray) -> np.ndarray:
        at, known = self.keys.find(keys)
        return np.where(known, self.symbols[at], _REST)

    def maybe_frequent(self, keys: np.ndarray) -> np.ndarray:
        """False for words that surely have fewer than ``MIN_COUNT`` occurrences."""
        at, known = self.keys.find(keys)
        return np.where(known, self.n[at] >= MIN_COUNT, WORD_SHARE * self.tokens > MIN_COUNT)

    def base_scores(self, n: np.ndarray) -> np.ndarray:
        """Base-10 log of the add-one chance of words with these counts."""
        return np.log10((n + 1) / (self.tokens + self.distinct + 1))

    def rest_scores(self, n: np.ndarray) -> np.ndarray:
        """Base-10 log chance of words within the shared symbol."""
        return np.log10(np.where(n > 0, (1 - self.new) * np.maximum(n, 1) / self.rest, self.new))


def _pasts(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The ``DEPTH`` symbols before each token, the nearest in the lowest bits."""
    past = np.zeros(len(symbols), np.int64)
    for i in range(1, DEPTH + 1):
        near = np.full(len(symbols), _START)
        near[i:] = np.where(owner[i:] == owner[:-i], symbols[:-i], _START)
        past |= near << (_BITS * (i - 1))
    return past


def _cut(past: np.ndarray, depth: int) -> np.ndarray:
    return past & ((1 << (_BITS * depth)) - 1)


def neighbour_counts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How often each ``pair`` of symbols stands side by side in the training texts.

    Pairs of exact words with ``MIN_COUNT`` occurrences have rows of their own, with
    their key as ``exact``; it is 0 for all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums(["exact", "pair", "n"], 2)
        for part in (p for b in batches for p in slices(b, "text")):
            keys, owner = _tokens(part.column("text"))
            symbols = shared.value.symbols_of(keys)
            exact = long_contexts.shortest(keys, owner, shared.value.maybe_frequent(keys)).view(np.int64)
            pairs = _cut(_pasts(symbols, owner), 1) << _BITS | symbols
            yield from sums.add(exact, pairs, np.ones(len(keys), np.int64))
        yield from sums.flush()

    counted = docs.where("training").select("text").mapInArrow(count, "exact long, pair long, n long")
    counted = counted.groupBy("exact", "pair").agg(F.sum("n").alias("n"))
    often = F.when(F.col("n") >= MIN_COUNT, F.col("exact")).otherwise(0)
    return counted.groupBy(often.alias("exact"), "pair").agg(F.sum("n").alias("n"))


def follower_counts(docs: DataFrame, lexicon: Lexicon, contexts: np.ndarray, frequent: KeyFilter) -> DataFrame:
    """What follows the frequent contexts of two in the training texts, and how often.

    ``contexts`` are sorted contexts of symbols. In their rows ``past`` is ``_TOP`` and
    ``word`` a symbol. The other rows are for contexts of exact words, with their
    symbols as ``past``; one row without a ``word`` stands for all ``kinds`` of words seen once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, contexts, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, contexts, frequent = shared.value
        sums = _Sums(["past", "context", "word", "n"], 3)
        for part in (p for b in batches for p in slices(b, "text")):
            keys, owner = _tokens(part.column("text"))
            symbols = lexicon.symbols_of(keys)
            past = _pasts(symbols, owner)
            known = contexts[np.minimum(np.searchsorted(contexts, past), len(contexts) - 1)] == past
            yield from sums.add(np.full(known.sum(), _TOP), past[known], symbols[known], np.ones(known.sum(), np.int64))
            at, exact = long_contexts.short_pairs_in(keys, owner, frequent)
            yield from sums.add(past[at], exact.view(np.int64), keys[at].view(np.int64), np.ones(len(at), np.int64))
        yield from sums.flush()

    key = ["past", "context", "word"]
    counted = docs.where("training").select("text").mapInArrow(count, "past long, context long, word long, n long")
    counted = counted.groupBy(*key).agg(F.sum("n").alias("n"))
    counted = counted.withColumn("word", F.when((F.col("n") > 1) | (F.col("past") == _TOP), F.col("word")))
    return counted.groupBy(*key).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))


def frequent_contexts(pairs: DataFrame, followers: DataFrame, tokens: int) -> DataFrame:
    """Followers of every context of symbols, of any depth, that is frequent enough."""
    following = F.col("pair").bitwiseAND(F.lit((1 << _BITS) - 1)).alias("following")
    near = F.shiftright("pair", _BITS)
    levels = [pairs.select(F.lit(d).alias("depth"), c.alias("context"), following, "n") for d, c in enumerate((F.lit(0).cast("long"), near))]
    last = followers.where(F.col("past") == _TOP).select(F.lit(DEPTH).alias("depth"), "context", F.col("word").alias("following"), "n")
    counts = levels[0].union(levels[1]).union(last).groupBy("depth", "context", "following").agg(F.sum("n").alias("n"))
    often = counts.groupBy("depth", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= CONTEXT_SHARE * tokens)
    return counts.join(often, ["depth", "context"], "left_semi")


class SuffixTree:
    """Contexts with smoothed chances of what follows, as sorted arrays by depth."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: the rows of :func:`frequent_contexts`."""
        self.levels: list[tuple[np.ndarray, ...]] = [()] * (DEPTH + 1)
        levels = {d: r.sort_values(["context", "following"]) for d, r in counts.groupby("depth")}
        seen = np.ones(1 << _BITS)
        if 0 in levels:
            seen[levels[0]["following"]] += levels[0]["n"]
        self.root = np.log(seen / seen.sum())
        for depth in range(1, DEPTH + 1):
            if depth in levels:
                columns = (levels[depth][c].to_numpy() for c in ("context", "following", "n"))
                self.levels[depth] = self._level(depth, *columns)

    def _level(self, depth: int, context: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, place = np.unique(context, return_inverse=True)
        total, kinds = np.bincount(place, n), np.bincount(place)
        lower = np.exp(self.log_chances(following, _cut(context, depth - 1), depth - 1))
        # As much weight for the shorter context as this one has distinct followers.
        chances = (n + kinds[place] * lower) / (total + kinds)[place]
        kept = np.bincount(place, n * np.log(chances / lower)) >= DIVERGENCE
        pairs = context << _BITS | following
        return keys[kept], np.log(kinds / (total + kinds))[kept], pairs[kept[place]], np.log(chances)[kept[place]]

    def log_chances(self, following: np.ndarray, past: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Natural log chance of each symbol after its longest known context."""
        out = np.zeros(len(following))
        left = np.arange(len(following))
        for level in range(depth, 0, -1):
            if not self.levels[level] or not len(self.levels[level][0]):
                continue
            contexts, back, pairs, chances = self.levels[level]
            context = _cut(past[left], level)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            pair = context << _BITS | following[left]
            place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            seen = known & (pairs[place] == pair)
            out[left] += np.where(seen, chances[place], np.where(known, back[at], 0))
            left = left[~seen]
        out[left] += self.root[following[left]]
        return out


class TopModel:
    """What every task holds: frequent words and the top of the tree."""

    def __init__(self, lexicon: Lexicon, tree: SuffixTree):
        self.lexicon, self.tree = lexicon, tree

    def chances(self, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Base-10 log chance of each token, its count, and whether that is known.

        The chance of a word that is not known lacks its part within the shared symbol.
        """
        symbols = self.lexicon.symbols_of(keys)
        return self.chances_after(_pasts(symbols, owner), keys, symbols)

    def chances_after(self, past: np.ndarray, keys: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words whose preceding symbols are known."""
        chances = self.tree.log_chances(symbols, past) / np.log(10)
        at, known = self.lexicon.keys.find(keys)
        n = np.where(known, self.lexicon.n[at], 0)
        return chances + np.where(known & (symbols == _REST), self.lexicon.rest_scores(n), 0), n, known


def _short_pairs(followers: DataFrame, words: DataFrame, top: Broadcast) -> DataFrame:
    """Followers of the shortest contexts of exact words with the top's chance (``FOLDED``)."""

    def add_chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            past, context, word = (batch.column(c).fill_null(0).to_numpy() for c in ("past", "context", "word"))
            keys, once = word.view(np.uint64), batch.column("word").is_null()
            chances, _, known = top.value.chances_after(past, keys, top.value.lexicon.symbols_of(keys))
            pair = long_contexts.pair_keys(context.view(np.uint64), keys).view(np.int64)
            alone = once.to_numpy(zero_copy_only=False)
            none = np.zeros(len(keys), np.int64)
            columns = [
                pa.array(np.full(len(keys), long_contexts.SHORTEST, np.int32)), batch.column("context"), pa.array(pair, mask=alone),
                pa.array(none), pa.array(np.where(known | alone, 0, word)), pa.array(chances), batch.column("n"), batch.column("kinds"),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["depth", "context", "pair", "parent", "rare", "lower", "n", "kinds"])

    pairs = store(followers.where(F.col("past") != _TOP).mapInArrow(add_chances, long_contexts.FOLDED))
    # Words outside the lexicon are rare, so none of them is a hot key here.
    counted = pairs.where("rare <> 0").join(words.select(F.col("word").alias("rare"), F.col("n").alias("n_word")), "rare")
    within = F.log10(F.col("n_word") * F.lit(float((1 - top.value.lexicon.new) / top.value.lexicon.rest)))
    return store(pairs.where("rare = 0").unionByName(counted.withColumn("lower", F.col("lower") + within).drop("n_word")))


def _longer_pairs(docs: DataFrame, frequent: KeyFilter, followed: KeyFilter) -> DataFrame:
    """Followers of longer contexts of exact words in the training texts (``FOLDED``)."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, followed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums(["depth", "context", "pair", "parent", "n"], 4)
        for part in (p for b in batches for p in slices(b, "text")):
            for columns in long_contexts.longer_pairs_in(*_tokens(part.column("text")), *shared.value):
                yield from sums.add(*columns, np.ones(len(columns[0]), np.int64))
        yield from sums.flush()

    found = docs.where("training").select("text").mapInArrow(count, "depth int, context long, pair long, parent long, n long")
    return long_contexts.add_up(found.withColumns({"rare": F.lit(0).cast("long"), "lower": F.lit(0.0)}))


def _learn(texts: DataFrame) -> tuple[DataFrame, DataFrame, Lexicon, Broadcast, Broadcast]:
    """Word counts and gains as tables, and what every task holds of the model."""
    spark = texts.sparkSession
    words = store(word_counts(texts))
    sizes = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum("n_all"), F.lit(0)).alias("all_tokens"),
        F.count_if(F.col("n") > 0).alias("distinct"),
        F.count_if(F.col("n") == 1).alias("once"),
    ).first()
    often = (F.col("n") >= WORD_SHARE * max(1, sizes.tokens)) | (F.col("n_all") >= WORD_SHARE * sizes.all_tokens)
    lexicon = Lexicon(words.where(often).toArrow().to_pandas(), sizes.tokens, sizes.distinct, sizes.once)
    pairs = store(neighbour_counts(texts, lexicon))
    frequent = KeyFilter(pairs.where("exact <> 0").select(F.col("exact").alias("key")))
    often = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= CONTEXT_SHARE * sizes.tokens)
    starts = _START << _BITS | _START  # before the first word of a text
    contexts = np.sort(np.append(often.select("pair").toArrow()["pair"].to_numpy(), starts))
    followers = store(follower_counts(texts, lexicon, contexts, frequent))
    top_counts = frequent_contexts(pairs, followers, sizes.tokens).toArrow().to_pandas()
    top = spark.sparkContext.broadcast(TopModel(lexicon, SuffixTree(top_counts)))
    short = _short_pairs(followers, words, top)
    followed = KeyFilter(short.where(F.col("pair").isNotNull() & (F.col("n") >= MIN_COUNT)).select(F.col("pair").alias("key")))
    gains = long_contexts.learn_gains(short.unionByName(store(_longer_pairs(texts, frequent, followed))))
    below = spark.sparkContext.broadcast(KnownGains(gains, frequent, followed, sizes.tokens))
    return words, gains, lexicon, top, below


def score_texts(docs: DataFrame, doc_id: str, text: str, training: Column) -> DataFrame:
    """Score every text with a tree learned from the rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, the
    scores as base-10 logarithms. A null text is empty and consists of its end;
    rows that repeat an id are scored on their own. Without training rows every
    token is unknown.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    with short_lived_shuffles(spark):
        words, gains, lexicon, top, below = _learn(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with the sums known here, and one for each key to look up."""
        lexicon = top.value.lexicon
        row = TaskContext.get().partitionId() << 40
        for part in (p for b in batches for p in slices(b, "text")):
            keys, owner = _tokens(part.column("text"))
            chances, n, known = top.value.chances(keys, owner)
            gained, place, wanted = below.value.gains(keys, owner)
            total = lambda values: np.bincount(owner, values, len(part))
            sums = [total(None), total(known & (n > 0)), total(np.where(known, lexicon.base_scores(n), 0)), total(chances + gained)]
            asked = [np.concatenate((owner[~known], owner[place])), np.concatenate((keys[~known], wanted))]
            (asking, key), (times,) = _summed(asked, [np.ones(len(asked[0]), np.int64)])
            own = pa.StructArray.from_arrays(
                [part.column("doc_id"), *[pa.array(s.astype(t)) for s, t in zip(sums, (np.int64, np.int64, float, float))]],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )
            rows = row + np.arange(len(part))
            # A text's own row looks nothing up; any key will do, spread over all tasks.
            for columns in ((rows, own, mix(rows.astype(np.uint64)), np.zeros(len(part), np.int64)), (row + asking, pa.nulls(len(key), own.type), key, times)):
                columns = [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64)) for c in columns]
                yield pa.RecordBatch.from_arrays(columns, ["row", "own", "key", "times"])
            row += len(part)

    own = f"struct<doc_id: {texts.schema['doc_id'].dataType.simpleString()}, n_tokens: long, n_known: long, base_score: double, score: double>"
    scored = texts.select("doc_id", "text").mapInArrow(score, f"row long, own {own}, key long, times long")
    none = F.lit(None)
    table = words.select(F.col("word").alias("key"), "n", none.cast("double").alias("gain")).union(gains.select("key", none.cast("long"), "gain"))
    return _add_looked_up(scored, table, lexicon)


def _add_looked_up(scored: DataFrame, table: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Look up the counts of rare words and the gains of contexts; add all up by text."""
    n, times = F.col("n"), F.col("times")
    base = F.log10((n + 1) / F.lit(float(lexicon.tokens + lexicon.distinct + 1)))
    known = F.log10(n * F.lit(float((1 - lexicon.new) / lexicon.rest)))
    inner = F.when(n > 0, known).when(n == 0, F.lit(float(np.log10(lexicon.new)))).otherwise(F.col("gain"))
    added = lambda column, found: F.sum(F.coalesce(f"own.{column}", found, F.lit(0))).alias(column)
    return (
        scored.join(table, "key", "left")
        .groupBy("row")
        .agg(
            F.max("own.doc_id").alias("doc_id"),
            F.sum("own.n_tokens").alias("n_tokens"),
            added("n_known", F.when(n > 0, times)),
            added("base_score", times * base),
            added("score", times * inner),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(lexicon.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
