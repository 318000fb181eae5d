"""The part of a probabilistic suffix tree that grows with its texts.

A context is the last ``SHORTEST`` to ``LONGEST`` exact words before a token. It is
kept when it occurs ``MIN_COUNT`` times and what follows diverges from what the next
shorter context predicts. The smoothed chance of a token after a context is

    (count + kinds * lower) / (repeated + kinds)

where ``kinds`` is the number of distinct followers, ``repeated`` the occurrences of
those seen more than once, and ``lower`` the chance after the shorter context. A
follower seen once has no count of its own and adds to the weight of the shorter
context, so it needs no row. Divergence is measured by leaving out each occurrence in turn,
as chance followers would otherwise always seem to diverge. So a kept context changes a token's log chance by a gain
that depends on context and token alone, and a token's score is the sum of the gains
of all its contexts. Gains are a table by key: one row for a context (the
gain of a token never seen there) and one for each follower (what it has beyond
that). No task needs the tree, only the rows it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import SortedKeys, mix
from cinekpi.session import store

#: Words in the shortest and longest context.
SHORTEST, LONGEST = 2, 4
#: Occurrences that a context needs.
MIN_COUNT = 50
#: Divergence from the shorter context, in nats times occurrences, to be kept.
DIVERGENCE = 20.0
#: Gains of keys with this share of all tokens are held by every task. At each
#: length at most 1/share contexts and as many followers have it.
HELD_SHARE = 1e-5

#: Bits of a filter: 16 MB, however many keys it holds.
_FILTER_BITS = 27
_BUCKET_BITS = 15  # bits in one of Spark's bitmaps
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

PAIRS = "depth int, context long, pair long, parent long, rare long, lower double, n long"
#: Rows whose ``pair`` is null stand for all followers that a context has once.
FOLDED = PAIRS + ", kinds long"


class KeyFilter:
    """A bitmap that tells which keys are surely not among those it was made from.

    It only saves looking up keys in vain. As it fills up it saves less, and
    results stay the same.
    """

    def __init__(self, keys: DataFrame):
        place = F.shiftrightunsigned("key", 64 - _FILTER_BITS) + 1
        placed = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        # Keys are shuffled, not a bitmap from each task: most tasks have few keys for a bucket.
        parts = placed.repartition("bucket").groupBy("bucket")
        self.bits = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
        size = 1 << (_BUCKET_BITS - 3)
        for r in parts.agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
            self.bits[(r.bucket - 1) * size : r.bucket * size] = np.frombuffer(r.bits, np.uint8)

    # Each executor keeps a file of what tasks share, and most filters are nearly empty.
    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, state: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(state), np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - _FILTER_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _contexts(keys: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the hash of the words before each token, and if there are enough."""
    context = np.zeros(len(keys), np.uint64)
    for depth in range(1, LONGEST + 1):
        before = np.zeros(len(keys), np.uint64)
        before[depth:] = keys[:-depth]
        inside = np.zeros(len(keys), bool)
        inside[depth:] = owner[depth:] == owner[:-depth]
        context = mix(context * _FACTOR + before + np.uint64(depth))
        yield depth, context, inside


def shortest(keys: np.ndarray, owner: np.ndarray, maybe_frequent: np.ndarray) -> np.ndarray:
    """The shortest context that ends with each token, or 0 if one of its words is surely rare."""
    out = np.zeros(len(keys), np.uint64)
    for depth, context, inside in _contexts(keys, owner):
        if depth == SHORTEST:
            for i in range(1, depth + 1):
                inside[i:] &= maybe_frequent[:-i]
            out[:-1] = np.where(inside, context, 0)[1:]
            return out


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of each context with the word that follows it."""
    return mix(context + word * _FACTOR)


def _candidates(
    keys: np.ndarray, owner: np.ndarray, frequent: KeyFilter, followed: KeyFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the places whose context may be frequent, context, and its pair with the token.

    ``frequent`` holds the frequent contexts of ``SHORTEST`` words and ``followed`` their
    frequent pairs. A longer context can only be frequent if all such pairs inside it are.
    """
    for depth, context, inside in _contexts(keys, owner):
        if depth < SHORTEST:
            continue
        if depth == SHORTEST:
            fits = inside & frequent.may_hold(context)
        else:
            fits = fits & inside
            fits[depth - SHORTEST :] &= again[: SHORTEST - depth]
        at = np.flatnonzero(fits)
        pair = pair_keys(context[at], keys[at])
        if depth == SHORTEST:
            again = np.zeros(len(keys), bool)
            again[at] = followed.may_hold(pair)
        yield depth, at, context[at], pair


def short_pairs_in(keys: np.ndarray, owner: np.ndarray, frequent: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
    """The places whose shortest context may be frequent, and that context."""
    for depth, context, inside in _contexts(keys, owner):
        if depth == SHORTEST:
            at = np.flatnonzero(inside & frequent.may_hold(context))
            return at, context[at]


def longer_pairs_in(keys: np.ndarray, owner: np.ndarray, frequent: KeyFilter, followed: KeyFilter) -> Iterator[list[np.ndarray]]:
    """Depth, context, pair and parent of each token after a longer context that may be frequent."""
    shorter = np.zeros(len(keys), np.uint64)
    for depth, at, context, pair in _candidates(keys, owner, frequent, followed):
        if depth > SHORTEST:
            yield [np.full(len(at), depth, np.int32), *(c.view(np.int64) for c in (context, pair, shorter[at]))]
        shorter[at] = pair


def add_up(pairs: DataFrame) -> DataFrame:
    """One row for each context and repeated follower, and one for all others (``FOLDED``)."""
    same = [F.any_value(c).alias(c) for c in ("parent", "rare", "lower")]
    counted = pairs.groupBy("depth", "context", "pair").agg(*same, F.sum("n").alias("n"))
    again = F.col("n") > 1
    counted = counted.withColumns({"pair": F.when(again, F.col("pair")), "rare": F.when(again, F.col("rare")).otherwise(0)})
    return counted.groupBy("depth", "context", "pair").agg(*same, F.sum("n").alias("n"), F.count("*").alias("kinds"))


def learn_gains(folded: DataFrame) -> DataFrame:
    """``key, gain, n`` of every kept context and its followers, in base-10 logarithms."""
    found, shorter = None, None
    for depth in range(SHORTEST, LONGEST + 1):
        level = folded.where(F.col("depth") == depth)
        totals = level.groupBy("context").agg(
            F.sum("n").alias("total"),
            F.sum("kinds").alias("kinds"),
            F.coalesce(F.sum(F.when(F.col("pair").isNotNull(), F.col("n"))), F.lit(0)).alias("repeated"),
        )
        totals = totals.where((F.col("total") >= MIN_COUNT) & (F.col("repeated") > 0))
        level = level.where("pair is not null").select("context", "pair", "parent", "lower", "n").join(totals, "context")
        if shorter is not None:
            level = level.join(shorter, "parent").withColumn("lower", F.col("chance")).drop("chance")
        weight, back = F.col("repeated") + F.col("kinds"), F.col("kinds") * F.pow(F.lit(10.0), "lower")
        unseen = F.log10(F.col("kinds") / weight)
        level = level.withColumns({"own": F.log10((F.col("n") + back) / weight), "unseen": unseen})
        without = F.log10((F.col("n") - 1 + back) / (weight - 1)) - F.col("lower")
        won = F.sum(F.col("n") * without) + F.any_value((F.col("total") - F.col("repeated")) * F.col("unseen"))
        kept = level.groupBy("context").agg((won * F.lit(float(np.log(10))) >= DIVERGENCE).alias("kept"))
        level = store(level.join(kept, "context").select("context", "pair", "lower", "own", "unseen", "n", "total", "kept"))
        seen = level.where("kept").select(F.col("pair").alias("key"), (F.col("own") - F.col("lower") - F.col("unseen")).alias("gain"), "n")
        every = level.where("kept").groupBy(F.col("context").alias("key"))
        every = every.agg(F.any_value("unseen").alias("gain"), F.any_value("total").alias("n"))
        found = seen.union(every) if found is None else found.union(seen).union(every)
        shorter = level.select(F.col("pair").alias("parent"), F.when(F.col("kept"), F.col("own")).otherwise(F.col("lower")).alias("chance"))
    return store(found)


class KnownGains:
    """Gains of very frequent keys, and which other keys are worth looking up."""

    def __init__(self, gains: DataFrame, frequent: KeyFilter, followed: KeyFilter, tokens: int):
        held = F.col("n") >= max(1, HELD_SHARE * tokens)
        table = gains.where(held).select("key", "gain").toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = SortedKeys(keys[order]), np.append(table["gain"].to_numpy()[order], 0)
        self.frequent, self.followed, self.others = frequent, followed, KeyFilter(gains.where(~held))

    def gains(self, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum of the held gains of each token; then place and key of each gain to look up."""
        out, places, wanted = np.zeros(len(keys)), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, at, context, pair in _candidates(keys, owner, self.frequent, self.followed):
            for key in (context, pair):
                place, held = self.keys.find(key)
                out[at[held]] += self.values[place[held]]
                ask = ~held & self.others.may_hold(key)
                places.append(at[ask])
                wanted.append(key[ask])
        return out, np.concatenate(places), np.concatenate(wanted)
