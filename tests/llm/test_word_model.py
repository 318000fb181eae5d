"""The word model against plain counts and chances. All texts are made up for the tests."""

from __future__ import annotations

import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinekpi.llm import long_contexts, suffix_tree
from cinekpi.llm.text_blocks import SortedKeys


def _scores(spark, rows, training):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: r for r in suffix_tree.score_texts(docs, "doc_id", "text", training(docs)).collect()}


def test_filter_never_loses_a_key(spark):
    rng = np.random.default_rng(1)
    keys, others = rng.integers(0, 2**64, (2, 5000), dtype=np.uint64)
    keys[:2] = 0, 2**64 - 1
    found = long_contexts.KeyFilter(spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long"))
    assert found.may_hold(keys).all()
    assert found.may_hold(others).mean() < 0.01


def test_filter_with_few_keys_takes_little_disk_on_each_executor(spark):
    keys = np.random.default_rng(2).integers(0, 2**64, 1000, dtype=np.uint64)
    shared = pickle.dumps(long_contexts.KeyFilter(spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long")))
    assert len(shared) < 200_000
    assert pickle.loads(shared).may_hold(keys).all()


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_sorted_keys_are_found_where_they_stand(size):
    rng = np.random.default_rng(3)
    keys = np.unique(np.append(rng.integers(0, 2**64, size, dtype=np.uint64), np.arange(size // 2, dtype=np.uint64)))
    asked = np.concatenate((keys, rng.integers(0, 2**64, 500, dtype=np.uint64), np.array([0, 2**64 - 1], np.uint64)))
    at, known = SortedKeys(keys).find(asked)
    assert at.tolist() == np.searchsorted(keys, asked).tolist()
    assert known.tolist() == np.isin(asked, keys).tolist()


def test_equal_rows_are_added_up():
    rng = np.random.default_rng(4)
    a, b, c, n = rng.integers(-3, 4, (4, 2000))
    (x, y, z), (total,) = suffix_tree._summed([a, b, c], [n])
    expected = Counter()
    for *key, value in zip(a.tolist(), b.tolist(), c.tolist(), n.tolist()):
        expected[tuple(key)] += value
    assert dict(zip(zip(x.tolist(), y.tolist(), z.tolist()), total.tolist())) == dict(expected)
    assert len(x) == len(expected)


def test_base_scores_equal_plain_counts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["A", "b", "çé", "dd", f"w{i}"], k=rng.randint(0, 30)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, "never\tSeen b")]
    tokens = {i: [w.lower() for w in (t or "").split()] + ["\n"] for i, t in rows}
    seen = Counter(w for i, t in tokens.items() if i < 60 for w in t)
    size = sum(seen.values()) + len(seen) + 1
    found = _scores(spark, rows, lambda docs: docs["doc_id"] < 60)
    for i, t in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in seen for w in t), sum(seen.values()))
        assert math.isclose(found[i].base_score, sum(math.log10((seen[w] + 1) / size) for w in t), rel_tol=1e-9)


@pytest.mark.parametrize("held", [long_contexts.HELD_SHARE, 1.0])
def test_word_four_places_back_is_learned(spark, monkeypatch, held):
    """The last word of a line repeats its first; the three between are random."""
    monkeypatch.setattr(long_contexts, "HELD_SHARE", held)
    rng = random.Random(2)
    line = lambda first: f"{first} {rng.choice('ab')} {rng.choice('cd')} {rng.choice('ef')} {first}{first}"
    rows = [(i, " ".join(line(rng.choice("vwxyz")) for _ in range(40))) for i in range(150)]
    found = _scores(spark, rows, lambda docs: docs["doc_id"] < 120)
    perfect = 40 * math.log10(1 / (5 * 2 * 2 * 2))
    for i in range(120, 150):
        assert found[i].n_tokens == 201
        assert found[i].score > 1.12 * perfect > found[i].base_score


def test_gains_give_smoothed_chances(spark, monkeypatch):
    """Summed gains of a token equal the chance after its longest kept context."""
    monkeypatch.setattr(long_contexts, "MIN_COUNT", 3)
    monkeypatch.setattr(long_contexts, "DIVERGENCE", 0.5)
    # Context 1 has two words. Contexts 2 and 3 are one word longer; 3 is too rare.
    pairs = [(2, 1, 11, 0, 0, -2.0, 8), (2, 1, 12, 0, 0, -2.0, 2), (2, 1, 13, 0, 0, -2.0, 1), (3, 2, 21, 11, 0, -2.0, 6), (3, 3, 31, 12, 0, -2.0, 2)]
    folded = long_contexts.add_up(spark.createDataFrame(pairs, long_contexts.PAIRS))
    gains = {r.key: r.gain for r in long_contexts.learn_gains(folded).collect()}
    after_two = (8 + 3 * 0.01) / (10 + 3)
    after_three = (6 + after_two) / 7
    assert math.isclose(gains[1], math.log10(3 / 13))
    assert math.isclose(-2 + gains[1] + gains[11], math.log10(after_two))
    assert math.isclose(-2 + gains[1] + gains[11] + gains[2] + gains[21], math.log10(after_three))
    assert set(gains) == {1, 11, 12, 2, 21}


def test_only_telling_contexts_are_kept_and_more_texts_teach_more(spark):
    """Context c has c steady followers; contexts from 60 on have a new follower each time."""
    def learned(times: int) -> set[int]:
        rows = [(2, c, 100 * c + k, 0, 0, -3.0, times) for c in range(1, 50) for k in range(c)]
        rows += [(2, c, 10**6 + 1000 * c + k, 0, 0, -3.0, 1 if k else 2) for c in range(60, 70) for k in range(20 * times)]
        gains = long_contexts.learn_gains(long_contexts.add_up(spark.createDataFrame(rows, long_contexts.PAIRS)))
        return {r.key for r in gains.where("key < 70").collect()}

    assert [sorted(learned(n)) for n in (2, 5, 10)] == [list(range(25, 50)), list(range(10, 50)), list(range(5, 50))]


def test_longer_contexts_are_counted_only_where_all_their_parts_are_frequent(spark):
    """Words 1 2 and 2 3 are frequent pairs, but only 5 6 7 is a frequent run of three."""
    line = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64)
    owner = np.zeros(8, np.int64)
    found = {d: c for d, c, inside in long_contexts._contexts(line, owner)}
    table = lambda keys: long_contexts.KeyFilter(spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long"))
    frequent = table(found[2][[2, 3, 6, 7]])
    followed = table(long_contexts.pair_keys(found[2][6:7], line[6:7]))
    (depth, context, pair, parent), (_, none, *_) = long_contexts.longer_pairs_in(line, owner, frequent, followed)
    assert depth.tolist() == [3] and context.view(np.uint64).tolist() == [found[3][7]] and not len(none)
    assert parent.view(np.uint64) == long_contexts.pair_keys(found[2][7:], line[7:])
