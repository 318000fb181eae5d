"""Fingerprints under edits, and of very long texts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from cinekpi.llm import fingerprints as prints


def _texts(n: int) -> list[list[str]]:
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé中", k=rng.randint(1, 7))) for _ in range(200)]
    return [[" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 12))] for _ in range(n)]


def test_inserting_and_deleting_lines_equals_a_new_fingerprint():
    texts = _texts(50)
    extra = ["\n".join(lines) for lines in _texts(50)]
    extra[:3] = None, "", "\n\n"
    before = prints.as_text(*prints.fingerprints(["\n".join(t) for t in texts]))
    # New lines go into the middle of each text.
    edited = ["\n".join([*t[: len(t) // 2], e or "", *t[len(t) // 2 :]]) for t, e in zip(texts, extra)]
    after = prints.insert_lines(before, extra)
    assert after == prints.as_text(*prints.fingerprints(edited))
    assert prints.delete_lines(after, extra) == before
    assert prints.insert_lines([], []) == []


def test_fingerprints_are_equal_exactly_for_equal_lines_in_any_order():
    rng = random.Random(8)
    texts = [rng.sample(t, len(t)) for t in _texts(30) for _ in range(3)]
    found = prints.as_text(*prints.fingerprints(["\n".join(t) for t in texts]))
    lines = [Counter(filter(None, t)) for t in texts]
    for i, a in enumerate(texts):
        for j in range(i):
            assert (found[i] == found[j]) == (lines[i] == lines[j])


def test_likeness_of_very_long_repetitive_texts():
    likeness = []
    for n in (60, 70_000, 300_000):
        _, signs = prints.fingerprints(["same line\n" * n, "same line\n" * (n * 2 // 3)])
        likeness.append(prints.likeness(signs[:1], signs[1:])[0])
    assert max(likeness) - min(likeness) < 0.001 and 0.9 < min(likeness) < 0.95
