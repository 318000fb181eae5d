"""Token counts, tokenizer alignment and phrase counts against plain Python versions.

All texts here are made up, odd ones included.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinekpi.llm import alignment, collocations, phrase_counts, pieces, queries

ODD = [
    None, "", " ", " . ", "x" * 700, "▁a b", "<|endoftext|> <s> a", "a\x00 b  c \n d", "中文字" * 300, "é é " * 300,
    " a", "a ", "-" * 900, "\n \n" * 200, "\U00012345\U00012346" * 200, "of the " * 800,
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["New", "york", "CITY", "é", "x\x00", "中文", "the", "of", "running", "42"]
    plain = ["".join(w + rng.choice([" "] * 9 + [". ", "\n", " \t", ","]) for w in rng.choices(words, k=80)) for _ in range(60)]
    return ODD + plain + plain[:3] + ["".join(rng.choices("ab \n—é\U00012345▁", k=3000))]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    return queries.vocabulary(queries.BYTE_VOCABULARY), queries.vocabulary(queries.PIECE_VOCABULARY)


@pytest.mark.parametrize("chunk, overlap", [(64, 4), (50, 1), (1000, 256)])
def test_chunks_are_encoded_like_whole_texts(texts, vocabularies, chunk, overlap):
    with open(vocabularies[1], "rb") as file:
        encoder = pieces.PieceEncoder(file.read(), chunk, overlap)
    whole = [t or "" for t in texts] + ["ab" * 900, "".join(random.Random(5).choices("aeinrst", k=4000))]
    assert encoder.encode_all(whole) == encoder.library.encode(whole)


def _aligned(texts: dict[int, str | None], byte_vocabulary: str, piece_model: str) -> list[tuple]:
    """Alignment by walking through both token lists of each text."""
    known, other = Tokenizer.from_file(byte_vocabulary), SentencePieceProcessor(model_file=piece_model)
    known.encode_special_tokens = True
    found, holders = {}, collections.Counter()
    for key, text in texts.items():
        if not text or "▁" in text:
            continue
        a, b = known.encode(" " + text, add_special_tokens=False), other.encode(text)
        spelt = [other.id_to_piece(i) for i in b]
        sizes_a = [len(known.id_to_token(i)) for i in a.ids]  # one character for each byte
        sizes_b = [1 if other.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, spelt)]
        links, groups, i, j, left, right = [], [([], [])], 0, 0, sizes_a[0], sizes_b[0]
        groups[0][0].append(a.ids[0]), groups[0][1].append(b[0])
        while True:
            links.append((a.ids[i], b[j]))
            step_a, step_b = left <= right, right <= left
            if step_a and step_b:
                groups.append(([], []))
            i, j = i + step_a, j + step_b
            if i == len(a.ids):
                break
            if step_a:
                left += sizes_a[i]
                groups[-1][0].append(a.ids[i])
            if step_b:
                right += sizes_b[j]
                groups[-1][1].append(b[j])
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])
        found[key] = (len(a.ids), len(b), len(groups) - 1, links, hashlib.sha256(written.encode()).hexdigest())
        holders.update(set(links))
    best = collections.Counter()
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    rows = []
    for key in texts:
        n_a, n_b, n_groups, links, digest = found.get(key, (0, 0, 0, [], ""))
        n_best = sum(holders[x] == best[x[0]] for x in links)
        rows.append((key, n_a, n_b, n_groups, len(links), n_best, sum(holders[x] for x in links), digest))
    return rows


@pytest.mark.parametrize("part", [alignment.PART, 40])
def test_alignment_equals_walking_through_both_token_lists(spark, texts, vocabularies, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART", part)
    numbered = dict(enumerate(texts))
    docs = spark.createDataFrame(list(numbered.items()), "doc_id long, text string").repartition(3)
    got = alignment.align_documents(docs.withColumnRenamed("doc_id", "row"), "row", "text", *vocabularies)
    assert sorted(map(tuple, got.collect())) == _aligned(numbered, *vocabularies)


def test_fragments_may_be_joined_in_any_order():
    rng = random.Random(9)
    for _ in range(300):
        text = "".join(rng.choices("ab  ", k=30))
        parts = [alignment.fragment(i, text[a : a + 6]) for i, a in enumerate(range(0, 30, 6))]
        waiting = [(ends, {2 * i + 1: closed}) for i, (ends, closed) in enumerate(parts)]
        while len(waiting) > 1:
            i = rng.randrange(len(waiting) - 1)
            (left, before), (right, after) = waiting[i : i + 2]
            whole, closed = alignment.join(left, right)
            waiting[i : i + 2] = [(whole, before | after | ({2 * right.cut: closed} if closed else {}))]
        (ends, closed), = waiting
        assert ends.head + "".join(closed[k] for k in sorted(closed)) + (ends.tail or "") == text


def _collocations(rows: list[tuple], least: int) -> list[tuple]:
    times, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                times.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases = {k: v for k, v in times.items() if len(k[1]) > 1 and v >= least}
    within = {(g, p) for (g, q), v in phrases.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * v >= 50 * times[g, p]}
    out = collections.defaultdict(list)
    for (lang, p), a in phrases.items():
        if (lang, p) not in within:
            cuts = [(times[lang, p[:k]], times[lang, p[k:]], k) for k in range(1, len(p))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), l, r))
    ranked = ((lang, i, *row) for lang, found in out.items() for i, row in enumerate(sorted(found), 1))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -score) for lang, i, score, a, p, l, r in ranked)


@pytest.mark.parametrize("sizes", [{}, {"CELL_BYTES": 2000, "CELLS_AT_ONCE": 4, "HELD": 3000, "BURST": 50, "WINDOW": 700}])
def test_collocations_equal_plain_counts(spark, texts, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(phrase_counts, name, value)
    rows = [(t, ("en", "fr", None, "")[i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = collocations.rank_collocations(collocations.find_collocations(docs, "text", "lang", 5), 10_000)
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.select(*columns).collect())) == _collocations(rows, 5)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 3 * 10**12
    rows = [("en", "a b", 2, n - 1), ("en", "a", 1, n), ("en", "b", 1, n + 7), ("en", None, 0, 2 * n)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, times long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    (row,) = collocations.find_collocations(counts, "phrase", "lang").collect()
    assert row.score == 10**6 * (n - 1) ** 2 // (n * (n + 7))


def test_empty_tables_have_no_phrases_and_no_alignment(spark, vocabularies):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.find_collocations(empty, "text", "lang").count() == 0
    assert alignment.align_documents(empty, "doc_id", "text", *vocabularies).count() == 0
