"""Text operators against plain Python versions, on small rows made for the tests.

All texts, URLs and credentials here are made up.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cinekpi.llm import archives, bpe, contamination, credentials, fingerprints, language
from cinekpi.llm import near_duplicates, queries, repeats, suffix_tree, url_filter
from cinekpi.llm.text_blocks import TextBlock

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, odd, empty, repeated and nearly repeated texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeést", k=rng.randint(1, 9))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.choice([1, 4, 5, 30, 120]))) for _ in range(40)]
    long = plain[3] + " " + " ".join(rng.choices(words, k=200))
    near = long.replace(long.split()[90], "changed", 1)
    odd = [None, "", " \n\t", "-" * 400, "x" * 5000, "中文字" * 50, "<|endoftext|> 'll", "A\x00b " * 30]
    return plain + odd + [long, near, long, long.upper(), near + " more", "-" * 390 + plain[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_encoding_equals_the_tokenizers_library(texts):
    path = queries.vocabulary(queries.BYTE_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        codec = bpe.BytePairCodec(file.read(), leaf=16)
    known = Tokenizer.from_file(path)
    for text in filter(None, texts):
        ids = known.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == known.decode(ids, skip_special_tokens=False)


def test_archives_give_pages_back(spark, scratch_dir):
    pages = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://b", None), (4, "c", "é" * 9), (None, "d", "same")]
    index = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    found = {r.page_id: r for r in archives.read_records(index, f"{scratch_dir}/w").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("response", None, 0), 4: ("response", None, 18), None: ("revisit", 2, 4)
    }
    assert bytes(found[4].payload).decode() == "é" * 9 and found[1].payload_digest == archives.digest_of(b"same")
    one = archives.read_records(index.where("page_id = 4"), f"{scratch_dir}/w").collect()
    assert [r.page_id for r in one] == [4]


@pytest.mark.parametrize("large_group, part_bytes", [(repeats.LARGE_GROUP, repeats.PART_BYTES), (2, repeats.PART_BYTES), (2, 1000)])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, large_group, part_bytes):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "SAMPLED", 1.0)
    seen: set[bytes] = set()
    want = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {a + b for a, w in enumerate(windows) if w in seen for b in range(50)}
        seen.update(windows)
        want[i] = (len(data), bytes(b for a, b in enumerate(data) if a not in gone))
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()} == want


def test_copies_and_common_phrases_are_spread_over_tasks():
    copies = repeats.parts_of(np.arange(8000), np.full(8000, 42), 8)
    assert np.bincount(copies, minlength=8).max() < 1200
    rng = random.Random(2)
    around = lambda: "".join(rng.choices("abcdefgh", k=40))
    block = TextBlock.of([around() + "a very common phrase" * 2 + around() for _ in range(500)])
    runs = repeats.window_runs(block, 50)
    marks, n = np.unique(runs["mark"], return_counts=True)
    split = repeats.single_windows(runs, block, 50, marks[n > 100])
    assert n.max() > 400 and np.unique(split["mark"], return_counts=True)[1].max() < 100
    assert split["width"].sum() == runs["width"].sum()
    assert np.bincount((split["mark"] % np.uint64(8)).astype(int)).max() < len(split["mark"]) / 4


def test_maximal_repeats_have_all_occurrences():
    strings = pa.array([b"xabcabcz", b"yabcabcw", b"abc"], pa.binary())
    number, string, start, length = next(repeats.repeats_in(strings, np.zeros(3, np.uint64), 3))
    found = {}
    for n, s, a, size in zip(number, string, start, length):
        found.setdefault((int(n), strings[int(s)].as_py()[a : a + size]), set()).add((int(s), int(a)))
    assert {k[1]: v for k, v in found.items()} == {
        b"abcabc": {(0, 1), (1, 1)}, b"abc": {(0, 1), (0, 4), (1, 1), (1, 4), (2, 0)}
    }


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_contamination_tolerates_substitutions(spark):
    item = " ".join(f"word{i}" for i in range(20))
    changed = item.replace("word4", "other").replace("word12", "Other!")
    rows = [(1, f"Before. {item} after"), (2, changed), (3, "word1 word2 word3 unlike all others here and there too"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short item")], "item_id long, text string")
    found = contamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found} == {(1, 7, 1, 20), (2, 7, 0, 18)}


@pytest.mark.parametrize("words", [1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13])
def test_contamination_finds_every_accepted_substitution(spark, words):
    item = [f"word{i}" for i in range(words)]
    replaced = list(itertools.combinations(range(words), words - math.ceil(words * contamination.EQUAL)))
    texts = [" ".join("other" if i in gone else w for i, w in enumerate(item)) for gone in replaced]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = contamination.contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(len(replaced)))


def test_contamination_in_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "他说今天天气很好,但是"), (2, "今天下雨")], "doc_id long, text string")
    found = contamination.contaminated(docs, spark.createDataFrame([(7, "今天天气很好")], "item_id long, text string"))
    assert [(r.doc_id, r.first_word, r.equal_words) for r in found.collect()] == [(1, 2, 6)]


def test_fingerprints_ignore_order_and_compare(docs, texts):
    wide, signs = fingerprints.fingerprints(["one\ntwo\nthree", "three\none\ntwo", "one\ntwo", "", None])
    assert (wide[0] == wide[1]).all() and (wide[0] != wide[2]).any() and not wide[3:].any()
    assert fingerprints.likeness(signs[:1], signs[1:2])[0] == 1
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        assert found[i].n_chars == len(text)
        assert found[i].edited == text[: len(text) - third] + after[:third]


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(make(["th", "ing", "er"]), "a") for _ in range(30)] + [(make(["eau", "ou", "ment"]), "b") for _ in range(30)]
    sample = spark.createDataFrame([*rows, (None, "a"), ("x", None)], "text string, lang string")
    pieces = language.read_pieces(queries.vocabulary(queries.LANGUAGE_VOCABULARY))
    model = language.learn_languages(language.labelled_texts(sample), pieces)
    new = [(make(["th", "ing", "er"]),), (make(["eau", "ou", "ment"]),), ("123 !",), (None,), ("",)]
    frame = spark.createDataFrame(new, "text string")
    found = frame.select(language.language_of(frame, model)(frame["text"]).alias("p")).collect()
    assert [r.p.language for r in found] == ["a", "b", "und", "und", "und"]


def test_languages_without_spaces_are_learned(spark):
    assert sorted(language.Words(pa.array(["你好。世界", "«été»"])).spelled(np.arange(3))) == [" été", " 世界", " 你好"]
    rng = random.Random(4)
    make = lambda letters: "".join(rng.choices(letters, k=150))
    rows = [(make("的一是不了在人有我"), "zh") for _ in range(20)] + [(make("のにはをたがでてと"), "ja") for _ in range(20)]
    pieces = language.read_pieces(queries.vocabulary(queries.LANGUAGE_VOCABULARY))
    model = language.learn_languages(spark.createDataFrame(rows, "text string, label string"), pieces)
    frame = spark.createDataFrame([(make("的一是不了在人有我"),), (make("のにはをたがでてと"),)], "text string")
    found = frame.select(language.language_of(frame, model)(frame["text"]).alias("p")).collect()
    assert [r.p.language for r in found] == ["zh", "ja"]


def test_copies_do_not_displace_other_texts_of_a_language(spark):
    rows = [("copy", "a")] * 9000 + [(f"text {i}", "a") for i in range(1000)] + [("only", "b")]
    sample = language.labelled_texts(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert len(sample) == 1002 and len(set(sample)) == len(sample)
    assert ("b", "only") in sample


def test_model_scores_beat_word_counts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["le chat dort", "the cat sleeps"]) for _ in range(30))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None), (61, "unseen words")], "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, "doc_id", "text", docs["doc_id"] < 50).collect()}
    assert (found[60].n_tokens, found[61].n_tokens, found[61].n_known) == (1, 3, 1)
    assert found[55].n_tokens == found[55].n_known == 91 and found[55].train_tokens == 50 * 91
    assert found[55].score > found[55].base_score


def test_credentials_by_pattern_and_by_format():
    digits = lambda seed: hashlib.sha1(str(seed).encode()).hexdigest()
    examples = [digits(i) for i in range(200)]
    model = credentials.FormatModel(examples, ["internationalisation", "straightforwardness"] * 20)
    text = f'Token = "{digits(999)}" and AKIA{"Q7" * 8}, password: abc, {digits(1000)[:20]} antidisestablishment'
    kinds = [k for k, _, _ in model.spans(text)]
    assert kinds == ["assign", "hex", "access", "learned"]
    assert credentials._replaced(text, [{"start": 0, "end": 5}], "-").startswith("- = ")


def test_rules_then_learned_urls(spark):
    rows = ["http://WWW.Example.com/en/a?b", "https://example.com/en/", "http://a.com", "x", None, "ftp://b.net/fr/#c"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string")
    found = url_filter.apply_rules(pages, queries.SITE_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"),
        ("a.com", "", None), ("", "", None), ("", "", None), ("b.net", "/fr/", "net/fr/"),
    ]
    model = url_filter.UrlModel(["good.org", "spam.biz"] * 20, [f"/{i}" for i in range(40)], [False, True] * 20)
    assert list(model.chance_blocked(["good.org", "spam.biz"], ["/7", "/7"]) > 0.5) == [False, True]


@pytest.mark.parametrize("name", ["empty", "odd"])
def test_every_job_takes_empty_and_odd_tables(spark, scratch_dir, texts, name):
    rows = [] if name == "empty" else [(i if i % 9 else None, t, None if i % 5 else "en", None, None) for i, t in enumerate(texts * 2)]
    clashing = [(*r, 1, "w") for r in rows]
    spark.createDataFrame(clashing, DOCS + ", node long, word string").write.parquet(f"{scratch_dir}/documents.parquet")
    pages = [] if not rows else [(1, "u", "h"), (1, "u", "h"), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for job in (
        queries.bpe_round_trip, queries.repeated_passages, queries.near_duplicates, queries.document_fingerprints,
        queries.document_languages, queries.document_lm_scores, queries.document_credentials,
    ):
        assert job(spark, scratch_dir).count() == len(rows), job.__name__
    assert queries.benchmark_contamination(spark, scratch_dir).count() == 0
    assert queries.page_archives(spark, scratch_dir).count() == queries.page_url_verdicts(spark, scratch_dir).count() == len(pages)
    assert (corpus_pipeline.run(spark, scratch_dir).count() > 0) == bool(rows)

