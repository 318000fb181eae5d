"""What each stage of the corpus pipeline keeps, drops and changes.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pytest

import corpus_pipeline
from cinekpi.llm import credentials, language, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PARTS = {"en": ["th", "ing", "er", "and", "on", "st"], "fr": ["eau", "ou", "ment", "que", "les", "ai"]}


def prose(rng: random.Random, lang: str, words: int = 40) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(words))


def junk(rng: random.Random, words: int = 40) -> str:
    return " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    texts = [(prose(rng, lang), lang) for lang in ("en", "fr") for _ in range(60)]
    return [(i, text, lang, "s", len(text)) for i, (text, lang) in enumerate(texts)]


def test_language_stage_drops_junk_and_corrects_labels(spark, rows):
    rng = random.Random(12)
    odd = [(900, junk(rng), "en", "s", 1), (901, junk(rng), None, "s", 1), (902, "12 !", "en", "s", 1), (903, None, "fr", "s", 1)]
    wrong = (904, prose(rng, "fr"), "en", "s", 1)
    docs = spark.createDataFrame([*rows, *odd, wrong, (905, prose(rng, "en", 3), None, "s", 1)], DOCS)
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {r[0]: r[2] for r in rows} | {904: "fr", 905: "en"}


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, rows):
    copy, other = rows[0], rows[1]
    more = [copy, (500, *copy[1:]), (None, *copy[1:]), (None, *rows[2][1:]), (other[0], rows[3][1] + " extra", *other[2:]), (None, "one two", None, None, None)]
    docs = spark.createDataFrame([copy, other, rows[3], *more, more[-1]], DOCS)
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([copy, other, more[3], more[4], more[5]], key=str)


def test_benchmark_stage_spares_documents_with_the_same_id(spark, rows, scratch_dir):
    spark.createDataFrame([(1, rows[0][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    held, clean = f"Before {rows[0][1]} after", rows[1][1]
    docs = spark.createDataFrame([(None, held, "en", "s", 1), (None, clean, "en", "s", 1), (7, held, "en", "s", 1), (7, clean, "en", "s", 1)], DOCS)
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == [("7", clean), ("None", clean)]


def test_credential_stage_redacts_and_encoding_stage_keeps_all(spark, rows):
    secret = 'x token = "0123456789abcdef0123456789abcdef" y'
    docs = spark.createDataFrame([*rows[:5], (None, secret, "en", "s", 1), (9, None, None, None, None)], DOCS)
    redacted = corpus_pipeline.redact_credentials(spark, docs, "")
    assert {r.doc_id: r.text for r in redacted.collect()} == {r[0]: r[1] for r in rows[:5]} | {None: 'x [SECRET]" y', 9: None}
    assert corpus_pipeline.encode_texts(spark, docs, "").count() == 7


def test_long_runs_of_letters_are_scored_in_parts():
    pieces = language.read_pieces(queries.vocabulary(queries.LANGUAGE_VOCABULARY))
    chances = language.np.full((len(pieces) + 1, 2), 1 / len(pieces))
    model = language.LanguageModel(["a", "b"], language.PieceTable(pieces), chances)
    run = "".join(random.Random(1).choices(string.ascii_lowercase, k=1_000_000))
    totals, words, size = model.text_scores(pa.array([run, "short words", ""]))
    assert words.tolist() == [1, 2, 0] and size.tolist() == [1_000_001, 12, 0]
    parts = [(" " + run)[i : i + language.LONGEST_PART] for i in range(0, len(run) + 1, language.LONGEST_PART)]
    assert abs(totals[0, 0] - model.word_scores(parts)[:, 0].sum()) < 1e-3


@pytest.mark.parametrize("alphabet", [string.ascii_letters + string.digits, string.ascii_letters, "0123456789abcdef"])
def test_random_keys_of_any_length_are_found(alphabet):
    rng = random.Random(13)
    key = lambda size: "".join(rng.choices(alphabet, k=size))
    words = sorted({w for _ in range(400) for w in (prose(rng, "en") + " " + prose(rng, "fr")).split() if len(w) >= 6})
    model = credentials.FormatModel([key(rng.choice([8, 12, 16, 24])) for _ in range(500)], words[::2])
    for size in (8, 12, 16):
        assert sum(model.matches(key(size)) for _ in range(200)) > 170
    assert sum(map(model.matches, words[1::2])) <= len(words) / 100


def test_formats_are_learned_from_all_examples(spark):
    rng = random.Random(15)
    keys = ["".join(rng.choices("0123456789abcdef", k=12)) for _ in range(6000)]
    text = lambda i: f'token = "{keys[i]}" ' + " ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(3))
    docs = spark.createDataFrame([(text(i),) for i in range(6000)], "text string")
    examples = credentials.labelled_tokens(docs)
    assert examples.where("credential").count() == len(set(keys))
    model = credentials.learn_formats(examples)
    assert model.secret.overall[model.secret.END] == len(set(keys))
    assert model.matches("9f8e7d6c5b4a") and not model.matches("orientation")


def test_pattern_spans_equal_one_plain_scan():
    rng = random.Random(14)
    bits = ["password", "API_KEY", "apikey", "token", ":", "=", " ", '"', "'", "\n", "abc", "a1b2c3" * 4, "AKIA" + "Z9" * 8, "AKIA", "é", "İ", "ſecret=abcdef"]
    patterns = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for _ in range(500):
        text = "".join(rng.choices(bits, k=12))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text, re.A):
                if len(m[m.re.groups]) >= least[kind]:
                    want.append((kind, m.start(), m.end()))
        assert sorted(credentials.base_spans(text)) == sorted(want), text
