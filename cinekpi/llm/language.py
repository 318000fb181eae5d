"""Language identification with unigram piece models and all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its characters. A text's score is the product over its words.
The piece probabilities are fitted by expectation maximisation on the words of all
labelled texts. Spark holds the words; the driver gets one sum for each piece.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import TextBlock, limit_batches, slices, text_slices
from cinekpi.session import short_lived_shuffles, store

UNDETERMINED = "und"

#: Pieces have at most this many characters; a space marks a word's start.
LONGEST_PIECE = 8
#: Languages that a model can tell apart.
MOST_LABELS = 1000
#: Probability of a character that no piece covers.
_UNKNOWN = 1e-7
#: How far below typical texts a text's log probability may lie, and the typical
#: characters added to each text before comparing.
UNLIKELY, STEADY = 2.0, 20
_STEP = np.uint64(0x100000001B3)

#: ASCII bytes that are no letters; all other bytes belong to words.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Other characters between words: no letters, marks on letters or joiners.
_BETWEEN = r"[^\x00-\x7F\pL\pM\x{200C}\x{200D}]+"
#: Longer words, as in scripts without spaces, are learned and scored in parts of this size.
LONGEST_PART = 64
#: Words that are cut into pieces at once.
_WORDS_AT_ONCE = 1 << 14
#: Expected counts are added up in these fractions, as whole numbers, so that the
#: order of the words does not change a model.
_FRACTION = 2.0**-20


def read_pieces(vocabulary: str) -> list[str]:
    """Lower-cased pieces of letters from a public rank file, in a fixed order."""
    with open(vocabulary, "rb") as file:
        raw = (base64.b64decode(line.split()[0]) for line in file if line.strip())
        pieces = {p.decode("utf-8", "ignore").lower() for p in raw}
    return sorted(p for p in pieces if p.strip(" ").isalpha() and len(p) <= LONGEST_PIECE and p.rfind(" ") < 1)


def _codes(texts: list[str]) -> np.ndarray:
    """Characters as numbers, one row a text, zero after its end."""
    width = max(map(len, texts))
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


class PieceTable:
    """Finds pieces by the hash of their characters, in one or two array reads.

    A piece's hash names its slot. Pieces whose slot is taken go to a second
    table, which uses other bits of the hash and is searched only for them.
    """

    SLOT_BITS = 20

    def __init__(self, pieces: list[str]):
        self.keys = np.zeros(len(pieces) + 1, np.uint64)  # the last is for "none"
        for column in _codes(pieces).T:
            self.keys[:-1] = np.where(column > 0, (self.keys[:-1] + column) * _STEP, self.keys[:-1])
        rest = np.arange(len(pieces))
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        for shift in range(64 - self.SLOT_BITS, 0, -7):
            table = np.full(1 << self.SLOT_BITS, -1, np.int32)
            slots = self._slots(self.keys[rest], np.uint64(shift))
            table[slots] = rest
            self.tables.append((np.uint64(shift), table))
            rest = rest[table[slots] != rest]
            if not len(rest):
                break

    def _slots(self, keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (keys >> shift & np.uint64((1 << self.SLOT_BITS) - 1)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        for shift, table in self.tables:
            place = table[self._slots(keys, shift)]
            out = np.where(self.keys[place] == keys, place, out)
        return out

    def starting_at(self, codes: np.ndarray, i: int) -> list[np.ndarray]:
        """Each word's piece of 1, 2, ... characters from its character i, or -1."""
        keys = np.zeros(len(codes), np.uint64)
        found = []
        for column in codes.T[i : i + LONGEST_PIECE]:
            keys = (keys + column) * _STEP
            found.append(np.where(column > 0, self._find(keys), -1))
        return found


@dataclass
class LanguageModel:
    """Piece probabilities, one column a language; the last row is for unknowns."""

    languages: list[str]
    pieces: PieceTable
    chances: np.ndarray
    #: Scores and sizes of words seen before, by sorted key; full at ``REMEMBERED`` words.
    seen: tuple[np.ndarray, np.ndarray] | None = None

    REMEMBERED = 1 << 18

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        sizes = np.array([max(8, len(w)).bit_length() for w in words])
        for size in np.unique(sizes):  # words of like length together
            rows = np.flatnonzero(sizes == size)
            out[rows] = self._forward([words[i] for i in rows])
        return out

    def _forward(self, words: list[str]) -> np.ndarray:
        codes = _codes(words)
        total = np.zeros((len(words), len(self.languages)))
        # Chance of reaching each of the next characters, relative to reaching this one.
        ahead = [np.zeros_like(total) for _ in range(LONGEST_PIECE)]
        for i in range(codes.shape[1]):
            for k, piece in enumerate(self.pieces.starting_at(codes, i)):
                ahead[k] += self.chances[piece]
            value = np.where(ahead[0] > 0, ahead[0], _UNKNOWN)
            value = np.where((codes[:, i] > 0)[:, None], value, 1)
            total += np.log(value)
            ahead = [a / value for a in ahead[1:]] + [np.zeros_like(total)]
        return total

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probability of each text by language, its words and its characters."""
        words = Words(texts)
        out = np.zeros((len(texts), len(self.languages) + 1))
        if len(words.keys):
            scores = self._scores_of(words)
            for column in range(out.shape[1]):
                out[:, column] = np.bincount(words.owner, scores[words.place, column], len(texts))
        return out[:, :-1], np.bincount(words.owner, minlength=len(texts)), out[:, -1]

    def _scores_of(self, words: "Words") -> np.ndarray:
        """Scores of distinct words by language, with their characters in the last column."""
        if self.seen is None:
            self.seen = np.zeros(1, np.uint64), np.zeros((1, len(self.languages) + 1))
        keys, known = self.seen
        at = np.minimum(np.searchsorted(keys, words.keys), len(keys) - 1)
        scores = known[at]
        new = np.flatnonzero(keys[at] != words.keys)
        if len(new):
            spelled = words.spelled(new)
            parts = [w[i : i + LONGEST_PART] for w in spelled for i in range(0, len(w), LONGEST_PART)]
            starts = np.cumsum([0] + [-(-len(w) // LONGEST_PART) for w in spelled[:-1]])
            sizes = np.array([len(p) for p in parts])
            scores[new] = np.add.reduceat(np.column_stack((self.word_scores(parts), sizes)), starts)
        if len(keys) < self.REMEMBERED:
            keys = np.concatenate((keys, words.keys[new]))
            order = np.argsort(keys)
            self.seen = keys[order], np.concatenate((known, scores[new]))[order]
        return scores


class Words:
    """The words of a batch: runs of letters, lower-cased.

    ``owner`` is each word's text and ``place`` its position in ``keys``, which
    holds one hash for each distinct word.
    """

    def __init__(self, texts: pa.Array):
        if not pc.all(pc.string_is_ascii(texts)).as_py():
            texts = pc.replace_substring_regex(texts, _BETWEEN, " ")
        block = TextBlock.of(texts).lower()
        begins, ends = block.runs(_NO_LETTER)
        self.owner = block.owners(begins)
        self.keys, first, self.place = np.unique(block.hashes(begins, ends), return_index=True, return_inverse=True)
        self._data, self._begins, self._ends = block.data, begins[first], ends[first]

    def spelled(self, chosen: np.ndarray) -> list[str]:
        """Distinct words as text, each with a space before it."""
        data = self._data.tobytes()
        spans = zip(self._begins[chosen].tolist(), self._ends[chosen].tolist())
        return [" " + data[a:b].decode("utf-8", "replace").lower() for a, b in spans]


def labelled_texts(docs: DataFrame, label: str = "lang", text: str = "text") -> DataFrame:
    """All different texts of each label, as ``label`` and ``text``.

    Copies of a text count once. Only the ``MOST_LABELS`` labels with the most
    texts are learned.
    """
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).alias("label"), F.col(text).alias("text"))
    sizes = known.groupBy("label").agg(F.count_distinct(F.xxhash64("text")).alias("count")).orderBy(F.desc("count"), "label").limit(MOST_LABELS)
    return known.join(F.broadcast(sizes), "label", "left_semi").distinct()


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word``, or part of a long one, occurs in the texts of a ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = Words(batch.column("text"))
            words = found.spelled(np.arange(len(found.keys)))
            names, label = np.unique(np.array(batch.column("label").to_pylist(), object), return_inverse=True)
            keys, counts = np.unique(label[found.owner] * max(1, len(words)) + found.place, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[k // len(words)] for k in keys], pa.string()),
                    pa.array([words[k % len(words)] for k in keys], pa.string()),
                    pa.array(counts, pa.int64()),
                ],
                ["label", "word", "n"],
            )

    counts = texts.select("label", "text").mapInArrow(count, "label string, word string, n long")
    starts = F.sequence(F.lit(1), F.length("word"), F.lit(LONGEST_PART))
    parts = F.transform(starts, lambda start: F.substring("word", start, F.lit(LONGEST_PART)))
    return counts.select("label", F.explode(parts).alias("word"), "n").groupBy("label", "word").agg(F.sum("n").alias("n"))


def learn_languages(texts: DataFrame, pieces: list[str], rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities on all ``texts``, which have a ``label`` each.

    Spark counts the words. Each round shares every word's count among
    its pieces by the current probabilities, summed over all segmentations.
    """
    limit_batches(texts.sparkSession)
    counts = store(_word_counts(texts).sortWithinPartitions("label"))  # words of a language lie together
    languages = sorted(r.label for r in counts.select("label").distinct().collect())
    model = LanguageModel(languages, PieceTable(pieces), np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)))
    model.chances[-1] = 0
    for _ in range(rounds if languages else 0):
        with short_lived_shuffles(texts.sparkSession):
            found = _expected_counts(counts, model).toArrow()
        shares = np.full((len(pieces) + 1, len(languages)), 0.01)
        shares[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy() * _FRACTION
        shares[-1] = 0
        model.chances = shares / shares.sum(0)
    return model


def _expected_counts(counts: DataFrame, model: LanguageModel) -> DataFrame:
    """How often each ``piece`` is expected in each ``language``, in ``_FRACTION``."""
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _WORDS_AT_ONCE:
                yield from _expected(shared.value, pa.Table.from_batches(held))
                held = []
        if held:
            yield from _expected(shared.value, pa.Table.from_batches(held))

    found = counts.mapInArrow(expect, "piece int, language int, n long")
    return found.groupBy("piece", "language").agg(F.sum("n").alias("n"))


def _expected(model: LanguageModel, counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """Expected pieces of some words, one batch a language."""
    for label in counts["label"].unique().to_pylist():
        column = model.languages.index(label)
        own = counts.filter(pc.equal(counts["label"], label))
        sums = np.zeros(len(model.chances), np.int64)
        _add_expected(model, own["word"].to_pylist(), own["n"].to_numpy().astype(float), column, sums)
        found = np.flatnonzero(sums[:-1])
        columns = found.astype(np.int32), np.full(len(found), column, np.int32), sums[found]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["piece", "language", "n"])


def _add_expected(model: LanguageModel, words: list[str], weights: np.ndarray, column: int, out: np.ndarray) -> None:
    """Add how often each piece is expected in the words of one language."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        codes = _codes([words[i] for i in chosen])
        found = [model.pieces.starting_at(codes, i) for i in range(size)]
        chance = lambda i, k: model.chances[found[i][k - 1], column]
        ahead = [np.ones(len(chosen))]
        for j in range(1, size + 1):
            value = sum(ahead[j - k] * chance(j - k, k) for k in range(1, min(LONGEST_PIECE, j) + 1))
            ahead.append(np.where(value > 0, value, ahead[-1] * _UNKNOWN))
        behind = [np.ones(len(chosen)) for _ in range(size + 1)]
        for i in range(size - 1, -1, -1):
            value = sum(behind[i + k] * chance(i, k) for k in range(1, min(LONGEST_PIECE, size - i) + 1))
            behind[i] = np.where(value > 0, value, behind[i + 1] * _UNKNOWN)
        for i in range(size):
            for k in range(1, min(LONGEST_PIECE, size - i) + 1):
                expected = ahead[i] * chance(i, k) * behind[i + k] / ahead[size] * weights[chosen]
                np.add.at(out, found[i][k - 1], np.rint(expected / _FRACTION).astype(np.int64))


def _predicted(model: LanguageModel, texts: pa.Array) -> pa.Array:
    totals, words, size = model.text_scores(texts)
    scores = totals / np.maximum(1, words)[:, None]
    share = np.exp(scores - scores.max(1, keepdims=True))
    best, rows = scores.argmax(1), np.arange(len(texts))
    names = pa.array([model.languages[i] for i in best], pa.string())
    values = share[rows, best] / share.sum(1), totals[rows, best], size
    return pa.StructArray.from_arrays([names, *map(pa.array, values)], ["language", "score", "fit", "size"])


def language_of(docs: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from text to ``language``, ``score``, ``fit`` and ``size``.

    The score is the language's share of the probability of an average word, 0
    to 1. ``fit`` is the text's natural log probability in that language and
    ``size`` its characters in words. A text that is null or has no letter is
    ``und`` with zeros.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double,fit:double,size:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            found = [_predicted(model, part) for part in text_slices(texts)]
            yield pa.concat_arrays(found)

    once = predict.asNondeterministic()  # else a filter on the result predicts again

    def column(text: Column) -> Column:
        unknown = F.struct(F.lit(UNDETERMINED).alias("language"), *[F.lit(0.0).alias(c) for c in ("score", "fit", "size")])
        if not model.languages:
            return unknown
        return F.when(text.rlike(r"\p{L}"), once(text)).otherwise(unknown)

    return column


def explained(found: DataFrame) -> Callable[[Column], Column]:
    """A column function from a prediction to whether its language explains the text.

    ``found`` has the predictions of all labelled texts, as ``p``. The median of their
    log probability per character is typical. A text is not explained if its own
    is more than ``UNLIKELY`` times as low. ``STEADY`` typical characters are added to
    it, as a few words say little.
    """
    # Rounded, there are few different values for the median, however many texts.
    rate = F.round(F.col("p.fit") / F.col("p.size"), 3)
    typical = found.where("p.size > 0").select(F.median(rate)).first()[0]
    if typical is None:  # nothing to compare with
        return lambda p: p.getField("language") != UNDETERMINED
    fit = lambda p: (p.getField("fit") + STEADY * typical) / (p.getField("size") + STEADY)
    return lambda p: (p.getField("language") != UNDETERMINED) & (fit(p) >= UNLIKELY * typical)
