"""Credentials in text: fixed patterns plus formats learned from examples.

The patterns find assignments to password-like names, access keys and long
hexadecimal strings. The learned part reads labelled credentials into a prefix
tree and merges its states wherever their continuations are statistically
compatible (Hoeffding bound). The result is a probabilistic automaton of the
credential format. A second automaton is learned from the ordinary words and
numbers around them. Every other token of a text, from six characters on, is
scored by both, and is reported when it is far more likely as a credential.

Spark counts the prefixes of all examples. The driver merges those that are
frequent, whose number does not grow with the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import limit_batches
from cinekpi.session import short_lived_shuffles, store

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "learned"
#: Order of kinds that start at the same character.
KINDS = (ASSIGN, ACCESS, HEX, LEARNED)
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: What every assignment to a password-like name contains, in lower case.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Tokens that may be a credential; all of them are scored.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{6,}")

#: Longer examples are learned by their beginning.
LONGEST_EXAMPLE = 200
#: A prefix is a state of its own if one in so many examples has it.
MOST_PREFIXES = 10_000
#: Steps in which the likelihoods of all credentials are compared.
_RATE_STEP = 1e-4

#: Characters that a format treats alike, as (name, number of members). Words
#: differ from random keys by their letters, so there only digits are alike.
WORD_CLASSES = dict.fromkeys("0123456789", ("9", 10))
KEY_CLASSES = WORD_CLASSES | dict.fromkeys("abcdef", ("f", 6)) | dict.fromkeys("ghijklmnopqrstuvwxyz", ("z", 20))
KEY_CLASSES |= dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", ("Z", 26))


def _assignments(text: str) -> list[re.Match]:
    lowered = text.lower()
    if not any(name in lowered for name in _NAMES):
        return []
    return [m for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= 6]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches, leftmost first and without overlap within a kind."""
    found = [(ASSIGN, m.start(), m.end()) for m in _assignments(text)]
    found += [(ACCESS, m.start(), m.end()) for m in _ACCESS_KEY.finditer(text)]
    found += [(HEX, m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of its examples."""

    END = ""

    def __init__(self, followers: Mapping[str, Mapping[str, int]], classes: dict[str, tuple[str, int]], confidence: float = 0.05):
        """``followers``: how often each symbol, or the ``END``, comes after each prefix."""
        self.classes = classes
        places = {prefix: i for i, prefix in enumerate(sorted({"", *followers}))}
        self.counts = [Counter(followers.get(prefix, {})) for prefix in places]
        self.moves = [
            {s: places[prefix + s] for s in counts if s != self.END and prefix + s in places}
            for prefix, counts in zip(places, self.counts)
        ]
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        self.overall = sum((self.counts[s] for s in self._reached()), Counter())
        #: By state and character, its log chance and the next state; filled when needed.
        self._steps: dict[tuple[int, str], tuple[float, int]] = {}

    def _reached(self) -> set[int]:
        """States that are left after merging."""
        found, left = {0}, [0]
        while left:
            new = set(self.moves[left.pop()].values()) - found
            found |= new
            left += new
        return found

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            margin = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            symbols = self.counts[a].keys() | self.counts[b].keys()
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > margin for s in symbols):
                return False
            pairs += [(self.moves[a][s], self.moves[b][s]) for s in self.moves[a].keys() & self.moves[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and its successors."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] += self.counts[b]
            for symbol, child in self.moves[b].items():
                if symbol in self.moves[a]:
                    pairs.append((self.moves[a][symbol], child))
                else:
                    self.moves[a][symbol] = child

    def _merge_states(self) -> None:
        """Keep a state, or merge it into the first kept state it agrees with."""
        kept, border = [0], [(0, s) for s in sorted(self.moves[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.moves[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._compatible(k, state)), None)
            if twin is None:
                kept.append(state)
                border += [(state, s) for s in sorted(self.moves[state])]
            else:
                self.moves[parent][symbol] = twin
                self._fold(twin, state)
                border = [(k, s) for k in kept for s in sorted(self.moves[k]) if self.moves[k][s] not in kept]

    def _step(self, state: int, char: str) -> tuple[float, int]:
        """A character's log chance in a state, smoothed by its share over all states."""
        symbol, width = self.classes.get(char, (char, 1))
        counts = self.counts[state]
        kinds = max(1, len(counts))
        # Without examples, all characters of a candidate are equally likely.
        share = (self.overall[symbol] + 0.01 * width) / (self.overall.total() + 0.01 * 66)
        chance = (counts[symbol] + kinds * share) / (counts.total() + kinds)
        return math.log(chance / width), self.moves[state].get(symbol, state)

    def log_likelihood(self, token: str) -> float:
        """Natural logarithm of the token's probability; unseen moves are rare."""
        state, total = 0, 0.0
        for char in token:
            step = self._steps.get((state, char))
            if step is None:
                step = self._steps[state, char] = self._step(state, char)
            total += step[0]
            state = step[1]
        return total


def _followers(examples: list[str], classes: dict[str, tuple[str, int]]) -> dict[str, Counter]:
    """What comes after each prefix of a few examples."""
    found: dict[str, Counter] = defaultdict(Counter)
    for example in examples:
        symbols = "".join(classes.get(char, (char, 1))[0] for char in example)
        for i in range(len(symbols) + 1):
            found[symbols[:i]][symbols[i : i + 1]] += 1
    return found


class FormatModel:
    """Tells credential-like tokens from ordinary ones by their likelihoods."""

    #: Tokens whose verdict a task keeps, as most words come again and again.
    REMEMBERED = 1 << 18

    def __init__(self, credentials: list[str], ordinary: list[str]):
        self.secret = FormatAutomaton(_followers(credentials, KEY_CLASSES), KEY_CLASSES) if credentials else None
        # Headings write any word in capitals.
        self.plain = FormatAutomaton(_followers(ordinary + [word.upper() for word in ordinary], WORD_CLASSES), WORD_CLASSES)
        rates = sorted(self.secret.log_likelihood(c) / len(c) for c in credentials if c) if self.secret else []
        #: Per character, what all but one in a hundred labelled credentials reach.
        self.floor = rates[len(rates) // 100] if rates else 0.0
        self._known: dict[str, bool] = {}

    def matches(self, token: str) -> bool:
        """Whether a token looks like a credential; verdicts on short ones are kept."""
        if self.secret is None:
            return False
        found = self._known.get(token)
        if found is None:
            found = self._judge(token)
            if len(token) <= 32 and len(self._known) < self.REMEMBERED:
                self._known[token] = found
        return found

    def _judge(self, token: str) -> bool:
        score = self.secret.log_likelihood(token)
        return score / len(token) >= self.floor and score > self.plain.log_likelihood(token) + math.log(1000)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All pattern matches, and learned ones that overlap none of them."""
        found = base_spans(text)
        more = [(LEARNED, m.start(), m.end()) for m in _CANDIDATE.finditer(text) if self.matches(m[0])]
        more = [s for s in more if not any(s[1] < end and start < s[2] for _, start, end in found)]
        return sorted(found + more, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """All labelled examples: different credentials and ordinary tokens.

    A credential is a value of six characters or more that a text assigns to a
    password-like name. Ordinary tokens are the others around it that no pattern
    matches. Returns ``value`` and ``credential``.
    """

    @F.arrow_udf("array<struct<value:string,credential:boolean>>")
    def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("value", pa.string()), ("credential", pa.bool_())]))
        for texts in batches:
            yield pa.array([_examples(t.as_py() or "") for t in texts], kind)

    named = F.lower(text)
    hint = named.contains("pass") | named.contains("secret") | named.contains("token") | named.contains("key")
    return store(docs.where(hint).select(F.explode(examples(F.col(text))).alias("e")).select("e.*").distinct())


def _examples(text: str) -> list[dict]:
    values = {m[1] for m in _assignments(text)}
    if not values:
        return []
    spans = base_spans(text)
    around = "".join(text[a:b] + " " for a, b in zip([0, *(s[2] for s in spans)], [*(s[1] for s in spans), len(text)]))
    words = set(_CANDIDATE.findall(around)) - values
    return [{"value": v[:LONGEST_EXAMPLE], "credential": v in values} for v in sorted(values | words)]


def learn_formats(examples: DataFrame) -> FormatModel:
    """A model from all rows of ``value`` and ``credential``."""
    examples = examples.where("value <> ''")
    secrets, words = examples.where("credential").select("value"), examples.where("not credential").select("value")
    model = FormatModel([], [])
    with short_lived_shuffles(examples.sparkSession):
        if found := _frequent_followers(secrets, KEY_CLASSES):
            model.secret = FormatAutomaton(found, KEY_CLASSES)
            model.floor = _common_rate(secrets, model.secret)
        # Headings write any word in capitals.
        plain = words.union(words.select(F.upper("value")))
        model.plain = FormatAutomaton(_frequent_followers(plain, WORD_CLASSES), WORD_CLASSES)
    return model


def _frequent_followers(values: DataFrame, classes: dict[str, tuple[str, int]]) -> dict[str, dict[str, int]]:
    """What comes after each prefix that one in ``MOST_PREFIXES`` values has, counted over all values."""
    symbols = F.translate("value", "".join(classes), "".join(name for name, _ in classes.values()))
    step = lambda i: F.struct(F.substring("symbols", F.lit(1), i).alias("prefix"), F.substring("symbols", i + 1, F.lit(1)).alias("next"))
    alike = values.groupBy(symbols.alias("symbols")).agg(F.count("*").alias("n"))
    steps = alike.select(F.explode(F.transform(F.sequence(F.lit(0), F.length("symbols")), step)).alias("s"), "n")
    counts = steps.groupBy("s.prefix", "s.next").agg(F.sum("n").alias("n"))
    prefixes = counts.groupBy("prefix").agg(F.sum("n").alias("total"), F.collect_list(F.struct("next", "n")).alias("followers"))
    often = prefixes.where(F.col("total") * MOST_PREFIXES >= values.count())
    return {r.prefix: {f.next: f.n for f in r.followers} for r in often.collect()}


def _common_rate(secrets: DataFrame, automaton: FormatAutomaton) -> float:
    """The log likelihood per character that all but one in a hundred credentials reach."""
    shared = secrets.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array([shared.value.log_likelihood(v) / len(v) for v in values.to_pylist()], pa.float64())

    steps = secrets.select(F.floor(rate("value") / _RATE_STEP).alias("step")).groupBy("step").count().orderBy("step").toArrow()
    reached = np.cumsum(steps["count"].to_numpy())
    return float(steps["step"][int(np.searchsorted(reached, reached[-1] // 100, "right"))].as_py() * _RATE_STEP)


def span_finder(docs: DataFrame, model: FormatModel) -> Callable[[Column], Column]:
    """A column function from text to its spans, ends exclusive, in characters."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            found = (shared.value.spans(t.as_py() or "") for t in texts)
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)

    return find


def redactor(mark: str = "[SECRET]") -> Callable[[Column, Column], Column]:
    """A column function that replaces each span of a text by ``mark``."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([_replaced(t.as_py(), s.as_py() or [], mark) for t, s in zip(texts, found)], pa.string())

    return redact


def _replaced(text: str | None, spans: list[dict], mark: str) -> str | None:
    if text is None or not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join(out) + text[at:]
