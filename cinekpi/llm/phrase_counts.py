"""Exact counts of all phrases of up to three words, in bounded memory.

Each task counts in a shallow trie over word ids whose leaves are hash
containers. A container that outgrows its size bursts into a node of the trie.
Words are told apart by 64-bit hashes.
When a task holds enough phrases, all subtrees are spilled as a sorted run, with
the words that it needs. Runs are cut into cells and shuffled, and a cell's runs
are merged into final counts.

A phrase's cell depends on all its words, not on its first ones alone, as one
common prefix may hold a third of all phrases. Very large corpora are cut in
several steps, so that a run is never cut into too many cells at once.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import SPACES, TextBlock, limit_batches, mix, slices

#: Bytes of text whose phrases make up one cell.
CELL_BYTES = 8 << 20
#: Cells that a run is cut into at once.
CELLS_AT_ONCE = 2048
#: Phrases and words that a task holds before it spills them.
HELD = 1_000_000
#: Phrases that a hash container holds before it bursts.
BURST = 4096
#: Bytes of text that are cut into words at a time.
WINDOW = 1 << 20

#: Characters that end a piece of text; no phrase reaches across one.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
SEPARATORS = PIECE_ENDS | SPACES

# A phrase is one number: three word numbers of 21 bits, 0 where there is no word.
# The trie takes a number apart in digits of 7 bits, three for each word.
_WORD = 21
_DIGIT = 7
_MASK = (1 << _WORD) - 1

_PACKED = ["words", "lengths", "keys", "counts"]
_RUNS = f"cell long, lang string, {', '.join(f'{c} binary' for c in _PACKED)}"


class PhraseTrie:
    """Counts of phrases by the numbers of their words."""

    def __init__(self) -> None:
        self.ids: dict[int, int] = {}  # by the words' hashes
        self.words: list[bytes] = []
        self.root: Counter[int] | list = Counter()
        self.phrases = 0

    def __len__(self) -> int:
        return self.phrases + len(self.words)

    def add(self, words: "Words", known: int) -> None:
        """Count the phrases that end after the first ``known`` words."""
        distinct, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids, data = self.ids, words.data
        numbers = np.array([ids.setdefault(h, len(ids) + 1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(numbers > len(self.words))
        self.words += [data[a:b] for a, b in zip(words.begins[first[new]].tolist(), words.ends[first[new]].tolist())]
        word, pieces = numbers[places], words.pieces
        pair = np.flatnonzero(pieces[1:] == pieces[:-1]) + 1
        triple = np.flatnonzero(pieces[2:] == pieces[:-2]) + 2
        pair, triple = pair[pair >= known], triple[triple >= known]
        keys = np.concatenate((
            word[known:] << 2 * _WORD,
            word[pair - 1] << 2 * _WORD | word[pair] << _WORD,
            word[triple - 2] << 2 * _WORD | word[triple - 1] << _WORD | word[triple],
        ))
        self.root = self._insert(self.root, np.sort(keys), 3 * _WORD - _DIGIT)

    def _insert(self, node: Counter[int] | list, keys: np.ndarray, shift: int) -> Counter[int] | list:
        if isinstance(node, Counter):
            if len(node) + len(keys) <= BURST or shift < 0:
                self.phrases -= len(node)
                node.update(keys.tolist())
                self.phrases += len(node)
                return node
            node = self._burst(node, shift)
        bounds = np.searchsorted(keys >> shift & (1 << _DIGIT) - 1, np.arange((1 << _DIGIT) + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            node[i] = self._insert(node[i], keys[bounds[i] : bounds[i + 1]], shift - _DIGIT)
        return node

    @staticmethod
    def _burst(container: Counter[int], shift: int) -> list:
        """A node that holds the same phrases in containers by their next digit."""
        parts: list = [Counter() for _ in range(1 << _DIGIT)]
        for key, n in container.items():
            parts[key >> shift & (1 << _DIGIT) - 1][key] = n
        return parts

    def run(self) -> "Run":
        """All subtrees as one sorted run."""
        waiting, parts = [self.root], []
        while waiting:
            node = waiting.pop()
            if isinstance(node, list):
                waiting += node
            elif node:
                parts.append((np.fromiter(node, np.int64, len(node)), np.fromiter(node.values(), np.int64, len(node))))
        keys, counts = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(keys)
        return Run(pa.array(self.words, pa.binary()), np.fromiter(self.ids, np.uint64, len(self.ids)), keys[order], counts[order])


def _word_numbers(keys: np.ndarray) -> list[np.ndarray]:
    return [keys >> 2 * _WORD, keys >> _WORD & _MASK, keys & _MASK]


def _renumber(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    a, b, c = (places[w] for w in _word_numbers(keys))
    return a << 2 * _WORD | b << _WORD | c


class Run(NamedTuple):
    """Phrases in the order of their words' numbers: the words, each once, their hashes, and counts."""

    words: pa.BinaryArray
    hashes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, runs: list["Run"]) -> "Run":
        words = pa.concat_arrays([r.words for r in runs])
        hashes, first, places = np.unique(np.concatenate([r.hashes for r in runs]), return_index=True, return_inverse=True)
        parts = np.split(places + 1, np.cumsum([len(r.words) for r in runs])[:-1])
        keys = np.concatenate([_renumber(r.keys, np.append(0, p)) for r, p in zip(runs, parts)])
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.add.reduceat(np.concatenate([r.counts for r in runs])[order], starts)
        return cls(words.take(pa.array(first)), hashes, keys[starts], counts)

    def cut(self, step: int, cells: int) -> Iterator[tuple[int, "Run"]]:
        """The run in ``cells`` parts by the hash of its phrases, whose digit ``step`` names."""
        hashes = np.append(np.uint64(0), self.hashes)
        a, b, c = (hashes[w] for w in _word_numbers(self.keys))
        cell = (mix(mix(mix(a) + b) + c) // np.uint64(step) % np.uint64(cells)).astype(np.int16)
        order = np.argsort(cell, kind="stable")
        bounds = np.searchsorted(cell[order], np.arange(cells + 1))
        places = np.zeros(len(hashes), np.int64)
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            part = order[bounds[i] : bounds[i + 1]]
            keys = self.keys[part]
            places[np.concatenate(_word_numbers(keys))] = 1
            places[0] = 0
            used = np.flatnonzero(places)
            places[used] = np.arange(1, len(used) + 1)
            words = self.words.take(pa.array(used - 1))
            yield i, Run(words, self.hashes[used - 1], _renumber(keys, places), self.counts[part])
            places[used] = 0

    def pack(self) -> list[bytes]:
        """Words, their lengths, keys and counts, compressed."""
        numbers = np.diff(np.frombuffer(self.words.buffers()[1], np.int32)), np.diff(self.keys, prepend=0), self.counts
        return [zstandard.compress(p, 1) for p in (self.words.buffers()[2] or b"", *map(_planes, numbers))]

    @classmethod
    def unpack(cls, words: bytes, lengths: bytes, keys: bytes, counts: bytes) -> "Run":
        data = zstandard.decompress(words)
        lengths, keys, counts = (_numbers(zstandard.decompress(p)) for p in (lengths, keys, counts))
        ends = np.cumsum(lengths)
        hashes = TextBlock(np.frombuffer(data, np.uint8), np.array([0, len(data)])).hashes(ends - lengths, ends)
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
        return cls(pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)]), hashes, np.cumsum(keys), counts)


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def _rows(parts: Iterator[tuple[int, str, Run]]) -> Iterator[pa.RecordBatch]:
    for cell, lang, run in parts:
        packed = [pa.array([p], pa.binary()) for p in run.pack()]
        yield pa.RecordBatch.from_arrays([pa.array([cell]), pa.array([lang]), *packed], ["cell", "lang", *_PACKED])


class Words(NamedTuple):
    """Words of a stretch of text, with their hashes and the number of the piece that each is in."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray


def _windows(block: TextBlock) -> Iterator[tuple[Words, int]]:
    """Words of the texts, window by window.

    A window takes in the last two words of the one before it; how many there
    are comes second.
    """
    at = start = 0
    while start < len(block.data):
        stop = start + WINDOW
        if stop < len(block.data):  # go on to the end of the word
            stop += int(np.argmax(np.append(SEPARATORS[block.data[stop:]], True)))
        window = TextBlock(block.data[at:stop], np.clip(block.starts - at, 0, stop - at))
        begins, ends = window.runs(SEPARATORS)
        ended = np.cumsum(PIECE_ENDS[window.data], dtype=np.int32)
        known = int(np.searchsorted(begins, start - at))
        if len(begins) > known:
            pieces = ended[begins] + window.owners(begins)
            yield Words(window.data.tobytes(), begins, ends, window.hashes(begins, ends), pieces), known
        at = at + int(begins[-2:][0]) if len(begins) else stop
        start = stop


def count_phrases(docs: DataFrame, text: str, lang: str, least: int) -> DataFrame:
    """Phrases of one to three words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``times``. A-Z count as a-z;
    words are parted by white space, and phrases end at punctuation and at line ends.
    Rows with no phrase and ``n_words`` 0 add up to all words of their language.
    Null texts hold no words, and a null language is ``und``.
    """
    limit_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    steps = [-(-size // CELL_BYTES) or 1]
    while steps[-1] > CELLS_AT_ONCE:
        steps[-1:] = [CELLS_AT_ONCE, -(-steps[-1] // CELLS_AT_ONCE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def spilled() -> Iterator[tuple[int, str, Run]]:
            for name, trie in tries.items():
                yield from ((cell, name, run) for cell, run in trie.run().cut(1, steps[0]))
            tries.clear()

        for batch in (part for b in batches for part in slices(b, "text")):
            for name in batch["lang"].unique().to_pylist():
                texts = batch.filter(compute.equal(batch["lang"], name))["text"]
                for words, known in _windows(TextBlock.of(texts).lower()):
                    tries.setdefault(name, PhraseTrie()).add(words, known)
                    if sum(map(len, tries.values())) > HELD:
                        yield from _rows(spilled())
        yield from _rows(spilled())

    def groups(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[tuple[int, str, Run]]:
        """Merged runs of each cell and language, which follow each other."""
        rows = (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist())
        for (cell, name), group in itertools.groupby(rows, lambda r: (r["cell"], r["lang"])):
            held: list[Run] = []
            for r in group:
                held.append(Run.unpack(*(r[c] for c in _PACKED)))
                if sum(len(h.keys) for h in held) > limit:
                    yield cell, name, Run.merged(held)
                    held = []
            if held:
                yield cell, name, Run.merged(held)

    def cut_again(step: int, cells: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cell, name, run in groups(batches, HELD):
                yield from _rows((cell * cells + i, name, part) for i, part in run.cut(step, cells))

        return cut

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, name, run in groups(batches, float("inf")):
            numbers = np.array(_word_numbers(run.keys))
            n_words = (numbers > 0).sum(0)
            kept = np.flatnonzero(run.counts >= least)
            words = [run.words.take(pa.array(row - 1, mask=row == 0)).cast(pa.string()) for row in numbers[:, kept]]
            phrases = compute.binary_join_element_wise(*words, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(kept) + 1)),
                    pa.concat_arrays([phrases, pa.nulls(1, pa.string())]),
                    pa.array(np.append(n_words[kept], 0), pa.int32()),
                    pa.array(np.append(run.counts[kept], run.counts[n_words == 1].sum())),
                ],
                ["lang", "phrase", "n_words", "times"],
            )

    together = lambda runs: runs.repartition("cell").sortWithinPartitions("cell", "lang")
    runs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).mapInArrow(count, _RUNS)
    for i in range(1, len(steps)):
        runs = together(runs).mapInArrow(cut_again(CELLS_AT_ONCE**i, steps[i]), _RUNS)
    return together(runs).mapInArrow(frequent, "lang string, phrase string, n_words int, times long")
