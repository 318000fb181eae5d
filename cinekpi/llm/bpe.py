"""Byte-pair encoding of whole documents, and decoding back to text.

Ordinary text is cut at the vocabulary's split points and each piece is merged
on its own. A long stretch without a split point would take quadratic time, so
it is encoded as a tree: halves are cut until they are short, all leaves are
encoded in parallel threads, and neighbours are joined. A join encodes a window
of tokens around the seam again, and widens it until the window gives back the
outermost token on both sides. A token sequence is the encoding of its text
exactly when every neighbouring pair is, so the joined result is exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import SPACES, limit_batches, text_slices

#: Where byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes without a split point from which a stretch is encoded as a tree.
LONG_STRETCH = 2048


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file in JSON form."""

    def __init__(self, specification: str, threads: int = 2, leaf: int = LONG_STRETCH):
        spec = json.loads(specification)
        table = _printable_bytes()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(table[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in self.added}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("token ids must follow the order of the merges")
        self.core = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.splits = regex.compile(SPLIT_PATTERN)
        self.threads, self.leaf = threads, leaf

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of added tokens take their own id."""
        if len(text) <= self.leaf or self._longest_stretch(text) <= self.leaf:
            return self.core.encode(text, allowed_special="all", disallowed_special=())
        out: list[int] = []
        marks = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        at = 0
        for mark in marks.finditer(text):
            out += self._encode_plain(text[at : mark.start()])
            out.append(self.added[mark[0]])
            at = mark.end()
        return out + self._encode_plain(text[at:])

    def decode(self, ids: list[int]) -> str:
        return self.core.decode_bytes(ids).decode("utf-8", "replace")

    @staticmethod
    def _longest_stretch(text: str) -> int:
        data = np.frombuffer(text.encode(), np.uint8)
        space = SPACES[data]
        turns = np.flatnonzero(space[1:] != space[:-1])
        return int(np.diff(np.concatenate(([-1], turns, [len(data) - 1]))).max())

    def _encode_plain(self, text: str) -> list[int]:
        out: list[int] = []
        run = 0  # start of the short pieces that wait to be encoded together
        for piece in self.splits.finditer(text):
            if piece.end() - piece.start() > self.leaf:
                out += self.core.encode_ordinary(text[run : piece.start()])
                out += self._encode_tree(piece[0])
                run = piece.end()
        return out + self.core.encode_ordinary(text[run:])

    def _encode_tree(self, piece: str) -> list[int]:
        leaves = [piece[i : i + self.leaf] for i in range(0, len(piece), self.leaf)]
        parts = self.core.encode_ordinary_batch(leaves, num_threads=self.threads)
        while len(parts) > 1:
            pairs = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4
        while True:
            head, tail = left[max(0, len(left) - width) :], right[:width]
            whole = len(head) == len(left), len(tail) == len(right)
            try:
                window = self.core.encode_ordinary(self.core.decode_bytes(head + tail).decode())
            except UnicodeDecodeError:  # the window ends inside a character
                window = []
            if window and (whole[0] or window[0] == head[0]) and (whole[1] or window[-1] == tail[-1]):
                return left[: len(left) - len(head)] + window + right[len(tail) :]
            width *= 2


@lru_cache(maxsize=2)
def _codec(specification: str) -> BytePairCodec:
    return BytePairCodec(specification)


def codec_functions(spark: SparkSession, vocabulary: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode(text) -> ids`` and ``decode(ids) -> text``.

    ``vocabulary`` is the path of a byte-level vocabulary in JSON form. It is
    read once here and its content, whose size the file fixes, is broadcast.
    A null text counts as empty and gives no ids; no ids give an empty text.
    """
    limit_batches(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        kind = pa.list_(pa.int32())
        for texts in batches:  # a slice at a time, as Python's numbers take much memory
            yield pa.concat_arrays([pa.array([codec.encode(t.as_py() or "") for t in s], kind) for s in text_slices(texts)])

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for ids in batches:
            yield pa.array([codec.decode(i.as_py() or []) for i in ids], pa.string())

    return encode, decode
