"""Token ids of a piece vocabulary for texts of any length, and their number.

A piece vocabulary merges characters over a whole text at once, so a huge text
would need many times its size in memory. Such a text is encoded in chunks that
overlap. The next chunk starts at a token boundary a little before the end of
the last one, and both are spliced after a token that they share there. If they
share none, the next chunk starts further back.

The result is exact. Merging gives a sequence of tokens exactly when it would
leave every two neighbours as they are, and each pair of neighbours in the
spliced sequence comes from the encoding of one chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinekpi.llm.text_blocks import limit_batches, text_slices

#: Characters of a chunk, and of its first overlap with the chunk before it.
CHUNK = 1 << 16
OVERLAP = 256

SPACE_MARK = "▁"

# Appended to a serialized model, this sets its normalizer's add_dummy_prefix to
# false: a repeated message field is merged into the one before it.
_NO_PREFIX = b"\x1a\x02\x18\x00"


class PieceEncoder:
    """Encoder for a serialized piece model that leaves characters as they are."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = SentencePieceProcessor(model_proto=model)
        self.plain = SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        self.chunk, self.overlap = chunk, overlap
        names = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.names = [b"%c" % int(n[3:5], 16) if self.library.is_byte(i) else n.encode() for i, n in enumerate(names)]
        self.sizes = np.array([len(n) for n in self.names])
        # Tokens that go on with a character: its later bytes, where it has no piece of its own.
        self.inside = np.array([self.library.is_byte(i) and n[0] & 0xC0 == 0x80 for i, n in enumerate(self.names)])

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, as the library gives them."""
        short = iter(self.library.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [next(short) if len(t) <= self.chunk else self.encode_plain(" " + t) for t in texts]

    def encode_plain(self, text: str) -> list[int]:
        """The ids of ``text`` alone, without the space that the library adds."""
        ids = np.array(self.plain.encode(text[: self.chunk]), np.int32)
        done = [ids]  # settled runs of tokens; the last one may still change at its end
        end = self.chunk
        while end < len(text):
            reach = min(end + self.chunk, len(text))
            overlap = self.overlap
            while True:
                kept, start = self._boundary(done[-1], text, end, overlap)
                ids = np.array(self.plain.encode(text[start:reach]), np.int32)
                shared = self._shared(done[-1][kept:], ids)
                if shared is not None or (not kept and len(done) == 1):
                    break
                if not kept:  # the overlap covers the whole run: take in the one before it
                    done[-2:] = [np.concatenate(done[-2:])]
                overlap *= 4
            last, first = shared or (0, 0)
            done[-1] = done[-1][: kept + last]
            done.append(ids[first:])
            end = reach
        return np.concatenate(done).tolist()

    def _boundary(self, ids: np.ndarray, text: str, end: int, overlap: int) -> tuple[int, int]:
        """The latest token that starts ``overlap`` or more characters before ``end``.

        Returns its index in ``ids``, a run of tokens that ends at ``end``, and
        the place in ``text`` where it starts.
        """
        at, size = len(ids), 0
        goal = len(text[max(0, end - overlap) : end].replace(" ", SPACE_MARK).encode())
        while at and (size < goal or self.inside[ids[at]]):
            at -= 1
            size += self.sizes[ids[at]]
        tail = b"".join(self.names[i] for i in ids[at:].tolist())
        return at, end - len(tail.decode())

    def _shared(self, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """The counts of tokens up to the first one that both sides hold at the same place."""
        ends, others = np.cumsum(self.sizes[left]), np.cumsum(self.sizes[right[: 4 * len(left) + 4]])
        _, a, b = np.intersect1d(ends, others, assume_unique=True, return_indices=True)
        same = np.flatnonzero((left[a] == right[b]) & ~self.inside[np.append(right, 0)[b + 1]])
        return (int(a[same[0]]) + 1, int(b[same[0]]) + 1) if len(same) else None


@lru_cache(maxsize=2)
def shared_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def token_counter(spark: SparkSession, vocabulary: str) -> Callable[[Column], Column]:
    """A column function ``count(text)``: how many tokens a text has.

    ``vocabulary`` is the path of a piece model, whose content is broadcast. A
    null or empty text has none, and names of special tokens are plain text.
    """
    limit_batches(spark)
    with open(vocabulary, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(shared.value)
        for texts in batches:
            parts = (encoder.encode_all(part.fill_null("").to_pylist()) for part in text_slices(texts))
            yield pa.array([len(ids) for part in parts for ids in part], pa.int64())

    return count
