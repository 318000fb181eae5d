"""Sets of word shingles, and SuperMinHash signatures of them.

A word is a run of characters other than ASCII white space, with A-Z in lower
case. A text's set holds the hashes of its distinct runs of ``SHINGLE`` words; a
shorter text is one shingle, and a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinekpi.llm.text_blocks import SPACES, TextBlock, mix

SHINGLE = 5
REGISTERS = 128
_PLACES = mix(np.arange(11, 11 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text starts."""
    block = TextBlock.of(texts).lower()
    begins, ends = block.runs(SPACES)
    words, owner = block.hashes(begins, ends), block.owners(begins)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    padded = np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    place = np.arange(len(words))
    left = first[1:][owner] - place  # words from here to the text's end
    hashes = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(_PLACES):
        hashes += np.where(left > i, padded[i : i + len(words)], np.uint64(0)) * factor
    hashes = mix(hashes)
    counts = np.diff(first)
    sets = [np.unique(hashes[a : a + max(n - SHINGLE + 1, min(n, 1))]) for a, n in zip(first, counts)]
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), starts


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SuperMinHash of each set, one row a set; empty sets keep infinite values.

    Each element deals out the ranks 0, 1, 2, ... to the registers in an order of
    its own, and a register keeps its smallest rank plus a random fraction. The
    ranks of an element exclude each other, which lowers the variance. A set is
    done as soon as no higher rank can lower any register; most are after two.
    """
    sets = len(starts) - 1
    out = np.full((sets, REGISTERS), np.inf)
    owner = np.repeat(np.arange(sets), np.diff(starts))
    steps = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
    for rank in range(REGISTERS):
        going = (out.max(1, initial=0) >= rank)[owner]
        hashes, owner = hashes[going], owner[going]
        if not len(hashes):
            break
        draw = mix(hashes + steps[rank])
        fraction = (draw >> np.uint64(32)).astype(float) / 2**32
        swap = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS - rank) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(hashes))
        if rank == 0:  # most elements are done with one rank, and need no order of their own
            register = first = swap
        elif rank == 1:
            order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(hashes), 1))
            order[rows, first[going]] = 0
        else:
            order = order[going]
        if rank:
            register = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, rank]
        np.minimum.at(out.reshape(-1), owner * REGISTERS + register, fraction + rank)
    return out
