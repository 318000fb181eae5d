"""Fingerprints of texts as multisets of paragraphs, additive and comparable.

Each paragraph is hashed to a wide vector. A text's fingerprint is the sum of
its paragraphs' vectors, every lane modulo a power of two. The sum does not
depend on the order of paragraphs, and a paragraph is added or removed by adding
or subtracting its vector. Lines of text are paragraphs; a line is also cut
after words that a hash selects, about every eighth, so that an edit changes
only the parts around it.

The first lanes are uniform 64-bit numbers and decide equality. The other lanes
add +1 or -1 for each paragraph, modulo 2**32, more than any text has paragraphs. The squared length of the
difference of two such sums estimates how many paragraphs differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import SPACES, TextBlock, limit_batches, mix, slices

WIDE_LANES, SIGN_LANES = 2, 128
_SEEDS = mix(np.arange(1, WIDE_LANES + SIGN_LANES // 64 + 1, dtype=np.uint64))
_LINE_BREAK = 10


def _paragraphs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each paragraph of a block."""
    begins, ends = block.runs(SPACES)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = block.owners(begins)
    breaks = np.concatenate(([0], np.cumsum(block.data == _LINE_BREAK)))
    last = np.ones(len(begins), bool)
    last[:-1] = (owner[1:] != owner[:-1]) | (breaks[begins[1:]] != breaks[ends[:-1]])
    last |= block.hashes(begins, ends) % np.uint64(8) == 0
    first = np.concatenate(([True], last[:-1]))
    return block.hashes(begins[first], ends[last]), owner[first]


def fingerprints(texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Wide lanes (uint64) and sign lanes (int32), one row for each text.

    A null, empty or blank text has all lanes zero.
    """
    block = TextBlock.of(texts)
    values, owner = _paragraphs(block)
    wide = np.zeros((len(block), WIDE_LANES), np.uint64)
    signs = np.zeros((len(block), SIGN_LANES), np.int32)
    if len(values):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lanes = mix(values[:, None] + _SEEDS)
        wide[owner[starts]] = np.add.reduceat(lanes[:, :WIDE_LANES], starts)
        bits = np.unpackbits(np.ascontiguousarray(lanes[:, WIDE_LANES:]).view(np.uint8), axis=1)
        signs[owner[starts]] = np.add.reduceat(bits.view(np.int8) * np.int8(2) - np.int8(1), starts, dtype=np.int32)
    return wide, signs


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of paragraphs that two texts have in common, estimated from sign lanes."""
    a, b = a.astype(float), b.astype(float)
    total = (a**2).sum(1) + (b**2).sum(1)
    return np.clip(1 - ((a - b) ** 2).sum(1) / np.where(total, total, 1), 0, 1)


def as_text(wide: np.ndarray, signs: np.ndarray) -> list[str]:
    """Each fingerprint in hexadecimal."""
    rows = np.concatenate((wide.astype(">u8").view(np.uint8), signs.astype(">i4").view(np.uint8)), axis=1)
    return [r.tobytes().hex() for r in rows]


def from_text(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lanes of fingerprints in hexadecimal."""
    data = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), 8 * WIDE_LANES + 4 * SIGN_LANES)
    wide, signs = (np.ascontiguousarray(part) for part in np.split(data, [8 * WIDE_LANES], axis=1))
    return wide.view(">u8").astype(np.uint64), signs.view(">i4").astype(np.int32)


def insert_lines(prints: list[str], lines: list[str | None]) -> list[str]:
    """Fingerprints after whole lines were put anywhere into each text.

    ``lines`` has one or more lines for each text. The texts themselves are not needed.
    """
    return as_text(*(old + new for old, new in zip(from_text(prints), fingerprints(lines))))


def delete_lines(prints: list[str], lines: list[str | None]) -> list[str]:
    """Fingerprints after whole lines, which each text must hold, were taken out."""
    return as_text(*(old - gone for old, gone in zip(from_text(prints), fingerprints(lines))))


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, a copy edited with its successor's text, and compare.

    The next document is the one with the next smaller id, and the first one
    after the last. In the edited copy the last third of the characters is
    replaced by as many from the start of the next text, or all it has. Returns
    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited`` and
    ``near_next``. A null text counts as empty, a null id as the smallest, and
    rows that repeat an id follow each other in the order of their texts.

    Documents are dealt into ranges of ids. The first document of each range is
    also sent to the range before it, so a task needs no other task's rows.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    smallest = -(2**63)
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(smallest)).alias("key"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, keys.to_numpy()), pa.int32())

    dealt = rows.withColumn("part", range_of("key"))
    heads = sorted((r.part, r.key) for r in dealt.groupBy("part").agg(F.max("key").alias("key")).collect())
    follow = [(heads[i - 1][0], key) for i, (_, key) in enumerate(heads)]
    follow = spark.createDataFrame(follow, "part int, key long")  # one row for each range
    extra = rows.join(F.broadcast(follow), "key").select("part", "key", "doc_id", "text", F.lit(True).alias("extra"))
    return (
        dealt.select("part", "key", "doc_id", "text", F.lit(False).alias("extra"))
        .union(extra)
        .repartition("part")
        .sortWithinPartitions("part", "extra", F.desc("key"), "text")
        .select("doc_id", "text", "extra")
        .mapInArrow(_compare_neighbours, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {_COMPARED}")
    )


_COMPARED = (
    "n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; extra rows only serve as such."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        for part in slices(batch, "text"):
            both = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
            held = both.slice(len(both) - 1).to_batches()[0]
            own = np.flatnonzero(~both["extra"].to_numpy()[:-1])
            texts = both["text"].to_pylist()
            thirds = [len(texts[i]) // 3 for i in own]
            edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(own, thirds)]
            wide, signs = fingerprints(texts)
            edited_wide, edited_signs = fingerprints(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    both["doc_id"].take(pa.array(own)).combine_chunks(),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array(edited, pa.string()),
                    pa.array(as_text(wide[own], signs[own]), pa.string()),
                    pa.array(as_text(edited_wide, edited_signs), pa.string()),
                    pa.array(likeness(signs[own], edited_signs), pa.float64()),
                    pa.array(likeness(signs[own], signs[own + 1]), pa.float64()),
                ],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )
