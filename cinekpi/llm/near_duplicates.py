"""Groups of nearly equal texts, found with SuperMinHash and confirmed exactly.

Texts with equal shingle sets form one class, and only one of them goes on. The
signature of a class is cut into bands, and classes that share a band become
candidates of one family. Each family's full sets are then compared, and linked
classes are joined by union-find. A large family is dealt out in pairs of blocks
over several tasks, so no task holds more than two blocks and no pair becomes a
row. Only the links that connect something new are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.shingles import REGISTERS, shingle_sets, signatures
from cinekpi.llm.text_blocks import limit_batches, mix, text_slices
from cinekpi.session import materialize

#: Two texts are linked when 100 times their shared shingles reach this many
#: times the shingles of both.
PERCENT = 75
#: Registers in a band. At 75 % likeness, 32 bands of 4 miss a pair in 200,000.
BAND = 4
#: Signatures of texts this much alike, or less, are not compared in full. At 75 %
#: likeness that passes over a pair about once in 900 million times.
UNLIKE = 0.5
#: Shingles in a block of a family.
BLOCK_SHINGLES = 500_000

_SKETCH = "node long, n_shingles long, bands array<long>"


def _sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each document's class, set size and bands; ``text_key`` tells texts apart."""

    @F.arrow_udf(f"struct<{_SKETCH.replace(' ', ':').replace(',:', ',')}>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_sketch(part) for part in text_slices(texts)])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), sketch(F.col(text)).alias("s"))
    return rows.select("doc_id", "text_key", "s.*")


def _sketch(texts: pa.Array) -> pa.Array:
    hashes, starts = shingle_sets(texts)
    sizes = np.diff(starts)
    node = np.zeros(len(texts), np.uint64)
    if len(hashes):
        node[sizes > 0] = np.add.reduceat(mix(hashes), starts[:-1][sizes > 0])
    ranks = (np.where(sizes[:, None] > 0, signatures(hashes, starts), 0) * 2**32).astype(np.uint64)
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = mix((ranks * factors).reshape(len(texts), -1, BAND).sum(2))
    lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands.shape[1], bands.reshape(-1).view(np.int64))
    return pa.StructArray.from_arrays([pa.array(node.view(np.int64)), pa.array(sizes), lists], ["node", "n_shingles", "bands"])


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``a`` and ``b`` with the smallest node it reaches.

    Each round hangs larger neighbours, then smaller ones, on a node's smallest
    neighbour, until every component is a star. Returns ``node`` and ``root``.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.greatest("b", "low").alias("x"), F.col("low").alias("b")).withColumnRenamed("x", "a")
        edges = materialize(small.where("a <> b").union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        before = now


def _links(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of one pair of blocks that connect something new."""
    rows = pa.Table.from_batches(list(tables)).combine_chunks()
    nodes, own = rows["node"].to_numpy(), rows["block"].to_numpy()
    hashes, starts = shingle_sets(rows["text"].combine_chunks())
    sizes = np.diff(starts)
    marks = (signatures(hashes, starts) * 2**24).astype(np.uint32)
    groups = np.arange(len(nodes))
    within = rows["left"][0].as_py() == rows["right"][0].as_py()
    found = []
    for i in range(len(nodes) - 1):
        rest = np.arange(i + 1, len(nodes))
        rest = rest[(groups[rest] != groups[i]) & (within | (own[rest] != own[i]))]
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= PERCENT * np.maximum(sizes[rest], sizes[i])]
        alike = (marks[rest] == marks[i]).mean(1)
        order = np.argsort(-alike, kind="stable")
        for j in rest[order[alike[order] > UNLIKE]]:
            if groups[i] == groups[j]:
                continue
            a, b = hashes[starts[i] : starts[i + 1]], hashes[starts[j] : starts[j + 1]]
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * shared >= PERCENT * (len(a) + len(b) - shared):
                groups[groups == groups[j]] = groups[i]
                found.append((nodes[i], nodes[j]))
    left, right = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _compared(docs: DataFrame, sketches: DataFrame, families: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Links between classes of the same family, by comparing their full sets."""
    one = F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("one")
    members = sketches.join(families, "node").groupBy("node", "root").agg(one).select("node", "root", "one.*")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(sizes, "root").withColumn("block", F.pmod("node", "blocks").cast("int"))
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    same = (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id"))
    rows = texts.join(placed, same).select("root", "node", "block", "blocks", "text")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.select("root", "node", "block", "text", other).select(
        "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "text"
    )
    return dealt.groupBy("root", "left", "right").applyInArrow(_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of nearly equal texts that each document belongs to.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id that links
    reach) and ``kept`` (whether the document has that id). A text that is null
    or has no words is in a group of its own. Rows that repeat an id are compared
    by their texts; a null id is never the smallest if its group has another.
    """
    limit_batches(docs.sparkSession)
    sketches = materialize(_sketches(docs, doc_id, text))
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("node").agg(F.any_value("bands").alias("bands"))
    bands = classes.select("node", F.posexplode("bands").alias("number", "band"))
    lowest = bands.groupBy("number", "band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    candidates = bands.join(lowest, ["number", "band"]).select(F.col("node").alias("a"), F.col("low").alias("b"))
    families = components(candidates)
    linked = components(_compared(docs, full, families, doc_id, text))
    grouped = full.join(linked, "node", "left").withColumn("group", F.coalesce("root", "node"))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = grouped.join(names, "group").select("doc_id", "n_shingles", "component_id").union(alone)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
