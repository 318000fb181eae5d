"""Alignment of two tokenizers' tokens over the same texts.

Both vocabularies encode the same bytes, a space and the text. Where tokens of
both end at the same byte, the text falls into groups, and two tokens whose
bytes overlap are linked. A link counts for more, the more documents hold the same two
tokens linked.

Very long documents are aligned in parts, over several tasks. A part is cut only
where no token of either side can reach across: before a single space between
two other characters. What lies between its first and last cut is closed and is
aligned at once. The text before the first cut stays open, and so does the text
after the last. These fragments form a monoid: joining two of them closes the
text between their cuts, and the order in which neighbours are joined does not
matter. A tree of joins composes all fragments of a document.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinekpi.llm.bpe import BytePairCodec
from cinekpi.llm.hot_keys import join_counts
from cinekpi.llm.pieces import SPACE_MARK, PieceEncoder
from cinekpi.llm.text_blocks import limit_batches, slices
from cinekpi.session import shared_dir

#: Characters of a part; longer documents are cut.
PART = 1 << 15
#: Neighbouring fragments that one task joins at a time.
FAN = 16

CUT = re.compile(r"(?<=\S) (?=\S)")

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = """row long, at long, text string, exact boolean, n_a long, n_b long, n_groups long, n_links long,
    groups string, pairs array<long>, links array<int>"""
_FRAGMENTS = "row long, part long, cut long, head string, tail string, at long, text string"


class Fragment(NamedTuple):
    """The open ends of a stretch of text; ``tail`` is None where it has no cut.

    ``cut`` numbers the part that holds the first cut.
    """

    cut: int | None
    head: str
    tail: str | None


def fragment(part: int, text: str) -> tuple[Fragment, str]:
    """The open ends of a part, and the closed text between its cuts."""
    cuts = [m.start() for m in CUT.finditer(text)]
    if not cuts:
        return Fragment(None, text, None), ""
    return Fragment(part, text[: cuts[0]], text[cuts[-1] :]), text[cuts[0] : cuts[-1]]


def join(left: Fragment, right: Fragment) -> tuple[Fragment, str]:
    """Two neighbours as one fragment, and the text that this closes."""
    if left.tail is None:
        return Fragment(right.cut, left.head + right.head, right.tail), ""
    if right.tail is None:
        return Fragment(left.cut, left.head, left.tail + right.head), ""
    return Fragment(left.cut, left.head, right.tail), left.tail + right.head


class Aligner:
    """Both tokenizers, from the content of their vocabulary files."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        for token in spec["added_tokens"]:  # their names are plain text here
            spec["model"]["vocab"].pop(token["content"], None)
        self.codec = BytePairCodec(json.dumps(spec | {"added_tokens": []}))
        self.pieces = PieceEncoder(piece_model)
        names = [self.codec.core.decode_single_token_bytes(i) for i in range(self.codec.core.max_token_value + 1)]
        self.sizes = np.array([len(n) for n in names])
        self.names = [n.replace(SPACE_MARK.encode(), b" ") for n in self.pieces.names]
        if any(re.search(rb"[^ ] ", n) for n in self.names):
            raise ValueError("pieces must not reach across the start of a space")
        self.piece_sizes = np.array([len(n) for n in self.names])
        written = lambda n, end: np.array([f"{i}{end}" for i in range(n)], object)
        self.written = written(len(self.sizes), ","), written(len(self.sizes), "|")
        self.pieces_written = written(len(self.names), ","), written(len(self.names), ";")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; a text whose pieces do not spell it has none."""
        plain = self.pieces.plain.encode([t for t in texts if len(t) <= self.pieces.chunk], num_threads=1)
        short = iter(plain)
        left, right = [], []
        for text in texts:
            ids = next(short) if len(text) <= self.pieces.chunk else self.pieces.encode_plain(text)
            spelt = SPACE_MARK not in text  # the only character that pieces do not give back
            left.append(self.codec.encode(text) if spelt else [])
            right.append(ids if spelt else [])
        return left, right

    def align(self, texts: list[str], digest: bool) -> pa.StructArray:
        """Counts, groups and distinct links of each text, which starts with a space.

        All texts are worked through as one stream of tokens: the end of a text is
        a common end of both sides. ``groups`` is a digest, or else the written groups.
        """
        left, right = self.encode(texts)
        n_a, n_b = np.array([*map(len, left)], np.int64), np.array([*map(len, right)], np.int64)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (left, right))
        ends_a, ends_b = np.cumsum(self.sizes[a]), np.cumsum(self.piece_sizes[b])
        both = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")  # two sorted runs
        repeated = both[1:] == both[:-1]
        common = both[1:][repeated]
        stops = np.append(0, np.cumsum(self.sizes[a]))[np.cumsum(n_a)]  # the last byte of each text
        n_groups = np.diff(np.searchsorted(common, stops, "right"), prepend=0)

        # Between two neighbouring ends of either side lies exactly one link.
        ends = both[np.append(~repeated, True)] if len(both) else both
        link = a[np.searchsorted(ends_a, ends)] * len(self.names) + b[np.searchsorted(ends_b, ends)]
        n_links = np.diff(np.searchsorted(ends, stops, "right"), prepend=0)
        owner = np.repeat(np.arange(len(texts)), n_links)
        order = np.lexsort((link, owner))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(link[order]) != 0) | (np.diff(owner[order]) != 0)
        first = np.flatnonzero(new)
        offsets = np.searchsorted(owner[order][first], np.arange(len(texts) + 1)).astype(np.int32)
        times = np.diff(np.append(first, len(order))).astype(np.int32)

        fields = {
            "exact": pa.array(n_a > 0),
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(n_groups),
            "n_links": pa.array(n_links),
            "groups": pa.array(self._write(a, b, ends_a, ends_b, common, n_a + n_b, digest), pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, link[order][first]),
            "links": pa.ListArray.from_arrays(offsets, times),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _write(self, a, b, ends_a, ends_b, common, sizes, digest: bool) -> Iterator[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        ends_group = common[group_a] == ends_a, common[group_b] == ends_b
        side = lambda ids, last, words: np.where(last, words[1][ids], words[0][ids])
        words = np.concatenate((side(a, ends_group[0], self.written), side(b, ends_group[1], self.pieces_written)))
        place = np.concatenate((group_a * 2, group_b * 2 + 1))
        words = words[np.argsort(place, kind="stable")].tolist()
        at = 0
        for size in sizes.tolist():
            text = "".join(words[at : at + size])[:-1]
            yield hashlib.sha256(text.encode()).hexdigest() if digest and text else text
            at += size


@lru_cache(maxsize=2)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _batch(schema: pa.Schema, size: int, columns: dict[str, pa.Array | list]) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are not given are null."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def align_documents(docs: DataFrame, doc_id: str, text: str, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in each document.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links held by as many documents as any link of their
    byte-level token), ``count_sum`` (the documents that hold a link, summed
    over links) and ``groups_sha256``. Null and empty texts, and texts that the
    piece model cannot spell, have no tokens. Rows that repeat an id, or have
    none, are documents of their own.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    folder = f"{shared_dir(spark)}/alignment/{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = f"doc_id {numbered.schema['doc_id'].dataType.simpleString()}, {_ALIGNED}"
    schema, part_schema = (to_arrow_schema(T.StructType.fromDDL(c)) for c in (columns, _ALIGNED))

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align short documents, and hand on the parts of long ones."""
        aligner = _aligner(*shared.value)
        for batch in (part for b in batches for part in slices(b, "text")):
            texts = [" " + t if t else "" for t in batch["text"].to_pylist()]
            short = pa.array([len(t) <= PART for t in texts])
            found = aligner.align([t for t in texts if len(t) <= PART], digest=True)
            ids = batch.select(["row", "doc_id"]).filter(short)
            yield _batch(schema, len(found), dict(zip(ids.schema.names, ids.columns)) | dict(zip(found.type.names, found.flatten())))
            for i in np.flatnonzero(~np.array(short)):
                parts = [texts[i][at : at + PART] for at in range(0, len(texts[i]), PART)]
                same = {c: [batch[c][i].as_py()] * len(parts) for c in ("row", "doc_id")}
                yield _batch(schema, len(parts), same | {"at": range(len(parts)), "text": parts})

    def align_closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in (part for b in batches for part in slices(b, "text")):
            found = aligner.align(batch["text"].to_pylist(), digest=False)
            known = {"row": batch["row"], "at": batch["at"]}
            yield _batch(part_schema, len(found), known | dict(zip(found.type.names, found.flatten())))

    first = stored(numbered.mapInArrow(align_short, columns), "documents")
    short, parts = first.where("text is null"), first.where("text is not null")
    whole, links = short.select("row", "doc_id", "exact", *_COUNTS, "groups"), _links(short)
    last = parts.agg(F.max("at")).first()[0]
    if last is not None:
        closed = closed_texts(parts.select("row", "at", "text"), last + 1, stored)
        aligned = stored(closed.repartition("row", "at").mapInArrow(align_closed, _ALIGNED), "parts")
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "groups"))), lambda g: g.groups)
        sums = [F.sum(c).alias(c) for c in _COUNTS]
        groups = F.sha2(F.array_join(in_order, ";"), 256).alias("groups")
        long = stored(aligned.groupBy("row").agg(F.min("exact").alias("exact"), *sums, groups), "long")
        whole = whole.union(parts.where("at = 0").select("row", "doc_id").join(long, "row"))
        spread = _links(aligned).groupBy("row", "pair").agg(F.sum("times").alias("times"))
        links = links.union(spread.join(long.where("exact").select("row"), "row", "left_semi"))
    scored = whole.join(_link_scores(links, len(_aligner(*shared.value).names), stored), "row", "left")
    known = lambda c: F.when(F.col("exact"), F.col(c))
    numbers = [F.coalesce(known(c), F.lit(0)).cast("long").alias(c) for c in (*_COUNTS, "n_best", "count_sum")]
    return scored.select("doc_id", *numbers, F.coalesce(known("groups"), F.lit("")).alias("groups_sha256"))


def closed_texts(parts: DataFrame, n_parts: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Parts of documents as texts that no token crosses: ``row``, ``at``, ``text``.

    ``at`` orders the texts of a document. ``stored`` writes a table under a name.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(_FRAGMENTS))

    def rows(row: int, part: int, whole: Fragment, closed: list[tuple[int, str]]) -> pa.RecordBatch:
        """One fragment, and the closed texts beside it."""
        texts = [c for c in closed if c[1]]
        none = [None] * len(texts)
        return _batch(schema, len(texts) + 1, {
            "row": [row] * (len(texts) + 1), "part": [part, *none], "cut": [whole.cut, *none], "head": [whole.head, *none],
            "tail": [whole.tail, *none], "at": [None, *[at for at, _ in texts]], "text": [None, *[t for _, t in texts]],
        })

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, text in zip(*(batch[c].to_pylist() for c in ("row", "at", "text"))):
                ends, closed = fragment(at, text)
                yield rows(row, at, ends, [(2 * at + 1, closed)])

    def compose(group: pa.Table) -> pa.Table:
        """Join neighbouring fragments from left to right."""
        found = sorted(group.to_pylist(), key=lambda r: r["part"])
        whole, closed = Fragment(found[0]["cut"], found[0]["head"], found[0]["tail"]), []
        for r in found[1:]:
            whole, text = join(whole, Fragment(r["cut"], r["head"], r["tail"]))
            closed.append((2 * (r["cut"] or 0), text))
        return pa.Table.from_batches([rows(found[0]["row"], found[0]["part"] // FAN, whole, closed)])

    level = stored(parts.repartition("row", "at").mapInArrow(split, _FRAGMENTS), "fragments")
    texts = level.where("text is not null").select("row", "at", "text")
    while n_parts > 1:
        groups = level.where("text is null").groupBy("row", F.floor(F.col("part") / FAN))
        level = stored(groups.applyInArrow(compose, _FRAGMENTS), f"fragments_{n_parts}")
        texts = texts.union(level.where("text is not null").select("row", "at", "text"))
        n_parts = -(-n_parts // FAN)
    ends = level.where("text is null")
    head = ends.select("row", (2 * F.coalesce("cut", F.lit(0))).alias("at"), F.col("head").alias("text"))
    tail = ends.select("row", F.lit(2**62).alias("at"), F.col("tail").alias("text"))
    return texts.union(head.union(tail).where("text <> ''"))


def _links(aligned: DataFrame) -> DataFrame:
    """One row for each pair of tokens that a text holds linked, and how often."""
    return aligned.select("row", F.inline(F.arrays_zip("pairs", "links")).alias("pair", "times"))


def _link_scores(links: DataFrame, n_pieces: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``n_best`` and ``count_sum`` of each text."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("holders")), "pairs")
    total = counts.agg(F.sum("holders")).first()[0] or 0
    of_token = Window.partitionBy(F.floor(F.col("pair") / n_pieces))  # at most one row for each piece
    counts = counts.withColumn("best", F.col("holders") == F.max("holders").over(of_token))
    found = join_counts(links, counts, ["pair"], "holders", total)
    best = F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")
    return found.groupBy("row").agg(best, F.sum(F.col("times") * F.col("holders")).alias("count_sum"))
