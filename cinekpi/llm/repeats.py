"""Removal of passages that an earlier document already holds.

A window is a string of ``least`` bytes. Sorting every window of a corpus would
multiply its size, so windows are first gathered into runs: neighbours whose
smallest ``GRAM``-byte hash is the same. Equal windows always meet in the group
of that hash.

- A run that an earlier document repeats in full is settled by one hash.
- Other runs of the same group are cut out of their texts, and their suffixes
  are sorted. A stack scan over the common prefixes gives the intervals of this
  suffix array. Those whose occurrences differ in the byte before them are the
  maximal repeats, each with all of its occurrences.
- Groups that would be too large for a task, as of a very common phrase, are
  found in a sample. Their windows are sent one by one, each to the group of its
  own hash.

Tasks exchange Arrow tables, packed by destination, so that a shuffle moves few
rows and no text is sent more than it must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import TextBlock, limit_batches, mix, slices
from cinekpi.session import materialize

#: Bytes whose smallest hash names a window's group.
GRAM = 20
#: Windows in a run; longer runs, as in "-----", are cut.
LONGEST_RUN = 64
#: Suffixes that are sorted together, unless one group has more.
SORTED_AT_ONCE = 1 << 15
#: Runs that a task holds before it sends them.
RUNS_AT_ONCE = 1 << 19
#: Groups of about this many runs are split into single windows.
LARGE_GROUP = 1 << 15
#: Share of the texts in which large groups are looked for.
SAMPLED = 0.01
#: Bytes of text in a part, of which a task holds one at a time.
PART_BYTES = 1 << 28

_PACKED = "part int, content binary"
_ANY = -1  # byte before a run, which is not known and equals no other


def _pack(columns: dict[str, np.ndarray | pa.Array], parts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Rows dealt out by ``parts``, as one compressed table for each."""
    order = np.argsort(parts, kind="stable")
    table = pa.RecordBatch.from_pydict(columns).take(pa.array(order))
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1, append=-1))
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for a, b in zip(cuts, cuts[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_batch(table.slice(a, b - a))
        yield int(parts[order[a]]), sink.getvalue().to_pybytes()


def _rows(packed: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    parts, contents = zip(*packed) if (packed := list(packed)) else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(contents, pa.binary())], ["part", "content"])


def _unpack(contents: pa.ChunkedArray) -> pa.Table | None:
    tables = [pa.ipc.open_stream(c.as_buffer()).read_all() for c in contents]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


def window_runs(block: TextBlock, least: int) -> dict[str, np.ndarray]:
    """Runs of windows: ``text``, first byte ``at``, ``width``, ``mark``, ``digest``."""
    size = len(block.data)
    none = np.zeros(0, np.int64)
    if size < least:
        return {"text": none, "at": none, "width": none, "mark": none.astype(np.uint64), "digest": none.astype(np.uint64)}
    grams = np.arange(size - GRAM + 1)
    low = _smallest(block.hashes(grams, grams + GRAM), least - GRAM + 1)
    owner = np.repeat(np.arange(len(block)), np.diff(block.starts))[: len(low)]
    inside = np.arange(len(low)) + least <= block.starts[owner + 1]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(fresh)
    since = np.arange(len(low)) - begins[np.maximum(np.cumsum(fresh) - 1, 0)] if len(begins) else none
    fresh |= inside & (since % LONGEST_RUN == 0) if len(begins) else fresh
    begins = np.flatnonzero(fresh)
    closed = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
    width = closed - begins
    text = owner[begins]
    digest = block.hashes(begins, closed + least - 1)
    return {"text": text, "at": begins - block.starts[text], "width": width, "mark": low[begins], "digest": digest}


def single_windows(runs: dict[str, np.ndarray], block: TextBlock, least: int, large: np.ndarray) -> dict[str, np.ndarray]:
    """The runs, with those of ``large`` (sorted marks) cut into single windows.

    A window's hash becomes its mark, so that equal windows still meet.
    """
    place = np.minimum(np.searchsorted(large, runs["mark"]), len(large) - 1)
    if not len(large) or not (cut := large[place] == runs["mark"]).any():
        return runs
    width = runs["width"][cut]
    run = np.repeat(np.flatnonzero(cut), width)
    text = runs["text"][run]
    at = runs["at"][run] + np.arange(len(run)) - np.repeat(np.cumsum(width) - width, width)
    digest = block.hashes(block.starts[text] + at, block.starts[text] + at + least)
    windows = {"text": text, "at": at, "width": np.ones(len(run), np.int64), "mark": digest, "digest": digest}
    return {c: np.concatenate((runs[c][~cut], windows[c])) for c in runs}


def _large_groups(texts: DataFrame, least: int) -> np.ndarray:
    """Marks of about ``LARGE_GROUP`` runs or more, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            marks, n = np.unique(window_runs(TextBlock.of(part.column("text")), least)["mark"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(n)], ["mark", "n"])

    counted = texts.sample(SAMPLED, seed=1).mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    large = counted.where(F.col("n") >= LARGE_GROUP * SAMPLED).select("mark").toArrow()
    return np.sort(large["mark"].to_numpy().view(np.uint64))


def _number_of_parts(texts: DataFrame) -> int:
    """Enough parts for every task, and for parts of at most about ``PART_BYTES``."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def parts_of(doc: np.ndarray, key: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each text; copies in other documents lie elsewhere."""
    return (mix(key.astype(np.uint64) ^ mix(doc.astype(np.uint64))) % np.uint64(parts)).astype(np.int64)


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of a sorted suffix array, as (first, last, length).

    ``common[i]`` is the length that suffixes i and i + 1 share. ``before`` is the
    byte before each suffix, or negative if it equals no other. A repeat is
    maximal when its occurrences neither all go on alike nor all follow the same
    byte.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # [length, first, byte before all of them or negative]
    near = np.flatnonzero(common >= least)
    for i, length, left, right in zip(near.tolist(), common[near].tolist(), before[near].tolist(), before[near + 1].tolist()):
        if stack and last != i:  # a gap: nothing is shared across it
            _close(stack, 0, last, found)
        first, kind = i, left
        while stack and stack[-1][0] > length:
            size, first, kind = stack.pop()
            if kind < 0:
                found.append((first, i, size))
            if stack and stack[-1][0] >= length:
                stack[-1][2] = kind if stack[-1][2] == kind else _ANY
        if stack and stack[-1][0] == length:
            stack[-1][2] = right if stack[-1][2] == right else _ANY
        else:
            stack.append([length, first, right if kind == right else _ANY])
        last = i + 1
    if stack:
        _close(stack, 0, last, found)
    return found


def _close(stack: list[list[int]], length: int, last: int, found: list[tuple[int, int, int]]) -> None:
    while stack:
        size, first, kind = stack.pop()
        if kind < 0:
            found.append((first, last, size))
        if stack:
            stack[-1][2] = kind if stack[-1][2] == kind else _ANY


def repeats_in(strings: pa.Array, groups: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``least`` bytes or more among the strings of each group.

    Yields for all occurrences: the repeat's number, the string, where it starts,
    and its length. ``groups`` must be sorted.
    """
    offsets = np.frombuffer(strings.buffers()[1], np.int64 if pa.types.is_large_binary(strings.type) else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    sizes = np.diff(offsets)
    suffixes = np.maximum(sizes - least + 1, 0)
    total = np.concatenate(([0], np.cumsum(suffixes)))
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), len(groups)) if len(groups) else [0]
    at = 0
    while at < len(edges) - 1:
        stop = max(at + 1, int(np.searchsorted(total[edges], total[edges[at]] + SORTED_AT_ONCE, "right")) - 1)
        own = np.arange(edges[at], edges[stop])
        string = np.repeat(own, suffixes[own])
        start = np.arange(len(string)) - np.repeat(total[own] - total[own[0]], suffixes[own])
        length = sizes[string] - start
        width = int(length.max(initial=0))
        places = (offsets[string] + start)[:, None] + np.arange(width)
        letters = data[np.minimum(places, len(data) - 1)] * (np.arange(width) < length[:, None])
        keyed = np.concatenate((groups[string].astype(">u8").view(np.uint8).reshape(-1, 8), letters), axis=1)
        order = np.argsort(np.ascontiguousarray(keyed).view(f"S{width + 8}").reshape(-1), kind="stable")
        string, start, length, letters = string[order], start[order], length[order], letters[order]
        differ = letters[1:] != letters[:-1]
        common = np.where(differ.any(1), differ.argmax(1), width) if width else np.zeros(0, np.int64)
        common = np.minimum(common, np.minimum(length[1:], length[:-1])) * (groups[string[1:]] == groups[string[:-1]])
        before = np.where(start > 0, data[np.maximum(offsets[string] + start - 1, 0)].astype(np.int64), _ANY)
        if found := maximal_repeats(common, before, least):
            first, last, size = np.array(found).T
            counts = last - first + 1
            rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield np.repeat(np.arange(len(found)), counts), string[rows], start[rows], np.repeat(size, counts)
        at = stop


def _later(number: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have a larger ``doc`` than another with their ``number``."""
    lowest = np.full(int(number.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, number, doc)
    return doc > lowest[number]


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """The same number for rows that are equal in all columns."""
    order = np.lexsort(columns)
    new = np.any([np.diff(c[order], prepend=c[order][:1]) != 0 for c in columns], axis=0)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """Cut out every byte covered by ``least`` bytes that an earlier document has.

    Texts are taken as UTF-8 bytes, and documents come in the order of their ids;
    a null id is the last. Strings are judged on the texts as given, not on what is
    left of them. Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed
    stretches as start and end) and ``kept``, the other bytes. A null text is
    empty. Rows that repeat an id do not count as earlier than each other.
    """
    limit_batches(docs.sparkSession)
    last = F.lit(2**63 - 1)
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), last).alias("doc"), F.xxhash64(text).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    parts = _number_of_parts(rows)
    home = lambda t: parts_of(t["doc"], t["key"], parts)
    large = docs.sparkSession.sparkContext.broadcast(_large_groups(rows.select("text"), least))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        for part in (p for b in batches for p in slices(b, "text")):
            block = TextBlock.of(part.column("text"))
            runs = single_windows(window_runs(block, least), block, least, large.value)
            text = runs.pop("text")
            held.append(runs | {c: part.column(c).to_numpy()[text] for c in ("doc", "key")})
            if sum(len(r["at"]) for r in held) > RUNS_AT_ONCE:
                yield _rows(gathered(held))
                held = []
        if held:
            yield _rows(gathered(held))

    def gathered(held: list[dict[str, np.ndarray]]) -> Iterator[tuple[int, bytes]]:
        runs = {c: np.concatenate([r[c] for r in held]) for c in held[0]}
        # What an earlier text of this task repeats needs no other task.
        settled = _later(_numbered(runs["mark"], runs["digest"]), runs["doc"])
        where = np.where(settled, home(runs), (runs["mark"] % np.uint64(parts)).astype(np.int64))
        runs |= {c: np.where(settled, 0, runs[c]) for c in ("mark", "digest")}
        runs |= {"settled": settled, "at": runs["at"].astype(np.uint32), "width": runs["width"].astype(np.uint8)}
        return _pack(runs, where)

    def settle(table: pa.Table) -> pa.Table:
        """Runs that are repeats in full, and runs whose bytes must be compared."""
        packed = _unpack(table["content"])
        runs = {name: packed[name].to_numpy() for name in packed.column_names}
        open_ = np.flatnonzero(~runs["settled"])
        mark, digest, doc = runs["mark"][open_], runs["digest"][open_], runs["doc"][open_]
        group, same = _numbered(mark), _numbered(mark, digest)
        repeated = _later(same, doc)
        kinds = np.unique(np.stack((group, same)), axis=1)[0] if len(group) else group
        several = np.bincount(kinds, minlength=1)[group] > 1 if len(group) else repeated
        runs["settled"][open_[repeated]] = True
        chosen = np.concatenate((np.flatnonzero(runs["settled"]), open_[~repeated & several]))
        out = {c: runs[c][chosen] for c in ("settled", "mark", "doc", "key", "at", "width")}
        return pa.Table.from_batches([_rows(_pack(out, home(out)))])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            columns = {c: part.column(c) for c in ("doc", "key", "text")}
            yield _rows(_pack(columns, home({c: part.column(c).to_numpy() for c in ("doc", "key")})))

    def cut_out(texts: pa.Table, runs: pa.Table) -> pa.Table:
        """The bytes of the runs that must be compared, sent back to their groups."""
        texts, runs = _unpack(texts["content"]), _unpack(runs["content"])
        if texts is None or runs is None:
            return pa.Table.from_batches([_rows(iter(()))])
        runs = runs.filter(pa.compute.invert(runs["settled"]))
        block, row = TextBlock.of(texts["text"].combine_chunks()), _places(texts, runs)
        begins = block.starts[row] + runs["at"].to_numpy()
        ends = begins + runs["width"].to_numpy() + least - 1
        data = block.data.tobytes()
        strings = pa.array([data[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())
        columns = {c: runs[c].combine_chunks() for c in ("mark", "doc", "key", "at")} | {"bytes": strings}
        return pa.Table.from_batches([_rows(_pack(columns, (runs["mark"].to_numpy() % np.uint64(parts)).astype(np.int64)))])

    def compare(table: pa.Table) -> pa.Table:
        """Occurrences of maximal repeats after the first document that has them."""
        runs = _unpack(table["content"]).sort_by("mark").combine_chunks()
        doc, key, at = (runs[c].to_numpy() for c in ("doc", "key", "at"))
        found = [
            (doc[string[late]], key[string[late]], at[string[late]] + start[late], length[late])
            for number, string, start, length in repeats_in(runs["bytes"].combine_chunks(), runs["mark"].to_numpy(), least)
            if (late := _later(number, doc[string])).any()
        ]
        if not found:
            return pa.Table.from_batches([_rows(iter(()))])
        doc, key, at, length = (np.concatenate(c) for c in zip(*found))
        out = {"settled": np.ones(len(doc), bool), "doc": doc, "key": key, "at": at.astype(np.uint32)}
        out |= {"mark": np.zeros(len(doc), np.uint64), "width": np.minimum(length - least + 1, 255).astype(np.uint8)}
        return pa.Table.from_batches([_rows(_pack({c: out[c] for c in ("settled", "mark", "doc", "key", "at", "width")}, home(out)))])

    def remove(texts: pa.Table, runs: pa.Table) -> pa.Table:
        texts, runs = _unpack(texts["content"]), _unpack(runs["content"])
        return _without(texts, runs, least)

    by_mark = rows.mapInArrow(gather, _PACKED).groupBy("part").applyInArrow(settle, _PACKED)
    found = materialize(by_mark)
    texts = rows.mapInArrow(store, _PACKED)
    asked = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(cut_out, _PACKED)
    more = asked.groupBy("part").applyInArrow(compare, _PACKED)
    schema = "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    result = texts.groupBy("part").cogroup(found.union(more).groupBy("part")).applyInArrow(remove, schema)
    return result.select(F.nullif("doc", last).alias("doc_id"), "n_bytes", "removed", "kept")


def _places(texts: pa.Table, runs: pa.Table) -> np.ndarray:
    """The row in ``texts`` that each run belongs to."""
    key = np.stack((texts["doc"].to_numpy(), texts["key"].to_numpy()))
    order = np.lexsort(key)
    both = np.concatenate((key[:, order], np.stack((runs["doc"].to_numpy(), runs["key"].to_numpy()))), axis=1)
    number = _numbered(*both)
    first = np.full(int(number.max(initial=-1)) + 1, -1)
    first[number[: len(order)][::-1]] = order[::-1]
    return first[number[len(order) :]]


def _without(texts: pa.Table | None, runs: pa.Table | None, least: int) -> pa.Table:
    """Each text without what its settled runs cover."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("removed", spans), ("kept", pa.binary())])
    if texts is None:
        return schema.empty_table()
    block = TextBlock.of(texts["text"].combine_chunks())
    change = np.zeros(len(block.data) + 1, np.int32)
    same = _numbered(texts["doc"].to_numpy(), texts["key"].to_numpy())
    if runs is not None:
        runs = runs.filter(runs["settled"])
        begins = block.starts[row := _places(texts, runs)] + runs["at"].to_numpy()
        np.add.at(change, begins, 1)
        np.add.at(change, begins + runs["width"].to_numpy() + least - 1, -1)
    gone = np.cumsum(change[:-1], dtype=np.int32) > 0
    lead = np.full(int(same.max(initial=-1)) + 1, -1)
    lead[same[::-1]] = np.arange(len(same))[::-1]  # rows that repeat a text share its runs
    data, out = block.data, []
    for i, doc in enumerate(texts["doc"].to_pylist()):
        a, b = block.starts[lead[same[i]]], block.starts[lead[same[i]] + 1]
        edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).tolist()
        removed = [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]
        out.append({"doc": doc, "n_bytes": int(b - a), "removed": removed, "kept": data[a:b][~gone[a:b]].tobytes()})
    return pa.Table.from_pylist(out, schema)
