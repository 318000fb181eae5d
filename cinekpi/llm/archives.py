"""Web pages as WARC archives that are written once and read by index.

Every record is a gzip member of its own, so a reader can start at any record.
Writing returns an index of offset, length, URL and digest for each record.
Reading takes any selection of index rows, sorts them by offset, joins ranges
that lie close together into one read, and unpacks the records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinekpi.llm.text_blocks import limit_batches

RESPONSE, REVISIT = "response", "revisit"

#: Bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
#: Ranges with at most this many unwanted bytes between them are read at once.
READ_GAP = 64 << 10
#: Index rows are dealt to readers by stretches of this many bytes.
READ_STRETCH = 8 << 20

_HEADER_END = b"\r\n\r\n"
_INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(folder)


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: dict, payload: bytes, date: str) -> tuple[bytes, str, str]:
    """The record's bytes, its digest and its type."""
    kind = RESPONSE if page["refers_to"] is None else REVISIT
    digest = digest_of(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    body = head + _HEADER_END + (payload if kind == RESPONSE else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if kind == RESPONSE else f"<urn:page:{page['refers_to']}>",
        "WARC-Profile": None if kind == RESPONSE else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = ["WARC/1.1"] + [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(lines).encode() + _HEADER_END + body + _HEADER_END, digest, kind


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 0) -> DataFrame:
    """Write one record for each page below ``folder``; return the index.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest id is stored whole and the others refer to it. A null payload is
    empty. A page with a null id refers to an equal page that has one. Rows that
    repeat the largest id are all stored.

    ``folder`` must be reachable by every executor. A task that is run again
    writes new archives, and only the last run's index rows count.
    """
    limit_batches(pages.sparkSession)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    hashed = rows.withColumn("payload_key", F.sha1(F.encode("html", "UTF-8")))
    large = F.octet_length("html") >= revisit_from
    equal = hashed.where(large).groupBy("payload_key").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    stored = hashed.join(equal.select("payload_key", "stored"), "payload_key", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("stored"))
    prepared = stored.select("page_id", "url", "html", F.when(large & other, F.col("stored")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        archive, offset, name = None, 0, ""
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if archive is None or offset >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    archive = store.open_output_stream(f"{root}/{name}", compression=None)
                record, digest, kind = _record(page, page["html"].encode(), date)
                packer = zlib.compressobj(6, wbits=31)
                packed = packer.compress(record) + packer.flush()
                archive.write(packed)
                place = {"file": name, "offset": offset, "length": len(packed)}
                index.append({"page_id": page["page_id"], "url": page["url"], "digest": digest, "record_type": kind, **place})
                offset += len(packed)
            if index:
                yield pa.RecordBatch.from_pylist(index, _arrow_schema(_INDEX))
        if archive is not None:
            archive.close()

    _open_folder(folder)[0].create_dir(_open_folder(folder)[1], recursive=True)
    prepared.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _joined_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Index rows in order, in groups whose bytes are read at once."""
    group: list[dict] = []
    for row in rows:
        if group and (
            row["file"] != group[-1]["file"]
            or row["offset"] - group[-1]["offset"] - group[-1]["length"] > READ_GAP
            or row["offset"] - group[0]["offset"] > READ_STRETCH
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _unpacked(row: dict, packed: bytes) -> dict:
    record = zlib.decompress(packed, wbits=31)
    head, _, rest = record.partition(_HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(_HEADER_END)
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    if fields["WARC-Type"] == RESPONSE and (len(payload) != size or digest_of(payload) != digest):
        raise ValueError(f"damaged record at {row['file']}:{row['offset']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": row["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == RESPONSE else None,
    }


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows point to, each payload checked.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and ``payload``, which is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        for batch in batches:
            for group in _joined_ranges(batch.to_pylist()):
                start = group[0]["offset"]
                with store.open_input_file(f"{root}/{group[0]['file']}") as file:
                    data = file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                cut = lambda row: data[row["offset"] - start : row["offset"] - start + row["length"]]
                yield pa.RecordBatch.from_pylist([_unpacked(row, cut(row)) for row in group], _arrow_schema(_RECORDS))

    stretch = F.floor(F.col("offset") / READ_STRETCH)
    dealt = index.select("file", "offset", "length", "url").repartition("file", stretch)
    return dealt.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORDS)
