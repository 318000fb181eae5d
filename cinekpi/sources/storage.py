"""Output tables that are replaced whole, never left half written.

A job never deletes or overwrites an earlier output. Each run writes a new
version folder under the table's root, ``<root>/v<time>-<id>``, and Spark's
commit protocol writes ``_SUCCESS`` into it only when every task's files are
in place. Readers take the newest committed version. A run that stops part
way leaves an uncommitted folder that no reader sees; running the job again
writes a fresh version that supersedes everything before it. Removing old
versions is left to whoever owns the storage.

File listing goes through ``pyarrow.fs``, which reaches local disks, HDFS and
object stores by URI.
"""

from __future__ import annotations

import re
import shutil
import time
import uuid
from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"

# By default a file stream skips files dated a week before the newest one it
# saw. Copies may keep old dates, so streams take files of any age.
ANY_FILE_AGE = "36500d"

# Batches, or folders of folded batches, that are folded into one.
FOLD = 8


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return pafs.FileSystem.from_uri(path)


def literal_path(path: str) -> str:
    """A path for Spark's readers, in which no character stands for others."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def new_version_name() -> str:
    """A name that sorts after every earlier version written from this clock."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def exists(path: str) -> bool:
    filesystem, local = _filesystem(path)
    return filesystem.get_file_info(local).type != pafs.FileType.NotFound


def _version_names(root: str) -> list[str]:
    """Version folders under ``root``, committed or not, oldest first."""
    filesystem, local = _filesystem(root)
    if filesystem.get_file_info(local).type != pafs.FileType.Directory:
        return []
    return sorted(
        info.base_name
        for info in filesystem.get_file_info(pafs.FileSelector(local))
        if info.type == pafs.FileType.Directory and info.base_name.startswith("v")
    )


def current_version(root: str, marker: str = COMMIT_MARKER) -> str | None:
    """The newest version folder holding ``marker``; older ones are not checked."""
    filesystem, local = _filesystem(root)
    for name in reversed(_version_names(root)):
        if filesystem.get_file_info(f"{local}/{name}/{marker}").type == pafs.FileType.File:
            return f"{root.rstrip('/')}/{name}"
    return None


def join_files(spark: SparkSession, folder: str, target: str, start: bytes = b"") -> str:
    """Make ``target`` of ``start`` and the data files in ``folder``, in order; return it.

    One task copies bytes in small pieces. The file has a hidden name until it is whole.
    """
    filesystem, local = _filesystem(folder)
    parts = sorted(i.path for i in filesystem.get_file_info(pafs.FileSelector(local)) if i.base_name.startswith("part-"))
    hidden = f"{local}/.joined"

    def copy(_: int) -> None:
        files, _ = _filesystem(folder)
        with files.open_output_stream(hidden) as out:
            out.write(start)
            for part in parts:
                with files.open_input_stream(part, compression=None) as data:
                    shutil.copyfileobj(data, out, 1 << 22)

    spark.sparkContext.parallelize([0], 1).foreach(copy)
    filesystem.move(hidden, _filesystem(target)[1])
    return target


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    df.write.format(fmt).save(path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = current_version(root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(path)


def batch_version_name(batch_id: int) -> str:
    """A version name for a stream micro-batch; later batches sort later.

    A batch replayed after a failure writes another folder with the same
    prefix and the same rows, so readers may take any committed one.
    """
    return f"v{batch_id:020d}-{uuid.uuid4().hex[:8]}"


def write_batch_version(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    path = f"{root.rstrip('/')}/{batch_version_name(batch_id)}"
    df.write.format(fmt).save(path)
    return path


def _batch_folder(root: str, names: dict[int, list[str]], batch_id: int) -> str | None:
    """A committed folder of the batch; a replayed batch has several with the same rows."""
    filesystem, local = _filesystem(root)
    for name in names.get(batch_id, []):
        if filesystem.get_file_info(f"{local}/{name}/{COMMIT_MARKER}").type == pafs.FileType.File:
            return f"{root}/{name}"
    return None


def batch_folders(root: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest folders that hold every batch under ``root`` once, newest first.

    ``first`` and ``last`` narrow the batches. With ``n`` batches, about
    ``FOLD * log(n)`` folders are opened.
    """
    levels: list[tuple[str, dict[int, list[str]]]] = []
    while names := _version_names(folder := f"{root.rstrip('/')}/level{len(levels)}"):
        by_batch: dict[int, list[str]] = {}
        for name in names:
            by_batch.setdefault(int(name[1:].split("-", 1)[0]), []).append(name)
        levels.append((folder, by_batch))
    found = []
    at = last if last is not None else max(levels[0][1], default=-1) if levels else -1
    while at >= first:
        size = 1
        for level in reversed(range(len(levels))):
            if at - FOLD**level + 1 >= first and (path := _batch_folder(*levels[level], at)):
                found.append(path)
                size = FOLD**level
                break
        at -= size
    return found


def append_batch(df: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add a batch to the table at ``root``, which ``batch_folders`` reads.

    Every ``FOLD`` batches are folded into one folder, and every ``FOLD`` of
    those into a larger one, so each row is written again once a level. ``fold``
    may shrink the rows on the way. A run that stops before a fold is committed loses
    nothing: readers then take the smaller folders.
    """
    root = root.rstrip("/")
    write_batch_version(df, f"{root}/level0", batch_id)
    level = 1
    while (batch_id + 1) % FOLD**level == 0:
        parts = batch_folders(root, batch_id + 1 - FOLD**level, batch_id)
        rows = df.sparkSession.read.schema(df.schema).parquet(*parts)
        write_batch_version(fold(rows), f"{root}/level{level}", batch_id)
        level += 1
