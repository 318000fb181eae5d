"""Streams and incremental refreshes end equal to the batch jobs over all rows.

The catalogue parts are made up for the test and land in a watched folder one
at a time; each job run after an arrival is a restart from its checkpoint.
The last part holds a late row whose ``loaded_at`` is older than a row already
counted for the same film, and a repeated row.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cinekpi import jobs
from cinekpi.operators.versions import latest_by_key
from cinekpi.plans import kpis
from cinekpi.plans.rollup import decade_genre_rollup
from cinekpi.schema import MOVIES_SCHEMA
from cinekpi.sources import storage
from cinekpi.sources.catalogue_csv import read_catalogue_csv
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def _row(i, decade, runtime, genres, budget, revenue, days):
    return (i, f"Film {i}", decade, runtime, genres, budget, revenue, T0 + dt.timedelta(days=days))


PARTS = [
    [
        _row(1, "1990", 100.0, "Drama,Comedy", 10.0, 30.0, 1),
        _row(2, "1990", float("nan"), "Drama", 100.0, 50.0, 2),
        _row(3, None, 80.0, "Action", 5.0, 5.0, 3),
    ],
    [
        _row(4, "2000", 90.0, "Action,Drama", 20.0, 100.0, 4),
        _row(1, "1990", 105.0, "Drama", 10.0, 40.0, 9),
        _row(5, " 2000", 110.0, None, float("nan"), 20.0, 5),
    ],
    [
        _row(1, "1990", 99.0, "Comedy", 1.0, 2.0, 6),
        _row(6, "2010", None, "Horror,Horror,", 1.0, 101.0, 7),
        _row(6, "2010", None, "Horror,Horror,", 1.0, 101.0, 7),
    ],
]


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    paths = []
    for i, rows in enumerate(PARTS):
        path = str(folder / f"part{i}")
        spark.createDataFrame(rows, MOVIES_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return paths


@pytest.fixture(scope="module")
def all_rows(spark):
    return spark.createDataFrame([r for part in PARTS for r in part], MOVIES_SCHEMA)


def deliver(files, watch, run):
    os.makedirs(watch, exist_ok=True)
    result = None
    for i, src in enumerate(files):
        name = f"{i:03d}-{os.path.basename(src)}"
        hidden = os.path.join(watch, f".{name}.tmp")
        with open(src, "rb") as a, open(hidden, "wb") as b:
            b.write(a.read())
        os.rename(hidden, os.path.join(watch, name))
        result = run()
    return result


@pytest.mark.parametrize(
    "kpi, batch",
    [
        ("runtime_by_decade", kpis.runtime_by_decade),
        ("genre_share_all", lambda df: kpis.genre_share(df, None)),
        ("genre_share", lambda df: kpis.genre_share(df, 2)),
        ("genre_share_by_decade_all", lambda df: kpis.genre_share_by_decade(df, None)),
        ("roi_by_genre_all", lambda df: kpis.roi_by_genre(df, None)),
        ("decade_genre_rollup", decade_genre_rollup),
    ],
)
def test_kpi_stream_ends_equal_to_batch(spark, part_files, all_rows, scratch_dir, kpi, batch, monkeypatch):
    if kpi == "genre_share":
        monkeypatch.setattr(kpis, "GENRE_SHARE_TOP", 2)
    watch = os.path.join(scratch_dir, "watch")
    root = os.path.join(scratch_dir, "job")
    got = deliver(part_files, watch, lambda: jobs.keep_kpi_current(spark, watch, root, kpi))
    assert_same_rows(got.collect(), batch(all_rows).collect())
    again = jobs.keep_kpi_current(spark, watch, root, kpi)
    assert_same_rows(again.collect(), batch(all_rows).collect())


def test_latest_records_stream_ignores_late_older_rows(spark, part_files, all_rows, scratch_dir):
    watch = os.path.join(scratch_dir, "watch")
    root = os.path.join(scratch_dir, "job")
    got = deliver(part_files, watch, lambda: jobs.keep_latest_records_current(spark, watch, root))
    want = latest_by_key(all_rows, "movie_id", "loaded_at")
    assert_same_rows(got.collect(), want.select(*got.columns).collect())
    film1 = [r for r in got.collect() if r.movie_id == 1][0]
    assert film1.runtime_final == 105.0


def test_incremental_refresh_counts_each_file_once(spark, part_files, all_rows, scratch_dir):
    watch = os.path.join(scratch_dir, "watch")
    root = os.path.join(scratch_dir, "job")
    got = deliver(part_files, watch, lambda: jobs.refresh_rollup_table(spark, watch, root))
    assert_same_rows(got.collect(), decade_genre_rollup(all_rows).collect())
    rerun = jobs.refresh_rollup_table(spark, watch, root)
    assert_same_rows(rerun.collect(), decade_genre_rollup(all_rows).collect())


def test_csv_ingest_appends_each_file_once(spark, scratch_dir):
    export = os.path.join(scratch_dir, "export")
    os.makedirs(export)
    header = "movie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n"
    texts = [header + '1,"A, b",1990,90,Drama,1,2\n1,"A, b",1990,90,Drama,1,2\n', header + '2,"C\nd",2000,NA,,0,0\n']
    files = []
    for i, text in enumerate(texts):
        path = os.path.join(export, f"f{i}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        files.append(path)
    watch = os.path.join(scratch_dir, "watch")
    root = os.path.join(scratch_dir, "job")
    got = deliver(files, watch, lambda: jobs.ingest_catalogue_export(spark, watch, root))
    assert_same_rows(got.collect(), read_catalogue_csv(spark, export).collect())
    assert got.count() == 3


@pytest.mark.parametrize("written_before_the_stop", [0, 1, 3])
def test_latest_records_stream_resumes_after_a_stop_in_mid_batch(
    spark, part_files, all_rows, scratch_dir, monkeypatch, written_before_the_stop
):
    monkeypatch.setattr(storage, "FOLD", 2)
    watch, root = os.path.join(scratch_dir, "watch"), os.path.join(scratch_dir, "job")
    write, left = storage.write_batch_version, [written_before_the_stop]

    def write_or_stop(*args):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return write(*args)

    monkeypatch.setattr(storage, "write_batch_version", write_or_stop)
    with pytest.raises(Exception, match="stopped"):
        deliver(part_files, watch, lambda: jobs.keep_latest_records_current(spark, watch, root, 1))
    monkeypatch.setattr(storage, "write_batch_version", write)
    deliver(part_files, watch, lambda: None)
    got = jobs.keep_latest_records_current(spark, watch, root, 1)
    assert_same_rows(got.collect(), latest_by_key(all_rows, "movie_id", "loaded_at").select(*got.columns).collect())


def test_refresh_stopped_before_its_commit_counts_files_once(spark, part_files, all_rows, scratch_dir, monkeypatch):
    watch, root = os.path.join(scratch_dir, "watch"), os.path.join(scratch_dir, "job")
    deliver(part_files[:1], watch, lambda: jobs.refresh_rollup_table(spark, watch, root))
    deliver(part_files, watch, lambda: None)
    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "append_batch", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_rollup_table(spark, watch, root)
    got = jobs.refresh_rollup_table(spark, watch, root)
    assert_same_rows(got.collect(), decade_genre_rollup(all_rows).collect())


def test_folded_batches_are_read_once_from_few_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(storage, "FOLD", 3)
    batches = [b for b in range(29) if b not in (4, 8)]  # batches without rows are not written
    for b in batches:
        storage.append_batch(spark.range(b, b + 1).coalesce(1), scratch_dir, b, fold=lambda rows: rows.coalesce(1))
    folders = storage.batch_folders(scratch_dir)
    assert sorted(r.id for r in spark.read.parquet(*folders).collect()) == batches
    assert len(folders) == 3  # batches 0 to 26, 27 and 28
