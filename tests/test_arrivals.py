"""Files with old dates and unusual names count like any other.

All rows and file names are made up for the test.
"""

from __future__ import annotations

import gzip
import os
import time

from cinekpi import jobs
from cinekpi.schema import MOVIES_SCHEMA

HEADER = "movie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n"


def _deliver(spark, folder: str, name: str, movie_id: int, days_old: int) -> None:
    rows = spark.createDataFrame([(movie_id, "A", "1990", 100.0, "Drama", 1.0, 2.0, None)], MOVIES_SCHEMA)
    rows.toPandas().to_parquet(f"{folder}/{name}", coerce_timestamps="us", allow_truncated_timestamps=True)
    date = time.time() - days_old * 86400
    os.utime(f"{folder}/{name}", (date, date))


def test_stream_counts_a_file_dated_long_before_the_first(spark, scratch_dir):
    watched, root = f"{scratch_dir}/in", f"{scratch_dir}/job"
    os.makedirs(watched)
    _deliver(spark, watched, "first.parquet", 1, 0)
    jobs.keep_kpi_current(spark, watched, root, "decade_genre_rollup")
    _deliver(spark, watched, "second.parquet", 2, 30)
    found = jobs.keep_kpi_current(spark, watched, root, "decade_genre_rollup")
    assert [(r.decennie, r.mentions) for r in found.collect()] == [("1990", 2)]


def test_refresh_reads_names_with_spaces_and_signs(spark, scratch_dir):
    watched = f"{scratch_dir}/in put"
    os.makedirs(watched)
    _deliver(spark, watched, "a [1] 50%.parquet", 1, 0)
    found = jobs.refresh_rollup_table(spark, watched, f"{scratch_dir}/job")
    assert [r.mentions for r in found.collect()] == [1]


def test_every_export_file_is_read_whatever_its_name(spark, scratch_dir):
    names = ["a b.csv", "c[1].csv", "50% off.csv", "B.CSV", "old.csv.gz"]
    for number, name in enumerate(names):
        text = (HEADER + f"{number},T,1990,90,Drama,1,2\n").encode()
        data = gzip.compress(text) if name.endswith(".gz") else text
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(data)
        os.utime(f"{scratch_dir}/{name}", (1e9 + number * 1e7,) * 2)
    assert sorted(r.movie_id for r in jobs.read_catalogue_export(spark, scratch_dir).collect()) == [0, 1, 2, 3, 4]
    found = jobs.ingest_catalogue_export(spark, scratch_dir, f"{scratch_dir}/job")
    assert sorted(r.movie_id for r in found.collect()) == [0, 1, 2, 3, 4]
