"""Every query that SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from cinekpi import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
# Queries whose order is part of the result and fully determined.
ORDERED = {
    "genre_share",
    "genre_share_all",
    "genre_share_by_normal_form",
    "roi_by_genre",
    "roi_by_genre_all",
    "roi_by_genre_min_budget",
    "genre_frequencies",
    "top_genres",
    "runtime_by_decade",
    "decade_to_number",
}


def duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    for name in ("movies", "films_clean", "catalogue_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, sql_file, folder):
    name = sql_file.stem
    tables = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, sql_file.read_text())
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
