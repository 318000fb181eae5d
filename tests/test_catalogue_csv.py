"""CSV export reading and quarantine, against a plain Python parse of the same files.

The export files below are made up for the test: titles with commas, doubled
quotes and line breaks, columns in another order, an extra column, records
with a field too many or too few, missing tokens and non-numbers.
"""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cinekpi.schema import CSV_RECORD_SCHEMA
from cinekpi.sources import catalogue_csv as C
from tests.compare import assert_same_rows

FILES = {
    "a.csv": (
        "movie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n"
        '1,"Un, deux",1990.0,100,"Drama,Comedy",1e6,3e6\n'
        '2,"Dit ""oui"", puis non",1990,NA,Comédie,NULL,10\n'
        '3,"Deux\nlignes",2000,nan,None,5,\n'
        "4,Quatre,N/A,80,\\N,0,0\n"
        "5,Cinq,1990s,95.0, Drama,1.0333e+07,#N/A\n"
        "6,Six,2000,90,Drama,1,2,extra\n"
        "7,Sept,2000,90\n"
        "x8,Huit,2000,abc,Drama,1,2\n"
        '1,"Un, deux",1990.0,100,"Drama,Comedy",1e6,3e6\n'
    ),
    "b.csv": (
        "title,movie_id,genres_final,budget_tmdb,revenue_tmdb,original_title,runtime_final,decennie\n"
        '"Neuf\n\nlignes",9,"Action,",0,0,#NA,107, 2010\n'
        'Dix,10,"",-5,10,NaN,,2020\n'
    ),
}

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")
COLUMNS = ["movie_id", "title", "decennie", "runtime_final", "genres_final", "budget_tmdb", "revenue_tmdb"]


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def _value(column, text):
    if text is None or text in C.MISSING_TOKENS:
        return None
    if column == "movie_id":
        return int(text.strip()) if WHOLE.fullmatch(text.strip()) else None
    if column in ("runtime_final", "budget_tmdb", "revenue_tmdb"):
        return float(text.strip()) if DECIMAL.fullmatch(text.strip()) else None
    return text


def brute_force(folder):
    """Records of every file by Python's csv module: (file, line, text, fields, header)."""
    out = []
    for name in sorted(os.listdir(folder)):
        text = open(os.path.join(folder, name), encoding="utf-8").read()
        lines = text.split("\n")
        reader = csv.reader(io.StringIO(text))
        header = [h.strip() for h in next(reader)]
        previous = reader.line_num
        for fields in reader:
            start, end = previous + 1, reader.line_num
            previous = end
            out.append((name, start, "\n".join(lines[start - 1 : end]), fields, header))
    return out


def expected_rows(folder):
    rows = []
    for _, _, _, fields, header in brute_force(folder):
        if len(fields) > len(header):
            continue
        padded = dict(zip(header, fields + [None] * (len(header) - len(fields))))
        rows.append(tuple(_value(c, padded.get(c)) for c in COLUMNS))
    return rows


def expected_bad(folder):
    bad = []
    for name, start, text, fields, header in brute_force(folder):
        values = dict(zip(header, fields))
        wrong = len(fields) != len(header) or any(
            values.get(c) not in (None, *C.MISSING_TOKENS) and _value(c, values[c]) is None
            for c in ("movie_id", "runtime_final", "budget_tmdb", "revenue_tmdb")
        )
        if wrong:
            bad.append((name, start, text))
    return bad


def test_reads_by_header_name_with_missing_tokens(spark, export_dir):
    got = C.read_catalogue_csv(spark, export_dir)
    assert got.columns == COLUMNS
    assert_same_rows(got.collect(), expected_rows(export_dir))


def test_a_file_named_twice_is_read_once(spark, export_dir):
    got = C.read_catalogue_csv(spark, [f"{export_dir}/b.csv"] * 2)
    assert sorted(r.movie_id for r in got.collect()) == [9, 10]


def test_dialect_cases(spark, export_dir):
    rows = {(r.movie_id, r.title): r for r in C.read_catalogue_csv(spark, export_dir).collect()}
    assert rows[(2, 'Dit "oui", puis non')].runtime_final is None
    assert rows[(3, "Deux\nlignes")].genres_final is None
    assert rows[(4, "Quatre")].genres_final == "\\N"
    assert rows[(5, "Cinq")].decennie == "1990s"
    assert rows[(5, "Cinq")].genres_final == " Drama"
    assert rows[(9, "Neuf\n\nlignes")].decennie == " 2010"
    assert rows[(10, "Dix")].genres_final is None
    assert (6, "Six") not in rows
    assert rows[(7, "Sept")].genres_final is None


def test_quarantine_matches_plain_parse(spark, export_dir):
    checked = C.check_records(spark, export_dir)
    bad = C.bad_records(checked).select("file_name", "line_no", "record").collect()
    assert_same_rows(bad, expected_bad(export_dir))
    total = len(brute_force(export_dir))
    assert C.valid_records(checked).count() + len(bad) == total


def test_split_fields_undoes_quotes(spark):
    df = spark.createDataFrame([('1,"a,b",c',), ('"x""y,z"',), (",,",), ("",)], "raw string")
    got = [r[0] for r in df.select(C.split_fields(df.raw)).collect()]
    assert got == [["1", "a,b", "c"], ['x"y,z'], ["", "", ""], [""]]


def test_records_across_many_blocks(spark, export_dir, monkeypatch):
    monkeypatch.setattr(C, "LINE_BLOCK", 2)
    checked = C.check_records(spark, export_dir)
    bad = C.bad_records(checked).select("file_name", "line_no", "record").collect()
    assert_same_rows(bad, expected_bad(export_dir))


def test_one_large_file_is_read_in_several_tasks(spark, tmp_path):
    lines = [f'{i},"Film\n{i}, ""deux""",2000,90,Drama,1,2' for i in range(3000)]
    (tmp_path / "large.csv").write_text(FILES["a.csv"].split("\n")[0] + "\n" + "\n".join(lines), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        assert_same_rows(C.read_catalogue_csv(spark, str(tmp_path)).collect(), expected_rows(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_read_and_shuffled_once(spark, export_dir, tmp_path):
    """Made-up files, also one that is empty and one with only a header."""
    for name, text in (FILES | {"empty.csv": "", "none.csv": FILES["a.csv"].split("\n")[0]}).items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    catalogue = C.read_catalogue_csv(spark, str(tmp_path))
    assert_same_rows(catalogue.collect(), expected_rows(export_dir))
    final = catalogue._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan text") == 1


# Deliveries made up for the test, as other tools write them.
DELIVERIES = {
    "2024-01-01 films [a].csv": (
        "\ufeffmovie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\r\n"
        "1,Un,2000,90,Drama,1,2\r\n"
        "  \r\n"
        '2,"Deux\n\nlignes",2000,90,Drama,1,2\r\n'
        "\r\n"
        "3,Trois,2000,95 min,Drama,1,2\r\n"
    ),
    "2024-01-08 100%.CSV": (
        "title,movie_id,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n"
        "Un bis,1,2000,,Drama,1,2\n\n"
        "Sans,,2000,90,Drama,1,2\n"
        "Un ter,1,2000,,Drama,,2\n"
    ),
}


def test_current_records_of_deliveries(spark, tmp_path):
    for name, text in DELIVERIES.items():
        (tmp_path / name).write_bytes(text.encode())
    late = "movie_id,title,decennie,runtime_final,genres_final,budget_tmdb,revenue_tmdb\n4,Quatre,2010,80,Drama,1,2\n"
    (tmp_path / "2024-01-15.csv.gz").write_bytes(gzip.compress(late.encode()))
    checked = C.check_records(spark, str(tmp_path), id_required=True)
    first, second = DELIVERIES
    assert_same_rows(
        C.current_records(checked).select("movie_id", "title", "runtime_final", "budget_tmdb", "file_name", "line_no").collect(),
        [
            (1, "Un ter", None, None, second, 5),
            (2, "Deux\n\nlignes", 90.0, 1.0, first, 4),
            (4, "Quatre", 80.0, 1.0, "2024-01-15.csv.gz", 2),
        ],
    )
    assert_same_rows(
        C.bad_records(checked).collect(),
        [
            (first, 8, "3,Trois,2000,95 min,Drama,1,2", "runtime_final not a number"),
            (second, 4, "Sans,,2000,90,Drama,1,2", "movie_id missing"),
        ],
    )


def test_wide_quoted_record_keeps_its_text(spark, tmp_path):
    record = ",".join(f'"{i}"' for i in range(7 + 16))
    (tmp_path / "wide.csv").write_text(FILES["a.csv"].split("\n")[0] + f"\n\n{record}\n", encoding="utf-8")
    bad = C.bad_records(C.check_records(spark, str(tmp_path)))
    assert_same_rows(bad.select("line_no", "record").collect(), [(3, record)])


def test_single_line_files_need_no_shuffle(spark, tmp_path):
    text = FILES["a.csv"].replace('"Deux\nlignes"', "Trois")
    (tmp_path / "a.csv").write_text("\n".join(text.split("\n")[:6]), encoding="utf-8")
    got = C.read_single_line_csv(spark, str(tmp_path), CSV_RECORD_SCHEMA)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(got.collect(), expected_rows(tmp_path))


def test_quotes_inside_plain_fields_are_text(spark, tmp_path, monkeypatch):
    """Made-up files whose quotes stand anywhere, in small blocks and small splits."""
    monkeypatch.setattr(C, "LINE_BLOCK", 3)
    rng = random.Random(11)
    header = FILES["a.csv"].split("\n")[0] + "\n"
    for i in range(12):
        text = "".join(rng.choices(['"', '""', ',"', '",', ",", "\n", "a", 'The 5" disk\n', "é b"], k=400))
        (tmp_path / f"{i}.csv").write_text(header + "1,first\n" + text + 'end', encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        records = C.read_records(spark, str(tmp_path)).select("file_name", "line_no", C.split_fields(F.col("record")).alias("fields"))
        got = {(r.file_name, r.line_no): r.fields for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, line): fields for name, line, _, fields, _ in brute_force(tmp_path) if fields}
    assert got == want


def test_a_quote_in_a_title_keeps_all_records(spark, tmp_path):
    lines = ['1,The 5" disk,1990,90,Drama,1,2', "2,Deux,1990,90,Drama,1,2", '3,"Trois ""3""",1990,90,Drama,1,2']
    (tmp_path / "a.csv").write_text("\n".join([FILES["a.csv"].split("\n")[0], *lines]), encoding="utf-8")
    checked = C.check_records(spark, str(tmp_path))
    assert sorted(r.title for r in C.valid_records(checked).collect()) == ["Deux", 'The 5" disk', 'Trois "3"']
    assert C.bad_records(checked).count() == 0


def test_files_of_any_name_are_read_and_hidden_ones_refused(spark, tmp_path):
    text = FILES["a.csv"].split("\n")[0] + "\n{},T,1990,90,Drama,1,2\n"
    (tmp_path / "b.txt").write_text(text.format(1))
    (tmp_path / "D.CSV.GZ").write_bytes(gzip.compress(text.format(2).encode()))
    (tmp_path / "no ending").write_text(text.format(3))
    assert sorted(r.movie_id for r in C.read_catalogue_csv(spark, str(tmp_path)).collect()) == [1, 2, 3]
    (tmp_path / "_c.csv").write_text(text.format(4))
    with pytest.raises(ValueError, match="_c.csv"):
        C.read_catalogue_csv(spark, str(tmp_path))


def test_single_file_export_is_written_by_many_tasks_in_order(spark, scratch_dir):
    rows = spark.range(0, 1000, 1, 7).select("id", F.concat(F.lit('a "b", '), "id").alias("title"))
    path = C.write_single_csv(rows, scratch_dir, "films.csv")
    (parts,) = [p for p in os.listdir(scratch_dir) if p != "films.csv"]
    assert sum(p.startswith("part-") for p in os.listdir(f"{scratch_dir}/{parts}")) == 7
    with open(path, encoding="utf-8") as file:
        assert file.read() == '"id","title"\n' + "".join(f'"{i}","a ""b"", {i}"\n' for i in range(1000))
