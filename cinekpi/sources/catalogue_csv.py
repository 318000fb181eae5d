"""Reading the catalogue's CSV export into a typed catalogue.

The export is a folder of UTF-8 CSV files in the common dialect: comma
separated, fields quoted with ``"`` when needed, quotes doubled inside quotes,
quoted fields may span lines. Each file's first line names its columns, and
files may order them differently or carry extra ones, so columns bind by each
file's own header, not by position.

How the work is split:

1. Spark reads physical lines, so one large file is read by many tasks.
2. A line starts a record unless a quoted field is open before it. Only a quote
   that opens a field counts: one inside a plain field, as in ``The 5" disk``, is
   text. So each line is a map from "open before" to "open after", and lines
   are scanned by composing these maps: within blocks of consecutive lines first,
   then over the small table of blocks. No group outgrows ``LINE_BLOCK`` lines,
   however large a file.
3. A record of one line is taken as it is; the lines of a longer one are joined.
   Its fields are bound by header name, the missing-value tokens become null, and
   numbers are parsed strictly.

All of it is built-in functions. Exports without line breaks inside fields can
be read by ``read_single_line_csv``, which needs no shuffle.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from cinekpi.functions.scalars import parse_decimal, parse_whole, strip_edges
from cinekpi.schema import CSV_DECIMAL_COLUMNS, CSV_RECORD_SCHEMA, CSV_WHOLE_COLUMNS, FILM_ID
from cinekpi.sources import storage

# Field texts read as missing, besides the empty field: the NA tokens of the
# common spreadsheet and dataframe exports. "\N" is deliberately not one.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Parts of a line after a leading comma. Possessive, so that long fields do not
# recurse in the regex engine. A closed field may go on with plain text.
CLOSED = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+'
OPEN = r'"[\s\S]*+'
FIELD = rf",({CLOSED}|{OPEN}|[^,]*+)"
# Leaves nothing of a line but the field that is still open at its end.
ALL_BUT_OPEN = rf',{CLOSED}|,(?!")[^,]*+|(,{OPEN})'
BYTE_ORDER_MARK = "\ufeff"
# Lines per block of the scan; bounds every window group. Spark's windows keep up to
# 4,096 rows as they are; for more, each takes memory like a sort, and spills like one.
LINE_BLOCK = 4_000
BLOCK = ["_block", "_split", "_file"]


def split_fields(record: Column) -> Column:
    """The fields of a record's text, quotes undone."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))

    def text(v: Column) -> Column:
        quoted = F.regexp_extract(v, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
        after = v.substr(F.length(quoted) + 3, F.length(v))
        return F.when(v.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), after)).otherwise(v)

    return F.transform(fields, text)


def _without_return(c: Column) -> Column:
    """Text without the carriage return that some tools put before a line feed."""
    return F.regexp_replace(c, r"\r\z", "")


def _check_visible(spark: SparkSession, folder: str) -> None:
    """Fail if ``folder`` holds CSV files that Spark's readers would pass over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath().getName() for f in files.globStatus(path) or []]
    found += [f.getPath().getName() for f in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "*")) or []]
    hidden = [n for n in found if n[0] in "_." and n.lower().endswith((".csv", ".csv.gz"))]
    if hidden:
        raise ValueError(f"rename these files, as names that start with _ or . are not read: {sorted(hidden)}")


def _plain_file_name() -> Column:
    """A file's name as its folder shows it; Spark's own column is URL-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """The ``file_name`` of every file, also of empty ones; none is opened."""
    names = {unquote(path.rsplit("/", 1)[-1]) for path in spark.read.text(files).inputFiles()}
    return spark.createDataFrame([(n,) for n in sorted(names)], "file_name string")


def _open_after(text: Column) -> Column:
    """Whether a quoted field is open at the end of ``text``."""
    return F.regexp_replace(F.concat(F.lit(","), text), ALL_BUT_OPEN, "$1") != ""


def _scan(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose the maps of all rows before each row in ``order``.

    ``_plain`` and ``_quoted`` say whether a field is open after the row if none
    or one was open before it. ``_outside`` and ``_inside`` say whether one is open
    before the row, if none or one was open before the first row.
    A map either keeps, turns round, or forgets what was before. After the last
    row that forgets, only the number of turns counts.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    forgets = F.col("_plain") == F.col("_quoted")
    turned = rows.withColumn("_turns", F.count_if(F.col("_plain") & ~F.col("_quoted")).over(earlier))
    known = F.last(F.when(forgets, (F.col("_plain").cast("int") + F.col("_turns")) % 2), ignorenulls=True).over(earlier)
    before = lambda first: (F.coalesce("_known", F.lit(first)) + F.col("_turns")) % 2 == 1
    return turned.withColumn("_known", known).withColumns({"_outside": before(0), "_inside": before(1)}).drop("_turns", "_known")


def _after(before: str) -> Column:
    """Whether a field is open after a row, given the column that says so for before it."""
    return F.when(F.col(before), F.col("_quoted")).otherwise(F.col("_plain"))


def _numbered_lines(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Physical lines in numbered blocks, and the record starts so far in each block.

    A file named twice is read once. Sorting holds many lines at once, so a line
    names its file by a digest, far shorter than a path.
    """
    if isinstance(files, str):
        _check_visible(spark, files)
    else:
        files = sorted(set(files))
    lines = (
        spark.read.option("lineSep", "\n")
        .text(files)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            _plain_file_name().alias("file_name"),
            F.md5("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("_line"),
        )
        # Never null: a join would drop nulls first, and its sides then not share one shuffle.
        .withColumn("_block", F.coalesce(F.floor(F.col("_id") / LINE_BLOCK), F.lit(0)))
        .withColumn("_plain", _open_after(F.col("_line")))
        .withColumn("_quoted", _open_after(F.concat(F.lit('"'), "_line")))
    )
    in_order = Window.partitionBy(*BLOCK).orderBy("_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # The latest record start, if the block begins outside or inside quotes.
    starts = {f"_start{c}": F.max(F.when(~F.col(c), F.col("_id"))).over(so_far) for c in ("_outside", "_inside")}
    return _scan(lines, in_order).withColumns(starts)


def read_records(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Every record as (file_path, file_name, line_no, record, header).

    ``line_no`` is the physical line where the record starts and ``record`` its
    unchanged text. Header lines and blank lines between records are left out.
    Only records of several lines are gathered; all others stay where they are.
    """
    lines = _numbered_lines(spark, files)
    in_order = Window.partitionBy("_file").orderBy("_split", "_block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*BLOCK).agg(
        F.first("file_path").alias("file_path"),
        F.first("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("_id").alias("_first"),
        F.max_by(_after("_outside"), "_id").alias("_plain"),
        F.max_by(_after("_inside"), "_id").alias("_quoted"),
        F.max("_start_outside").alias("_last_outside"),
        F.max("_start_inside").alias("_last_inside"),
        F.min_by("_line", "_id").alias("_first_line"),
    )
    header = split_fields(_without_return(F.ltrim("_header", F.lit(BYTE_ORDER_MARK))))
    blocks = (
        _scan(blocks, in_order)
        .withColumn("_open", F.col("_outside"))
        # What turns the id of a line into its number in the file.
        .withColumn("_shift", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first"))
        .withColumn("_last", F.col("_shift") + F.when(F.col("_open"), F.col("_last_inside")).otherwise(F.col("_last_outside")))
        .withColumn("_carried", F.max("_last").over(earlier))
        .withColumn("_header", F.first("_first_line").over(in_order))
        .select(*BLOCK, "file_path", "file_name", "_open", "_shift", "_carried", F.transform(header, F.trim).alias("header"))
    )
    of_block = lambda name: F.when(F.col("_open"), F.col(f"{name}inside")).otherwise(F.col(f"{name}outside"))
    placed = (
        lines.drop("file_path", "file_name")
        .join(blocks, BLOCK)
        .withColumn("_before", of_block("_"))
        .select(
            "_file",
            "file_path",
            "file_name",
            F.coalesce(F.col("_shift") + of_block("_start_"), F.col("_carried")).alias("line_no"),
            (F.col("_shift") + F.col("_id")).alias("_at"),
            F.col("_line").alias("record"),
            "header",
            (F.col("_before") | _after("_before")).alias("_part"),
        )
    )
    columns = ["file_path", "file_name", "line_no", "record", "header"]
    gathered = (
        placed.where("_part")
        .groupBy("_file", "line_no")
        .agg(
            F.array_sort(F.collect_list(F.struct("_at", "record"))).alias("_parts"),
            *[F.first(c).alias(c) for c in ("file_path", "file_name", "header")],
        )
        .withColumn("record", F.array_join("_parts.record", "\n"))
    )
    records = placed.where("not _part").select(*columns).union(gathered.select(*columns))
    records = records.withColumn("record", _without_return(F.col("record")))
    return records.where((F.col("line_no") > 1) & (strip_edges("record") != ""))


def missing_to_null_text(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TOKENS), c)


def typed_columns() -> list[Column]:
    """The catalogue columns typed: whole and decimal numbers parsed strictly."""
    cols = []
    for f in CSV_RECORD_SCHEMA.fields:
        text = missing_to_null_text(F.col(f.name))
        if f.name in CSV_WHOLE_COLUMNS:
            cols.append(parse_whole(text).alias(f.name))
        elif f.name in CSV_DECIMAL_COLUMNS:
            cols.append(parse_decimal(text).alias(f.name))
        else:
            cols.append(text.alias(f.name))
    return cols


def _bound_records(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Records with the catalogue columns bound by header name, still text."""
    parsed = read_records(spark, files).withColumn("_values", split_fields(F.col("record")))
    bound = [
        F.get("_values", F.nullif(F.array_position("header", f.name), F.lit(0)).cast("int") - 1).alias(f.name)
        for f in CSV_RECORD_SCHEMA.fields
    ]
    return parsed.select(
        "file_name",
        "line_no",
        "record",
        F.size("_values").alias("_fields"),
        F.size("header").alias("_expected"),
        *bound,
    )


def read_catalogue_csv(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """The typed catalogue from CSV export files.

    Records with more fields than their header are dropped; records with fewer
    get nulls for the missing trailing columns. Repeated records are kept.
    """
    raw = _bound_records(spark, files)
    return raw.where(F.col("_fields") <= F.col("_expected")).select(*typed_columns())


def read_single_line_csv(spark: SparkSession, files: str | list[str], schema: T.StructType) -> DataFrame:
    """Typed rows of CSV files that share one header and hold one record per line.

    Spark splits such files at any line, so a file may be larger than a worker's
    memory. Columns bind by header name; numbers are parsed strictly.
    """
    if isinstance(files, str):
        _check_visible(spark, files)
    text = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("enforceSchema", "false")
        .csv(files)
    )
    parsers = {T.LongType(): parse_whole, T.DoubleType(): parse_decimal}
    return text.select(
        *[
            parsers.get(f.dataType, lambda c: c)(missing_to_null_text(F.col(f.name))).alias(f.name)
            for f in schema.fields
        ]
    )


def write_single_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as one CSV file with one header; return its path.

    All tasks write parts in a folder of their own. The parts are joined, and a
    rename gives the file its final name only when it is whole. Every field is
    quoted, so text comes back exactly.
    """
    parts = f"{folder.rstrip('/')}/{storage.new_version_name()}"
    keep_text = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.write.options(header="false", **keep_text).csv(parts)
    header = ",".join('"' + c.replace('"', '""') + '"' for c in rows.columns) + "\n"
    return storage.join_files(rows.sparkSession, parts, f"{folder.rstrip('/')}/{name}", header.encode())


def _problems(id_required: bool) -> Column:
    """Why a raw record is malformed, or null when it is a valid record."""
    checks = [(F.col("_fields") != F.col("_expected"), F.lit("field count"))]
    if id_required:
        checks.append((missing_to_null_text(F.col(FILM_ID)).isNull(), F.lit(f"{FILM_ID} missing")))
    for name in CSV_WHOLE_COLUMNS:
        text = missing_to_null_text(F.col(name))
        checks.append((text.isNotNull() & parse_whole(text).isNull(), F.lit(f"{name} not a whole number")))
    for name in CSV_DECIMAL_COLUMNS:
        text = missing_to_null_text(F.col(name))
        checks.append((text.isNotNull() & parse_decimal(text).isNull(), F.lit(f"{name} not a number")))
    reasons = [F.when(cond, label) for cond, label in checks]
    return F.nullif(F.concat_ws("; ", *reasons), F.lit(""))


QUARANTINE_COLUMNS = ["file_name", "line_no", "record", "reason"]


def check_records(spark: SparkSession, files: str | list[str], id_required: bool = False) -> DataFrame:
    """Every record typed, with its file, start line, text and problem.

    ``reason`` is null for a valid record. A record is bad when its field
    count differs from its header's, or a present ``movie_id`` is not a whole
    number, or a present runtime or amount is not a number; so every record is
    either valid or bad, never both. With ``id_required`` a missing
    ``movie_id`` is a problem too.
    """
    return _bound_records(spark, files).select(
        *typed_columns(), "file_name", "line_no", "record", _problems(id_required).alias("reason")
    )


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*CSV_RECORD_SCHEMA.names)


def bad_records(checked: DataFrame) -> DataFrame:
    """Bad records with file name, start line, text and reason."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def current_records(checked: DataFrame) -> DataFrame:
    """Each film's last valid record, by file name and then line, with its place.

    The last record replaces earlier ones whole, nulls included.
    """
    place = ["file_name", "line_no"]
    others = [c for c in CSV_RECORD_SCHEMA.names if c != FILM_ID]
    last = checked.where(F.col("reason").isNull()).groupBy(FILM_ID).agg(F.max(F.struct(*place, *others)).alias("_last"))
    return last.select(FILM_ID, *[F.col(f"_last.{c}").alias(c) for c in others + place])
