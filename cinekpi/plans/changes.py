"""How the KPIs move: from month to month, from decade to decade, and from one
CSV delivery to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinekpi.functions.scalars import decade_number, percentage
from cinekpi.operators.aggregates import partition_total, ratio_of_sums
from cinekpi.operators.versions import newest_values
from cinekpi.plans.rollup import decade_genre_rollup, extended_rollup
from cinekpi.schema import CSV_RECORD_SCHEMA, DECADE, FILM_ID, GENRES, LOADED_AT, decade_type
from cinekpi.session import materialize

MEASURES = ["mentions", "runtime_sum", "runtime_count", "roi_sum", "roi_count", "row_runtime_sum", "row_runtime_count"]


def monthly_rollup(catalogue: DataFrame) -> DataFrame:
    """The decade-by-genre rollup as it stood at the end of each month (UTC).

    A film's values at the end of a month hold until the next month that brings
    a row of it. The catalogue is first summed by the months between which
    values hold, and only these few sums are repeated for every month. Months
    without any row are left out.
    """
    month = F.trunc(F.convert_timezone(None, F.lit("UTC"), F.col(LOADED_AT)).cast("date"), "month")
    versions = newest_values(catalogue.withColumn("month", month), [FILM_ID, "month"], LOADED_AT)
    until = F.lead("month").over(Window.partitionBy(FILM_ID).orderBy("month"))
    periods = materialize(extended_rollup(versions.withColumn("until", until), ["month", "until"]))
    months = periods.select("month").distinct()
    last = F.coalesce(F.add_months("until", -1), months.select(F.max("month")).scalar())
    every = F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("month")
    return (
        periods.select(every, DECADE, GENRES, *MEASURES)
        .join(months, "month", "left_semi")
        .groupBy("month", DECADE, GENRES)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )


def kpi_history(catalogue: DataFrame) -> DataFrame:
    """Every uncut KPI at the end of each month: month, kpi, its keys and value."""
    rollup = materialize(monthly_rollup(catalogue))
    decades = rollup.where(F.col(DECADE).isNotNull())
    genres = rollup.where(F.col(GENRES).isNotNull())
    pairs = decades.where(F.col(GENRES).isNotNull())
    none = F.lit(None).cast("string")

    def table(kpi: str, rows: DataFrame, decade: Column, genre: Column, value: Column) -> DataFrame:
        return rows.select("month", F.lit(kpi).alias("kpi"), decade.alias(DECADE), genre.alias(GENRES), value.alias("value"))

    runtime = decades.groupBy("month", DECADE).agg(F.sum("row_runtime_sum").alias("sum"), F.sum("row_runtime_count").alias("n"))
    by_genre = genres.groupBy("month", GENRES).agg(*[F.sum(m).alias(m) for m in ("mentions", "roi_sum", "roi_count")])
    shares = partition_total(by_genre, ["month"], "mentions", "total")
    decade_shares = partition_total(pairs, ["month", DECADE], "mentions", "total")
    decade, genre, share = F.col(DECADE), F.col(GENRES), percentage("mentions", "total")
    return (
        table("runtime_by_decade", runtime, decade, none, ratio_of_sums("sum", "n"))
        .union(table("genre_share_all", shares, none, genre, share))
        .union(table("genre_share_by_decade_all", decade_shares, decade, genre, share))
        .union(table("roi_by_genre_all", by_genre.where("roi_count > 0"), none, genre, ratio_of_sums("roi_sum", "roi_count")))
        .union(table("runtime_by_decade_genre_all", pairs, decade, genre, ratio_of_sums("runtime_sum", "runtime_count")))
    )


def runtime_change_by_genre(catalogue: DataFrame) -> DataFrame:
    """Each decade's change in mean runtime, split by genre into two effects.

    ``mix_effect`` is what a genre adds by becoming more or less common, and
    ``runtime_effect`` what it adds as its own films get longer or shorter. The
    two sum to ``decade_change`` over a decade's genres. A decade is compared with
    the next lower one that has mentions with a runtime.
    """
    number = decade_number(DECADE, decade_type(catalogue)).alias("decennie_num")
    pairs = materialize(
        decade_genre_rollup(catalogue)
        .select(number, GENRES, "runtime_sum", "runtime_count")
        .where(F.col("decennie_num").isNotNull() & F.col(GENRES).isNotNull() & (F.col("runtime_count") > 0))
        .groupBy("decennie_num", GENRES)
        .agg(F.sum("runtime_sum").alias("sum"), F.sum("runtime_count").alias("n"))
    )
    in_order = Window.orderBy("decennie_num")  # one row a decade
    decades = pairs.groupBy("decennie_num").agg((F.sum("sum") / F.sum("n")).alias("mean"), F.sum("n").alias("total"))
    decades = decades.select("*", F.lag("mean").over(in_order).alias("mean_before"), F.lead("decennie_num").over(in_order).alias("next"))
    parts = pairs.join(decades, "decennie_num").withColumn("part", F.struct((F.col("n") / F.col("total")).alias("s"), (F.col("sum") / F.col("n")).alias("r")))
    none = F.lit(None).cast(parts.schema["part"].dataType)
    now = parts.select("decennie_num", GENRES, F.col("part").alias("now"), none.alias("before"))
    before = parts.where("next is not null").select(F.col("next").alias("decennie_num"), GENRES, none.alias("now"), F.col("part").alias("before"))
    both = now.union(before).groupBy("decennie_num", GENRES).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    share, share_before = (F.coalesce(F.col(f"{c}.s"), F.lit(0.0)) for c in ("now", "before"))
    runtime, runtime_before = F.coalesce("now.r", "before.r"), F.coalesce("before.r", "now.r")
    middle = (F.col("mean") + F.col("mean_before")) / 2
    return (
        both.join(decades.where("mean_before is not null"), "decennie_num")
        .select(
            "decennie_num",
            GENRES,
            ((share - share_before) * ((runtime + runtime_before) / 2 - middle)).alias("mix_effect"),
            ((share + share_before) / 2 * (runtime - runtime_before)).alias("runtime_effect"),
            (F.col("mean") - F.col("mean_before")).alias("decade_change"),
        )
    )


def delivered_films(checked: DataFrame) -> DataFrame:
    """Each film's last valid record in each file, beside its last one in earlier files.

    ``checked`` holds the records of dated files, which apply in order of their
    names. ``before`` is null for a film that no earlier file has.
    """
    values = F.struct(*[c for c in CSV_RECORD_SCHEMA.names if c != FILM_ID])
    last = checked.where("reason is null").groupBy("file_name", FILM_ID).agg(F.max(F.struct("line_no", values.alias("film"))).alias("last"))
    earlier = F.lag("last.film").over(Window.partitionBy(FILM_ID).orderBy("file_name"))
    return last.select("file_name", FILM_ID, earlier.alias("before"), F.col("last.film").alias("now"))


def delivery_changes(files: DataFrame, checked: DataFrame, films: DataFrame) -> DataFrame:
    """One row per file of ``files``: its records, and its new, changed and other films."""
    records = checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("bad_records"))
    new, same = F.col("before").isNull(), F.col("before").eqNullSafe(F.col("now"))
    changes = films.groupBy("file_name").agg(
        F.count_if(new).alias("new_films"), F.count_if(~new & ~same).alias("changed_films"), F.count_if(~new & same).alias("unchanged_films")
    )
    return files.select("file_name").distinct().join(records, "file_name", "left").join(changes, "file_name", "left").na.fill(0)
