"""Column names and types of the film catalogue.

The KPI jobs bind columns by these names. ``decennie`` is text in the merged
catalogue (labels such as ``1990.0`` or ``1990s`` occur) and a number in the
cleaned one; every KPI accepts either type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

FILM_ID = "movie_id"
TITLE = "title"
DECADE = "decennie"
RUNTIME = "runtime_final"
GENRES = "genres_final"
BUDGET = "budget_tmdb"
REVENUE = "revenue_tmdb"
LOADED_AT = "loaded_at"

# The five columns the KPIs read.
KPI_COLUMNS = [DECADE, RUNTIME, GENRES, BUDGET, REVENUE]

# The typed record of a catalogue CSV export, in output order.
CSV_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(FILM_ID, T.LongType()),
        T.StructField(TITLE, T.StringType()),
        T.StructField(DECADE, T.StringType()),
        T.StructField(RUNTIME, T.DoubleType()),
        T.StructField(GENRES, T.StringType()),
        T.StructField(BUDGET, T.DoubleType()),
        T.StructField(REVENUE, T.DoubleType()),
    ]
)

# The merged catalogue's rows, as streamed from its Parquet files.
MOVIES_SCHEMA = T.StructType(
    CSV_RECORD_SCHEMA.fields + [T.StructField(LOADED_AT, T.TimestampType())]
)

# The earlier cleaned catalogue, one row per film.
FILMS_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("film_id", T.LongType()),
        T.StructField(TITLE, T.StringType()),
        T.StructField(DECADE, T.LongType()),
        *CSV_RECORD_SCHEMA.fields[3:],
    ]
)

# Which CSV columns are read as whole numbers, decimals or text.
CSV_WHOLE_COLUMNS = [FILM_ID]
CSV_DECIMAL_COLUMNS = [RUNTIME, BUDGET, REVENUE]


def decade_type(df: DataFrame) -> str:
    """The simple type name of the decade column, e.g. ``string`` or ``bigint``."""
    return df.schema[DECADE].dataType.simpleString()
