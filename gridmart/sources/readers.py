"""Readers for the raw inputs: checked column sets, declared types, nothing else.

Each reader scans Parquet lazily, verifies that the columns the warehouse needs are
present, and casts them to the declared type. Extra columns pass through, so a
publisher adding a column does not break a load. Column pruning and filter pushdown
still reach the scan, since the checks are on the schema only.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart import schema
from gridmart.sources import tables

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class SchemaError(ValueError):
    """A required input column is missing or has a type that cannot be brought to the declared one."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _compatible(actual: T.DataType, wanted: str) -> bool:
    if wanted == "string":
        return isinstance(actual, (T.StringType, *_NUMERIC))
    if wanted == "bigint":
        return isinstance(actual, _INTEGRAL) and getattr(actual, "scale", 0) == 0
    if wanted == "double":
        return isinstance(actual, _NUMERIC)
    if wanted in ("timestamp_ntz", "timestamp"):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    if wanted == "date":
        return isinstance(actual, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return False


def conform(df: DataFrame, columns: Sequence[tuple[str, str]], what: str) -> DataFrame:
    """Check required columns and cast each to its declared type; other columns are kept."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in columns if c not in fields]
    if missing:
        raise SchemaError(f"{what}: missing required columns {missing}")
    wrong = [f"{c} ({fields[c].simpleString()}, wanted {t})" for c, t in columns if not _compatible(fields[c], t)]
    if wrong:
        raise SchemaError(f"{what}: incompatible column types {wrong}")
    casts = {}
    for c, t in columns:
        if fields[c].simpleString() != t:
            casts[c] = F.col(c).cast(t)
    return df.withColumns(casts) if casts else df


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Consolidated and definitive readings, one row per region and timestamp."""
    return conform(spark.read.parquet(path), schema.HISTORY_COLUMNS, "history")


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """Live feed rows, one per reading per snapshot."""
    return conform(spark.read.parquet(path), schema.LIVE_COLUMNS, "live feed")


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Daily regional temperatures."""
    return conform(spark.read.parquet(path), schema.WEATHER_COLUMNS, "weather")


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Published versions of region-day totals, each with a status and an update time."""
    return conform(spark.read.parquet(path), schema.REVISION_COLUMNS, "day revisions")


def live_schema() -> T.StructType:
    """Declared schema of the live feed, for streaming reads (which cannot infer one)."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in schema.LIVE_COLUMNS])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table the warehouse built earlier, with every column it ever gained.

    The columns come from the note beside the table, so only files of the partitions asked for are opened;
    a folder without a note is read by merging the schemas of all its files.
    """
    table = tables.find(spark, path)
    if table:
        return spark.read.schema(table.schema).parquet(table.folder)
    return spark.read.option("mergeSchema", "true").parquet(path)
