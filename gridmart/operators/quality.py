"""Data-quality checks. Each check is a Spark job that returns offending rows (an empty
result is a pass) or failure counts, so checks scale with the tables they inspect and
their findings can be stored for repair.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart import schema
from gridmart.functions import expressions as X


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
              .where("occurrences > 1"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``field`` in the parent."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values`` (compared exactly)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_unique_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows where it is NULL (one pass over the table)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols]
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "e.failures"
    )


def not_null_failures(tables: dict[str, DataFrame], checks: dict[str, Sequence[str]]) -> DataFrame:
    """NULL counts for every declared not-null column, one row per (table, column)."""
    parts = [null_counts(tables[t], t, cols) for t, cols in checks.items()]
    return _union_all(parts)


def not_null_violations(tables: dict[str, DataFrame], checks: dict[str, Sequence[str]]) -> DataFrame:
    """The offending rows of the not-null checks, as (check_name, table_name, column_name,
    row as JSON). Each table is read once: every row lists the checks it fails and only
    failing rows are kept."""
    parts = []
    for t, cols in checks.items():
        df = tables[t]
        any_null = None
        for c in cols:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        bad = df.where(any_null).select(F.explode(failed).alias("column_name"),
                                        F.to_json(F.struct(*df.columns)).alias("row"))
        parts.append(bad.select(F.concat(F.lit(f"not_null:{t}."), F.col("column_name")).alias("check_name"),
                                F.lit(t).alias("table_name"), "column_name", "row"))
    return _union_all(parts)


def failure_counts(violations: DataFrame, checks: dict[str, Sequence[str]]) -> DataFrame:
    """Failures per declared (table, column) from stored violations; checks that found
    nothing report 0."""
    spark = violations.sparkSession
    declared = spark.createDataFrame([(t, c) for t, cols in checks.items() for c in cols],
                                     "table_name string, column_name string")
    counts = violations.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    return declared.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_text(c: Column, dtype: str) -> Column:
    """Text form of a key value: dates as yyyy-MM-dd, numbers in plain decimal."""
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def dimension_key_duplicates(dims: dict[str, DataFrame], checks: dict[str, Sequence[str]]) -> DataFrame:
    """Repeated non-NULL ids and natural keys in the dimensions."""
    parts = []
    for t, cols in checks.items():
        df = dims[t]
        types = dict(df.dtypes)
        for c in cols:
            dup = check_unique(df, c)
            parts.append(dup.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                    key_text(F.col(c), types[c]).alias("value"), "occurrences"))
    return _union_all(parts)


def orphan_rows(child: DataFrame, relations: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows failing relationship checks, one output row per failed check (its column
    name in ``check_name``); the child is read once, with a left join per parent against
    that parent's distinct keys."""
    df = child
    failed = []
    for col, parent, field in relations:
        key, marker = f"__key_{col}", f"__has_{col}"
        keys = parent.select(F.col(field).alias(key)).distinct().withColumn(marker, F.lit(True))
        df = df.join(keys, F.col(col) == F.col(key), "left")
        failed.append(F.when(F.col(col).isNotNull() & F.col(marker).isNull(), F.lit(col)))
    names = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return df.select(*child.columns, F.explode(names).alias("check_name"))


def orphan_fact_keys(fact: DataFrame, dim_time: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Fact rows whose time or geography id is missing from its dimension."""
    bad = orphan_rows(fact, [("time_id", dim_time, "time_id"), ("geography_id", dim_geography, "geography_id")])
    return bad.select("check_name", "date", "region",
                      F.when(F.col("check_name") == "time_id", F.col("time_id"))
                      .otherwise(F.col("geography_id")).alias("id"))


def invalid_status_values(revisions: DataFrame, accepted: Sequence[str] = schema.ACCEPTED_STATUSES) -> DataFrame:
    """Day versions whose status is set but not one of the accepted values."""
    return check_accepted_values(revisions, "status", accepted).select("revision_id", "day", "region_code", "status")


def duplicate_day_keys(daily: DataFrame) -> DataFrame:
    """Region-days the daily table holds more than once, with their natures and labels."""
    g = daily.groupBy("day", "region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("nature").alias("natures"),
        (F.countDistinct("region") + F.max(F.col("region").isNull().cast("int"))).alias("labels"),
    )
    return g.where("rows > 1").select("day", "region_code", "rows", "natures",
                                      F.col("labels").cast("bigint").alias("labels"))


def label_conflicts(sources: dict[str, DataFrame]) -> DataFrame:
    """Region codes seen with two or more labels (NULL counts as one), per source table.

    Each table is first reduced to (code, label) counts, a small aggregate; the conflict
    test then runs on those few rows.
    """
    parts = []
    for name, df in sources.items():
        pairs = df.where(F.col("region_code").isNotNull()).groupBy("region_code", "region").agg(
            F.count(F.lit(1)).alias("rows"))
        labels = pairs.groupBy("region_code").agg(F.count(F.lit(1)).alias("labels"))
        conflicting = pairs.join(labels.where("labels > 1"), "region_code").drop("labels")
        parts.append(conflicting.select(F.lit(name).alias("source_table"), "region_code", "region", "rows"))
    return _union_all(parts)


def duplicate_readings(history: DataFrame, keys: Sequence[str] = ("region_code", "ts", "nature")) -> DataFrame:
    """Readings delivered more than once per (region, time, nature): copies and distinct versions.

    Versions are told apart by a checksum of their other columns, so the history is read once and no whole row is
    shuffled. Only rows of one reading are compared, and two of them that differ share a checksum with a chance of
    1 in 2^64. Nested columns are compared as they are: a checksum does not see where their NULLs stand.
    """
    keys = list(keys)
    others = [f for f in history.schema if f.name not in keys]
    plain = [f.name for f in others if isinstance(f.dataType, T.AtomicType)]
    nested = [f.name for f in others if f.name not in plain]
    rows = history.select(*keys, *nested, X.row_checksum(plain).alias("__content"))
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")).where("copies > 1")
    return versions.select(*keys, F.col("copies").cast("bigint").alias("copies"), "versions",
                           (F.col("versions") > 1).alias("conflicting"))


def duplicate_weather_days(weather: DataFrame) -> DataFrame:
    """Region-days with more than one temperature row, and whether the rows disagree."""
    g = weather.groupBy("date", "region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct(F.struct("region", "tmin", "tmax", "tmean")).alias("variants"),
        (F.max("tmean") - F.min("tmean")).alias("tmean_spread"),
    )
    return g.where("rows > 1").select("date", "region_code", "rows", "distinct_ids",
                                      (F.col("variants") > 1).alias("conflicting"), "tmean_spread")


def quarantine_unparseable(history: DataFrame, live: DataFrame) -> DataFrame:
    """Raw measure texts that are neither numbers nor known sentinels, one row per bad row."""
    wind = F.col("wind")
    bad_wind = history.where(
        wind.isNotNull() & ~wind.isin(*schema.WIND_SENTINELS) & ~F.coalesce(X.is_integer_text(wind), F.lit(False))
    ).select(F.lit(schema.HISTORY_TABLE).alias("source_table"), F.lit("wind").alias("column_name"),
             "region_code", "ts", wind.alias("raw_value"))
    pumping = F.col("pumping")
    bad_pumping = live.where(pumping.isNotNull() & ~X.is_decimal_text(pumping)).select(
        F.lit(schema.LIVE_TABLE).alias("source_table"), F.lit("pumping").alias("column_name"),
        "region_code", "ts", pumping.alias("raw_value"))
    return bad_wind.unionByName(bad_pumping)


def live_snapshot_quality(live: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per snapshot: rows, keyless rows, missing consumption, bad pumping text and late rows."""
    pumping = F.col("pumping")
    late = X.hours_between(X.wall_clock_as_utc("ts"), "published_at") > F.lit(late_hours)
    return live.groupBy("snapshot_id").agg(
        F.max("published_at").alias("published_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull() | F.col("region_code").isNull(), 1)).alias("keyless"),
        F.count(F.when(F.col("consumption").isNull(), 1)).alias("null_consumption"),
        F.count(F.when(pumping.isNotNull() & ~X.is_decimal_text(pumping), 1)).alias("bad_pumping"),
        F.count(F.when(late, 1)).alias("late"),
    )
