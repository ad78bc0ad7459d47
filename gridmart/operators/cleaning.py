"""Staging and cleaning of readings and temperatures.

``stage_*`` operators drop publisher columns, parse text measures and remove unusable
rows; ``clean_readings`` zero-fills outputs, imputes missing coverage ratios and
recomputes load factors against each region's all-time peak. All are lazy
DataFrame-in, DataFrame-out transformations.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import schema
from gridmart.functions import expressions as X

STAGED_HISTORY_COLUMNS = (
    ("region_code", "region", "nature", "ts", "consumption", "thermal", "nuclear", "solar", "hydro",
     "pumping", "bio", "exchanges", "wind") + schema.RATIO_COLUMNS
)

CLEAN_COLUMNS = (
    ("region_code", "region", "nature", "ts", "consumption", "thermal", "nuclear", "solar", "hydro",
     "pumping", "bio", "wind", "exchanges") + schema.RATIO_COLUMNS
)

STAGED_LIVE_COLUMNS = (
    ("ts", "region_code", "region", "nature", "status", "loaded_at", "snapshot_id", "consumption", "thermal",
     "nuclear", "wind", "solar", "hydro", "pumping", "bio", "exchanges") + schema.COVERAGE_COLUMNS
    + schema.LOAD_FACTOR_COLUMNS
)

# Outputs that a NULL reading counts as zero for, in history.
ZERO_FILLED_HISTORY = schema.SOURCES + ("pumping",)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All columns but the named ones (absent names are ignored)."""
    return df.drop(*cols)


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is set."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def align_key(df: DataFrame, col: str) -> DataFrame:
    """Bring a numeric key to its decimal text (no padding), so it joins text keys."""
    return df.withColumn(col, F.col(col).cast("bigint").cast("string"))


def stamp(df: DataFrame, status: str, loaded_at: Column | None = None) -> DataFrame:
    """Add a constant data status and a load time (default: the current time, fixed once
    per query)."""
    return df.withColumns({"status": F.lit(status),
                           "loaded_at": loaded_at if loaded_at is not None else F.current_timestamp()})


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes 0 in the named columns."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})


def stage_history(raw: DataFrame, keep_new: bool = False) -> DataFrame:
    """Readings with a consumption figure, publisher columns dropped and wind parsed.

    Wind text is NULL, a sentinel (``ND``, ``-``) or an integer with optional blanks;
    any other text fails the job, so that bad deliveries are noticed (see
    ``quality.quarantine_unparseable`` to set such rows aside first). ``keep_new`` also keeps
    columns that the declared history does not have.
    """
    staged = drop_columns(raw, schema.HISTORY_DROPPED_COLUMNS)
    staged = require_not_null(staged, ["consumption"])
    staged = staged.withColumn("wind", X.parse_sentinel_int("wind", what="wind"))
    new = [c for c in staged.columns if keep_new and c not in STAGED_HISTORY_COLUMNS]
    return staged.select(*STAGED_HISTORY_COLUMNS, *new)


def zero_filled_readings(staged: DataFrame) -> DataFrame:
    """Staged readings with NULL source outputs and pumping counted as 0; exchanges stay NULL."""
    return zero_fill(staged, ZERO_FILLED_HISTORY)


def impute_coverage(readings: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Keep a published coverage ratio; else 0 at zero consumption; else output as % of consumption.

    ``readings`` must already be zero-filled, so a missing output counts as 0.
    """
    def imputed(s: str) -> Column:
        given = F.col(f"coverage_{s}")
        ratio = X.rnd(F.lit(100.0) * F.col(s).cast("double") / F.col("consumption").cast("double"), 0)
        return F.coalesce(given, F.when(F.col("consumption") == 0, F.lit(0.0)).otherwise(ratio))

    return readings.withColumns({f"coverage_{s}": imputed(s) for s in sources})


def region_peaks_wide(readings: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """One row per region code with the largest zero-filled output of each source.

    A hash aggregate with map-side combining: the hot region costs one partial row per
    task, not a shuffle of its readings.
    """
    return readings.groupBy("region_code").agg(*[F.max(F.col(s)).alias(f"peak_{s}") for s in sources])


def merge_peaks(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Peaks over the readings of both tables of peaks."""
    peaks = [c for c in stored.columns if c != "region_code"]
    return stored.unionByName(new).groupBy("region_code").agg(*[F.max(c).alias(c) for c in peaks])


def surpassed_days(days: DataFrame, before: DataFrame, after: DataFrame,
                   sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Daily rows whose load factors rest on a peak of ``before`` that ``after`` surpasses.

    A factor of 0 stays 0 whatever the peak.
    """
    old = before.select("region_code", *[F.col(f"peak_{s}").alias(f"old_{s}") for s in sources])
    risen = after.join(old, "region_code").select("region_code", *[
        (F.col(f"peak_{s}") > F.col(f"old_{s}")).alias(f"risen_{s}") for s in sources])
    changed = functools.reduce(operator.or_, [F.col(f"risen_{s}") & (F.col(f"load_factor_{s}") != 0) for s in sources])
    return days.join(risen, "region_code").where(changed).select(*days.columns)


def load_factor(readings: DataFrame, peaks: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Output as % of the region's all-time peak, rounded; 0 when the peak is 0.

    The peaks are an aggregate per region code joined back null-safely, which keeps the
    readings in place instead of sorting each region's history into one window task.
    """
    joined = readings.join(peaks, readings["region_code"].eqNullSafe(peaks["region_code"]), "left").drop(
        peaks["region_code"]
    )

    def factor(s: str) -> Column:
        peak = F.col(f"peak_{s}")
        return F.when(peak == 0, F.lit(0.0)).otherwise(
            X.rnd(F.lit(100.0) * F.col(s).cast("double") / peak.cast("double"), 0)
        )

    return joined.withColumns({f"load_factor_{s}": factor(s) for s in sources}).drop(
        *[f"peak_{s}" for s in sources]
    )


def clean_readings(staged: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """Zero-filled readings with imputed coverage and load factors recomputed from peaks.

    ``peaks`` defaults to ``region_peaks_wide`` over the same staged rows: peaks are taken
    over all history, before any date filter. Pass a stored peak table to avoid a second
    pass over history, or a size-checked broadcast of it.
    """
    filled = zero_filled_readings(staged)
    if peaks is None:
        peaks = region_peaks_wide(filled)
    cleaned = load_factor(impute_coverage(filled), peaks)
    return cleaned.select(*CLEAN_COLUMNS)


def stage_weather(raw: DataFrame) -> DataFrame:
    """Temperatures with the row id dropped and the region code as decimal text."""
    aligned = align_key(drop_columns(raw, ["id"]), "region_code")
    return aligned.select(F.col("date").alias("day"), "region_code", "region", "tmin", "tmax", "tmean")


def stage_live(raw: DataFrame, status: str = schema.LIVE_STATUS, loaded_at: Column | None = None,
               keep_new: bool = False) -> DataFrame:
    """Live rows with a timestamp and a region code; measures zero-filled, pumping parsed.

    ``loaded_at`` defaults to the snapshot's ``published_at``, so rerunning the staging
    gives identical rows (a clock time would change on every read). ``keep_new`` also keeps
    columns that the declared feed does not have.
    """
    keyed = require_not_null(raw, ["ts", "region_code"])
    measures = ["consumption", "thermal", "nuclear", "wind", "solar", "hydro", "bio", "exchanges"]
    staged = stamp(zero_fill(keyed, measures).withColumn("pumping", X.lenient_int("pumping")), status,
                   loaded_at if loaded_at is not None else F.col("published_at"))
    known = {c for c, _ in schema.LIVE_COLUMNS} | set(STAGED_LIVE_COLUMNS)
    return staged.select(*STAGED_LIVE_COLUMNS, *[c for c in raw.columns if keep_new and c not in known])
