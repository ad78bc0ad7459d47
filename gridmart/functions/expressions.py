"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart import schema

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: ColumnOrName, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` places, on the double's binary value.

    ``F.round(x, 2)`` rounds the shortest decimal text of ``x`` (1.005 becomes 1.01),
    whereas scaling first rounds the stored value (1.005 is 1.00499… and becomes 1.0),
    which is what a C-level ``round(x * 100) / 100`` gives. Negative zero comes out as 0.
    """
    c = col(c).cast("double")
    if digits == 0:
        return F.round(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_decimal(c: ColumnOrName, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(col(c), digits).cast("double")


def to_gwh(c: ColumnOrName, digits: int | None = 2, step_hours: float = 1.0) -> Column:
    """Summed MW readings divided by 1000, rounded to ``digits`` places (None: unrounded).

    The publisher's "GWh" figures divide summed MW by 1000 without weighting by the
    sampling step; ``step_hours`` weights each reading when a physical energy is wanted.
    """
    value = col(c).cast("double")
    if step_hours != 1.0:
        value = value * F.lit(float(step_hours))
    value = value / F.lit(1000.0)
    return value if digits is None else rnd(value, digits)


def row_sum(cols: Iterable[ColumnOrName]) -> Column:
    """Row-wise sum of columns; NULL if any input is NULL."""
    return functools.reduce(operator.add, [col(c) for c in cols])


def row_checksum(cols: Sequence[str]) -> Column:
    """A 64-bit checksum of several columns.

    ``xxhash64`` alone skips NULLs, so that (1, NULL) and (NULL, 1) would be equal.
    """
    return F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])


def total_production(include_pumping: bool) -> Column:
    """The six sources, plus pumping (which is negative) when ``include_pumping``."""
    cols = list(schema.SOURCES) + (["pumping"] if include_pumping else [])
    return row_sum(cols)


def renewable_production(include_pumping: bool) -> Column:
    """Solar, hydro, bio and wind, plus pumping when ``include_pumping``."""
    cols = ["solar", "hydro", "pumping", "bio", "wind"] if include_pumping else list(schema.RENEWABLES)
    return row_sum(cols)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 100.0) -> Column:
    """``scale * numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    d = col(denominator)
    return F.when(d != 0, F.lit(scale) * col(numerator).cast("double") / d.cast("double"))


def coverage_ratio(production: ColumnOrName, consumption: ColumnOrName, digits: int = 2) -> Column:
    """Production as % of consumption, rounded; NULL when consumption is 0 or NULL."""
    return rnd(safe_ratio(production, consumption), digits)


INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def is_integer_text(c: ColumnOrName) -> Column:
    return col(c).rlike(INTEGER_TEXT)


def is_decimal_text(c: ColumnOrName) -> Column:
    return col(c).rlike(DECIMAL_TEXT)


def parse_sentinel_int(c: ColumnOrName, sentinels: Sequence[str] = schema.WIND_SENTINELS,
                       what: str = "value") -> Column:
    """Integer text to bigint; NULL or a sentinel gives NULL; anything else fails the job.

    The failure is raised with ``raise_error`` so that it happens whatever the session's
    ANSI setting is: bad text must stop a load rather than turn silently into NULL.
    """
    c = col(c)
    number = F.regexp_extract(c, INTEGER_TEXT.replace("[+-]?[0-9]+", "([+-]?[0-9]+)"), 1).try_cast("bigint")
    return (
        F.when(c.isNull() | c.isin(*sentinels), F.lit(None).cast("bigint"))
        .when(is_integer_text(c) & number.isNotNull(), number)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what} text: '"), c, F.lit("'"))).cast("bigint"))
    )


def lenient_int(c: ColumnOrName, default: int = 0) -> Column:
    """Decimal text to bigint, rounded half away from zero; anything unparseable gives ``default``."""
    c = col(c)
    number = F.round(F.trim(c).try_cast("decimal(38,9)"), 0).try_cast("bigint")
    return F.coalesce(F.when(is_decimal_text(c), number), F.lit(default).cast("bigint"))


def zone_of(label: ColumnOrName) -> Column:
    """Zone of an exact region label; anything else, NULL included, is the default zone."""
    label = col(label)
    expr = None
    for zone, members in schema.ZONES:
        cond = label.isin(*members)
        expr = F.when(cond, F.lit(zone)) if expr is None else expr.when(cond, F.lit(zone))
    return expr.otherwise(F.lit(schema.DEFAULT_ZONE))


def temperature_band(t: ColumnOrName) -> Column:
    """Comfort band of a temperature in °C; NULL stays NULL."""
    t = col(t)
    expr = None
    for label, low, low_incl, high, high_incl in schema.TEMPERATURE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((t >= F.lit(low)) if low_incl else (t > F.lit(low)))
        if high is not None:
            cond = cond & ((t <= F.lit(high)) if high_incl else (t < F.lit(high)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def season_of(month: ColumnOrName) -> Column:
    """Season label of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(s) for s in schema.SEASON_BY_MONTH]), col(month))


def french_month_name(month: ColumnOrName) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in schema.FRENCH_MONTH_NAMES]), col(month))


def weekday_sunday_zero(d: ColumnOrName) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def english_weekday_name(d: ColumnOrName) -> Column:
    return F.date_format(col(d), "EEEE")


def english_month_name(d: ColumnOrName) -> Column:
    return F.date_format(col(d), "MMMM")


def status_priority(status: ColumnOrName) -> Column:
    """Precedence of a data status, compared exactly; unknown values and NULL give 0."""
    status = col(status)
    expr = None
    for name, rank in schema.STATUS_PRIORITY:
        cond = status == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0)).cast("int")


def day_of(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def month_start(ts_or_day: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(ts_or_day)), "month")


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_as_utc(ts: ColumnOrName) -> Column:
    """Read a zoneless timestamp as a UTC instant, whatever the session time zone is."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(ts))
    return F.timestamp_micros(micros)


def hours_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Hours from one instant to another, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / F.lit(3_600_000_000.0)


def year_range(ts: ColumnOrName, year: int) -> Column:
    """``year(ts) == year`` written as a range, so Parquet statistics can skip row groups."""
    return period_range(ts, f"{year:04d}-01-01", f"{year + 1:04d}-01-01")


def period_range(ts: ColumnOrName, start, end) -> Column:
    """``start <= ts < end`` on a zoneless timestamp, with zoneless literals."""
    c = col(ts)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a date, datetime or ISO text (microseconds kept)."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))
