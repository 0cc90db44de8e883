"""Column expressions shared by the layers.

Every function returns a ``Column`` built from Spark's own functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schema import (
    ACCEPTED_SKY_CODES,
    DECIMAL_REGEX,
    MISSING_MARKER,
    TIME_PATTERN,
    TIME_REGEX,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, marker: str = MISSING_MARKER) -> Column:
    """Exactly ``marker`` becomes null; every other text, '' included, stays."""
    c = _col(c)
    return F.when(c != F.lit(marker), c)


def parse_minute_time(c: str | Column) -> Column:
    """A UTC timestamp when the text is exactly ``yyyy-MM-dd HH:mm``, else null.

    Other layouts (a ``T`` separator, seconds, ``junk``) and impossible dates
    give null rather than an error.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_REGEX), F.try_to_timestamp(c, F.lit(TIME_PATTERN)))


def decimal_or_null(c: str | Column) -> Column:
    """A double when the text is a plain decimal number, else null.

    Markers such as ``T`` (trace) or ``VRB`` (variable), empty text, and
    spellings a lenient cast would take (``NaN``, ``1e5``, ``1d``) give null.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_REGEX), c.try_cast("double"))


def null_after(c: str | Column, as_of: Column) -> Column:
    """Keep a time at or before ``as_of``; a later one becomes null."""
    c = _col(c)
    return F.when(c <= as_of, c)


def row_fingerprint(cols: Sequence[str | Column]) -> Column:
    """Text that tells rows apart: a JSON array of the values, null kept.

    Timestamps enter as epoch microseconds so the text does not depend on
    the session time zone.
    """
    return F.to_json(F.array(*[_col(c).cast("string") for c in cols]))


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """32 lower-case hex characters identifying the given values."""
    return F.md5(row_fingerprint(cols))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(d: str | Column) -> Column:
    """``YYYYMM`` of a date or timestamp."""
    return F.date_format(_col(d), "yyyyMM")


def sunday_week(d: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday.

    Days before the year's first Sunday are week 0; 2023-01-01, a Sunday,
    is week 1 and 2024-01-01, a Monday, is week 0.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def to_celsius(c: str | Column) -> Column:
    """Degrees Fahrenheit to degrees Celsius."""
    return (_col(c) - F.lit(32.0)) / F.lit(1.8)


def legacy_dew_point(c: str | Column) -> Column:
    """Dew point as older reports computed it: Fahrenheit minus 32/1.8."""
    return _col(c) - F.lit(32.0) / F.lit(1.8)


def valid_direction(c: str | Column) -> Column:
    """A bearing usable for a mean: 0 counts as 360, outside [0, 360] is null."""
    c = _col(c)
    return F.when(c == 0, F.lit(360.0)).when((c > 0) & (c <= 360), c)


def repair_direction(c: str | Column, mean: str | Column) -> Column:
    """0 becomes 360; null or outside [0, 360] becomes ``mean``; else unchanged."""
    c = _col(c)
    return (
        F.when(c == 0, F.lit(360.0))
        .when((c > 0) & (c <= 360), c)
        .otherwise(_col(mean))
    )


def keep_accepted(c: str | Column, codes: Iterable[str] = ACCEPTED_SKY_CODES) -> Column:
    """The code itself when it is exactly one of ``codes``, else null."""
    c = _col(c)
    return F.when(c.isin(list(codes)), c)


def routed_name_parts(file_name: str | Column) -> tuple[Column, Column, Column, Column]:
    """(matches, station, year, month) of a landing file name.

    A name matches when, ignoring case, it is letters or digits (the
    station), an underscore, six digits (YYYYMM), any text, and ``.parquet``.
    """
    name = _col(file_name)
    pattern = r"(?i)^([a-z0-9]+)_([0-9]{6}).*\.parquet$"
    matches = name.rlike(pattern)
    station = F.regexp_extract(name, pattern, 1)
    yyyymm = F.regexp_extract(name, pattern, 2)
    return (
        matches,
        F.when(matches, station),
        F.when(matches, F.substring(yyyymm, 1, 4)),
        F.when(matches, F.substring(yyyymm, 5, 2)),
    )
