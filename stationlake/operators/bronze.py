"""Raw text rows to the typed, deduplicated bronze layer.

The steps run in this order, and the order matters:

1. exactly ``M`` becomes null in all 31 fields (empty text stays);
2. ``valid`` becomes a UTC timestamp only if it is exactly ``yyyy-MM-dd HH:mm``;
3. the 24 numeric fields become doubles; text that is not a plain decimal
   number (``T``, ``VRB``, ``''``) becomes null;
4. repeated rows are removed over all 31 typed columns, so ``10`` and
   ``10.0`` are the same value;
5. times strictly after ``as_of`` become null, keeping the row. Rows made
   equal by this step are not removed again.

Deduplication is one hash aggregate over the whole row: it combines copies
map-side before the shuffle and spreads rows by a hash of every column, so
a station holding a large share of the rows does not load one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import (
    decimal_or_null,
    missing_to_null,
    null_after,
    parse_minute_time,
    routed_name_parts,
)
from stationlake.schema import BRONZE_SCHEMA, RAW_COLUMNS, TIME_COLUMN

SOURCE_MONTH = "source_month"

# How text becomes a value of each type that a bronze column can have. The missing
# marker is neither a number nor a time, so only text needs a look for it.
PARSERS = {"string": missing_to_null, "double": decimal_or_null, "timestamp": parse_minute_time}


def as_of_literal(as_of: dt.datetime | Column | None = None) -> Column:
    """``as_of`` as a timestamp literal; by default the moment of the call.

    The value is fixed on the driver once, so every task and every retry of
    a job sees the same cut-off.
    """
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def routed_rows(raw: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Raw rows whose landing file name is routable, with its ``source_month``.

    Files whose names do not follow ``{station}_{YYYYMM}...parquet`` never
    reach the raw folder, so their rows are left out here.
    """
    matches, _, year, month = routed_name_parts(file_column)
    return raw.where(matches).withColumn(SOURCE_MONTH, F.concat(year, month))


def type_raw(raw: DataFrame, types: Mapping[str, str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Steps 1-3: markers to null, time parsed, numbers cast; one projection.

    ``types`` gives columns another type than the layer's own: ``timestamp``,
    ``double`` or ``string``, each read as strictly as there.

    Columns beyond the 31 raw fields (``metar``, file names) are dropped,
    except those in ``carry``, left as they are, and ``source_month`` when present.
    """
    exprs = [F.col(name) for name in carry]
    for name in RAW_COLUMNS:
        kind = (types or {}).get(name, BRONZE_SCHEMA[name].dataType.simpleString())
        exprs.append(PARSERS[kind](name).alias(name))
    if SOURCE_MONTH in raw.columns:
        exprs.append(F.col(SOURCE_MONTH))
    return raw.select(*exprs)


def deduplicate(typed: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Step 4: one row per distinct 31-column value.

    When ``source_month`` is carried, a row landed in several months keeps
    the earliest of them.

    ``near`` names columns by whose ranges rows are dealt out. Equal rows meet
    in any case, and each task then holds neighbours, which a partitioned write
    can take as they are, without a second shuffle.
    """
    if near:
        typed = typed.repartitionByRange(*near)
    if SOURCE_MONTH in typed.columns:
        return typed.groupBy(*RAW_COLUMNS).agg(F.min(SOURCE_MONTH).alias(SOURCE_MONTH))
    return typed.dropDuplicates(RAW_COLUMNS)


def null_future_times(df: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Step 5: a time strictly after ``as_of`` becomes null; the row stays."""
    return df.withColumn(TIME_COLUMN, null_after(TIME_COLUMN, as_of_literal(as_of)))


def raw_to_bronze(
    raw: DataFrame,
    as_of: dt.datetime | Column | None = None,
    types: Mapping[str, str] | None = None,
    near: Sequence[str] = (),
) -> DataFrame:
    """Clean, type and deduplicate raw rows into bronze rows (steps 1-5).

    ``types`` is read as in ``type_raw``, and ``near`` as in ``deduplicate``.
    """
    return null_future_times(deduplicate(type_raw(raw, types), near), as_of)
