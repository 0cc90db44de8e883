"""Values that a station's report text holds.

A report is a line of words such as ``X001 161253Z AUTO 17003G12KT 10SM CLR
14/07 A3032 RMK AO2``. Remarks, from the word ``RMK`` on, are not read. Each
value comes from the first word of its form; a report cut short simply holds
fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import REPORT_TEXT_COLUMN

WIND = r"(\d{3}|VRB)(\d{2,3})(?:G(\d{2,3}))?KT"  # bearing, speed, gust
VISIBILITY = r"(?:(?:(\d+)\s+)?(\d+)/(\d+)|(\d+(?:\.\d*)?|\.\d+))SM"  # whole miles and a fraction, or a number
TEMPERATURES = r"(M?)(\d\d)/(M?)(\d\d)"  # air and dew point in Celsius, M for minus
PRESSURE = r"A(\d{4})"  # hundredths of an inch of mercury

RECOVERABLE = ("drct", "sknt", "gust", "vsby", "tmpf", "dwpf", "alti")


def report_values(text: str) -> dict[str, Column]:
    """The value of each recoverable field in the report text of column ``text``, null where it has none."""
    report = F.regexp_replace(text, r"(?s)(?<!\S)RMK(?!\S).*", "")

    def part(form: str, group: int) -> Column:
        return F.regexp_extract(report, rf"(?<!\S){form}(?!\S)", group)

    def number(form: str, group: int) -> Column:
        return part(form, group).try_cast("double")

    def fahrenheit(group: int) -> Column:
        degrees = number(TEMPERATURES, group + 1)
        return F.when(part(TEMPERATURES, group) == "M", -degrees).otherwise(degrees) * 1.8 + 32

    bearing = number(WIND, 1)
    fraction = F.try_divide(number(VISIBILITY, 2), number(VISIBILITY, 3))
    return {
        "drct": F.when(bearing <= 360, bearing),
        "sknt": number(WIND, 2),
        "gust": number(WIND, 3),
        "vsby": F.coalesce(number(VISIBILITY, 4), fraction + F.coalesce(number(VISIBILITY, 1), F.lit(0.0))),
        "tmpf": fahrenheit(1),
        "dwpf": fahrenheit(3),
        "alti": number(PRESSURE, 1) / 100,
    }


def recovered_values(rows: DataFrame, fields: Iterable[str] = RECOVERABLE) -> DataFrame:
    """Distinct (station, valid, measure, value) that typed ``rows`` lack in their fields but hold in their text.

    A bearing outside 0 to 360 degrees counts as lacking. Texts are only searched
    for what their row lacks.
    """
    found = report_values(REPORT_TEXT_COLUMN)

    def lacking(field: str) -> Column:
        own = F.col(field)
        return own.isNull() | ~own.between(0, 360) if field == "drct" else own.isNull()

    values = [F.struct(F.lit(f).alias("measure"), F.when(lacking(f), found[f]).alias("value")) for f in fields]
    return rows.select("station", "valid", F.inline(F.array(*values))).where("value IS NOT NULL").distinct()
