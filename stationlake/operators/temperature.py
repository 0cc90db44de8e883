"""Estimating air temperatures that were not reported.

Up to four clues point to a row's temperature:

* ``humidity`` - dew point and relative humidity together determine it;
* ``felt``     - the apparent temperature, equal to it in mild weather;
* ``damp``     - the dew point plus the station's usual distance from it;
* ``usual``    - the station's mean at that hour of the day in that month.

How far each clue usually lies off is measured on the rows that do report a
temperature, and an estimate is the mean of a row's clues weighted by the
inverse square of that. A row's own temperature never takes part in the clues
it is compared with. Stations without means take those of all stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import to_celsius

CLUES = ("humidity", "felt", "damp", "usual")
SLOT = ("month", "hour")

# Magnus formula for saturation over water: factor and temperature (Celsius) of its exponent.
MAGNUS_FACTOR = 17.625
MAGNUS_CELSIUS = 243.04


def temperature_at_humidity(dew_point: Column, humidity: Column) -> Column:
    """Air temperature (Fahrenheit) with that dew point (Fahrenheit) and relative humidity (percent)."""
    dew = to_celsius(dew_point)
    exponent = F.try_divide(MAGNUS_FACTOR * dew, MAGNUS_CELSIUS + dew) - F.ln(humidity / 100)
    return F.when(humidity.between(1, 100), F.try_divide(MAGNUS_CELSIUS * exponent, MAGNUS_FACTOR - exponent) * 1.8 + 32)


def _with_clues(rows: DataFrame, slots: DataFrame, everywhere: DataFrame) -> DataFrame:
    """``rows`` with their clues; what a row itself adds to its station's sums is taken out."""
    temperature, dew = F.col("air_temperature"), F.col("dew_point_temperature")

    def mean(kind: str, own: Column) -> Column:
        others = F.col(f"count_{kind}") - F.when(own.isNotNull(), 1).otherwise(0)
        return F.coalesce(
            F.when(others > 0, (F.col(f"sum_{kind}") - F.coalesce(own, F.lit(0.0))) / others), F.col(f"any_{kind}"))

    # At most one row for each hour of the day and month of the year.
    joined = rows.join(slots, ["station", *SLOT], "left").join(F.broadcast(everywhere), list(SLOT), "left")
    return joined.select(
        *rows.columns,
        temperature_at_humidity(dew, F.col("relative_humidity")).alias("humidity"),
        F.col("apparent_temperature").alias("felt"),
        (dew + mean("spread", temperature - dew)).alias("damp"),
        mean("temperature", temperature).alias("usual"),
    )


def estimate_temperatures(rows: DataFrame) -> DataFrame:
    """The ``rows`` without an air temperature, with an estimate in its place.

    ``rows`` are keyed staging rows, read several times, so they should be
    stored. Estimates stay within the range of the reported temperatures. They
    are null only if no row reports one.
    """
    timed = rows.withColumn("month", F.month("observation_time")).withColumn("hour", F.hour("observation_time"))
    spread = F.col("air_temperature") - F.col("dew_point_temperature")
    slots = timed.where("air_temperature IS NOT NULL").groupBy("station", *SLOT).agg(
        F.sum("air_temperature").alias("sum_temperature"), F.count("air_temperature").alias("count_temperature"),
        F.sum(spread).alias("sum_spread"), F.count(spread).alias("count_spread"))
    everywhere = slots.groupBy(*SLOT).agg(*[
        F.try_divide(F.sum(f"sum_{kind}"), F.sum(f"count_{kind}")).alias(f"any_{kind}") for kind in ("temperature", "spread")])

    known = _with_clues(timed.where("air_temperature IS NOT NULL"), slots, everywhere)
    learned = known.agg(
        F.min("air_temperature").alias("low"), F.max("air_temperature").alias("high"), F.avg("air_temperature").alias("middle"),
        *[F.avg(F.abs(F.col(c) - F.col("air_temperature"))).alias(c) for c in CLUES],
    ).first()

    weights = {c: 1 / max(learned[c], 0.01) ** 2 for c in CLUES if learned[c] is not None}
    total, weight = F.lit(0.0), F.lit(0.0)
    for clue, share in weights.items():
        total += F.coalesce(F.col(clue) * share, F.lit(0.0))
        weight += F.when(F.col(clue).isNotNull(), share).otherwise(0.0)
    estimate = F.coalesce(F.try_divide(total, weight), F.lit(learned["middle"]).cast("double"))
    within = F.greatest(F.least(estimate, F.lit(learned["high"])), F.lit(learned["low"])).cast("double")
    unknown = _with_clues(timed.where("air_temperature IS NULL"), slots, everywhere)
    return unknown.withColumn("air_temperature", within).select(*rows.columns)
