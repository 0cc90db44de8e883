"""Column contracts of every layer.

An observation is one report of one station at one time. It moves through
these layers:

* raw      - 31 text fields as the archive sends them, ``M`` meaning missing;
* bronze   - the same 31 names, typed (1 timestamp, 24 doubles, 6 strings)
             and deduplicated;
* staging  - bronze renamed to descriptive names, plus a stable
             ``observation_id`` and a month ``partition_date``;
* silver   - staging repaired and imputed: the observation fact table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw field names in the order the archive sends them.
RAW_COLUMNS: list[str] = [
    "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt",
    "p01i", "alti", "mslp", "vsby", "gust", "skyc1", "skyc2", "skyc3", "skyc4",
    "skyl1", "skyl2", "skyl3", "skyl4", "wxcodes", "ice_accretion_1hr",
    "ice_accretion_3hr", "ice_accretion_6hr", "peak_wind_gust", "peak_wind_drct",
    "peak_wind_time", "feel", "snowdepth",
]

# The report text; landed and kept in raw, dropped by the typed layers.
REPORT_TEXT_COLUMN = "metar"
LANDING_COLUMNS: list[str] = RAW_COLUMNS + [REPORT_TEXT_COLUMN]

# Raw fields that stay text in bronze; ``valid`` becomes a timestamp and the
# rest become doubles.
TEXT_COLUMNS: list[str] = ["station", "skyc1", "skyc2", "skyc3", "skyc4", "wxcodes"]
TIME_COLUMN = "valid"
DOUBLE_COLUMNS: list[str] = [
    c for c in RAW_COLUMNS if c not in TEXT_COLUMNS and c != TIME_COLUMN
]

# The feed's marker for a missing value.
MISSING_MARKER = "M"
# Layout of ``valid`` in the feed.
TIME_PATTERN = "yyyy-MM-dd HH:mm"
TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS]
)


def bronze_type(name: str) -> T.DataType:
    """Contract type of a bronze column."""
    if name == TIME_COLUMN:
        return T.TimestampType()
    if name in TEXT_COLUMNS:
        return T.StringType()
    return T.DoubleType()


BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, bronze_type(c), True) for c in RAW_COLUMNS]
)

# Bronze name -> staging and silver name, in staging order after the key
# columns. Names not listed keep their bronze name.
STAGING_NAMES: dict[str, str] = {
    "station": "station",
    "valid": "observation_time",
    "lon": "lon",
    "lat": "lat",
    "tmpf": "air_temperature",
    "dwpf": "dew_point_temperature",
    "relh": "relative_humidity",
    "drct": "wind_direction",
    "sknt": "wind_speed",
    "p01i": "precipitation",
    "alti": "pressure_altimeter",
    "mslp": "sea_level_pressure",
    "vsby": "visibility",
    "gust": "wind_gust",
    "skyc1": "sky_level_1_coverage",
    "skyc2": "sky_level_2_coverage",
    "skyc3": "sky_level_3_coverage",
    "skyc4": "sky_level_4_coverage",
    "skyl1": "sky_level_1_altitude",
    "skyl2": "sky_level_2_altitude",
    "skyl3": "sky_level_3_altitude",
    "skyl4": "sky_level_4_altitude",
    "wxcodes": "present_weather_code",
    "ice_accretion_1hr": "ice_accretion_1hr",
    "ice_accretion_3hr": "ice_accretion_3hr",
    "ice_accretion_6hr": "ice_accretion_6hr",
    "peak_wind_gust": "peak_wind_gust",
    "peak_wind_drct": "peak_wind_drct",
    "peak_wind_time": "peak_wind_time",
    "feel": "apparent_temperature",
    "snowdepth": "snow_depth",
}

KEY_COLUMNS = ["observation_id", "station", "observation_time", "partition_date"]
OBSERVATION_COLUMNS: list[str] = KEY_COLUMNS + [
    STAGING_NAMES[c] for c in RAW_COLUMNS if c not in ("station", "valid")
]

# Doubles that are measures (every double but the coordinates).
MEASURES: list[str] = [
    STAGING_NAMES[c] for c in DOUBLE_COLUMNS if c not in ("lon", "lat")
]
# Bearings in degrees; repaired rather than plainly imputed.
DIRECTIONS: list[str] = ["wind_direction", "peak_wind_drct"]
IMPUTED_MEASURES: list[str] = [m for m in MEASURES if m not in DIRECTIONS]
COVERAGES: list[str] = [f"sky_level_{i}_coverage" for i in range(1, 5)]

# Sky cover codes the fact table accepts; anything else (CLR included)
# becomes null.
ACCEPTED_SKY_CODES: list[str] = ["FEW", "OVC", "SCT", "BKN", "NSC", "VV"]


def observation_type(name: str) -> T.DataType:
    """Contract type of a staging or silver column."""
    if name == "observation_time":
        return T.TimestampType()
    if name == "partition_date":
        return T.DateType()
    if name in ("observation_id", "station", "present_weather_code") or name in COVERAGES:
        return T.StringType()
    return T.DoubleType()


OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, observation_type(c), True) for c in OBSERVATION_COLUMNS]
)


def mean_name(measure: str) -> str:
    """Name of a station-mean column."""
    return f"avg_{measure}"


STATION_MEANS_COLUMNS: list[str] = ["station"] + [mean_name(m) for m in MEASURES]
