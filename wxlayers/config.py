"""Column names, value limits and layer schemas shared by cleaning and validation."""

from __future__ import annotations

from pyspark.sql import types as T

# The four daily measures of a reading, in their file order.
MEASURES: tuple[str, ...] = ("meantemp", "humidity", "wind_speed", "meanpressure")

# Inclusive plausible range of each daily measure: temperature in degrees C,
# relative humidity in %, wind speed in km/h, mean pressure in hPa.
LIMITS: dict[str, tuple[float, float]] = {
    "meantemp": (-10.0, 60.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 180.0),
    "meanpressure": (900.0, 1100.0),
}

# Lineage columns stamped on every bronze row.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_path", "source_sha", "git_commit_hash", "ingested_at")

# The series key of the station tables.
STATION_KEYS: tuple[str, ...] = ("station_id",)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("meantemp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("meanpressure", T.DoubleType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("source_sha", T.StringType()),
        T.StructField("git_commit_hash", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
BRONZE_COLUMNS: tuple[str, ...] = tuple(f.name for f in BRONZE_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
SILVER_COLUMNS: tuple[str, ...] = tuple(f.name for f in SILVER_SCHEMA.fields)

# Gold next-day feature table: each feature and the measure whose range bounds it.
GOLD_FEATURES: tuple[tuple[str, str], ...] = (
    ("meantemp_today", "meantemp"),
    ("meantemp_lag_1", "meantemp"),
    ("meantemp_lag_7", "meantemp"),
    ("meantemp_roll_7", "meantemp"),
    ("humidity_today", "humidity"),
    ("humidity_lag_1", "humidity"),
    ("humidity_roll_7", "humidity"),
    ("meanpressure_today", "meanpressure"),
    ("meanpressure_lag_1", "meanpressure"),
    ("meanpressure_roll_7", "meanpressure"),
)
GOLD_TARGET = ("target", "meantemp")
# Targets of the week-ahead table: the temperature 1 to 7 days later.
WEEK_TARGETS: tuple[tuple[str, str], ...] = tuple((f"target_{h}", "meantemp") for h in range(1, 8))
GOLD_VALUE_COLUMNS: tuple[str, ...] = tuple(c for c, _ in GOLD_FEATURES) + (GOLD_TARGET[0],)
GOLD_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in GOLD_VALUE_COLUMNS]
)
GOLD_COLUMNS: tuple[str, ...] = tuple(f.name for f in GOLD_SCHEMA.fields)

# Telemetry: measure names of live observations and the daily measure each feeds.
LIVE_MEASURES: dict[str, str] = {
    "temp": "meantemp",
    "humidity": "humidity",
    "wind_speed": "wind_speed",
    "pressure": "meanpressure",
}
# Value a telemetry sensor sends when it has failed.
SENSOR_FAILURE = -999.0
