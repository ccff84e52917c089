"""Reports on the live telemetry feed, computed in batch over ``live_observations``.

The streaming versions that maintain tables as messages arrive live in
``wxlayers.streaming.telemetry``; both share the operators used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlayers.operators import history, telemetry
from wxlayers.sources.tables import read_table
from pyspark.sql import functions as F


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.dedup_messages(read_table(spark, tables_dir, "live_observations"))


def live_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading with its first arrival and delivery count."""
    return _readings(spark, tables_dir)


def live_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily station means from telemetry, in the silver layout."""
    return telemetry.daily_means(_readings(spark, tables_dir))


def live_hourly_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station over six-hour windows sliding by one hour."""
    return telemetry.hourly_sliding(_readings(spark, tables_dir))


def live_station_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transmission sessions per station: no silence longer than 30 minutes."""
    return telemetry.station_sessions(_readings(spark, tables_dir))


def live_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most recent reading."""
    return telemetry.latest_state(_readings(spark, tables_dir))


def live_range_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-sensor markers and out-of-range telemetry values."""
    return telemetry.range_alerts(_readings(spark, tables_dir))


def live_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: late and very late readings and the worst delay."""
    return telemetry.late_arrivals(_readings(spark, tables_dir))


def live_firmware_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per firmware: failure markers, missing values and re-deliveries."""
    return telemetry.firmware_health(_readings(spark, tables_dir))


def live_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: share of ten-minute slots holding a reading."""
    return telemetry.daily_completeness(_readings(spark, tables_dir))


def approx_distinct_readings_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and estimated distinct readings per station and day."""
    return telemetry.approx_distinct_readings(read_table(spark, tables_dir, "live_observations"))


def live_vs_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry daily means minus uploaded daily readings for the same station and day."""
    live = telemetry.daily_means(_readings(spark, tables_dir))
    uploaded = history.latest_readings(read_table(spark, tables_dir, "bronze_readings"))
    uploaded = uploaded.where(F.col("date") == F.date_trunc("DAY", F.col("date")).cast("timestamp_ntz"))
    from wxlayers.config import LIMITS, MEASURES
    from wxlayers.functions.measures import in_range

    u = uploaded.select("station_id", "date", *[F.col(m).alias(f"_u_{m}") for m in MEASURES])
    j = live.join(u, ["station_id", "date"])
    diffs = []
    for m in MEASURES:
        ok = in_range(f"_u_{m}", *LIMITS[m]) & in_range(m, *LIMITS[m])
        diffs.append(F.when(ok, F.col(m) - F.col(f"_u_{m}")).alias(f"diff_{m}"))
    return j.select("station_id", "date", *diffs)
