"""Reports on how bronze becomes silver, and analytics on the clean daily series.

Every function takes ``(spark, tables_dir)`` and reads ``bronze_readings``
(and ``stations`` where it joins regions or service dates) from that folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlayers.operators import climate, history
from wxlayers.operators.features import next_day_features
from wxlayers.operators.grid import silver_frame
from wxlayers.operators.quality import gold_report, silver_report
from wxlayers.plans.pipeline import silver_candidate
from wxlayers.sources.tables import read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_readings")


def silver_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver series as the silver build would write it, without storing it."""
    return history.written_silver(_bronze(spark, tables_dir))


def silver_day_truncated_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from timestamps truncated to their day, without storing it."""
    return history.written_silver(_bronze(spark, tables_dir), truncate_to_day=True)


def gold_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-day gold table over ``silver_view``, without storing it."""
    return next_day_features(silver_view(spark, tables_dir))


def latest_reading_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning reading of every station timestamp and how many rows sent it."""
    return history.latest_readings(_bronze(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station timestamps sent more than once with disagreeing values, and the winning batch."""
    return history.duplicate_conflicts(_bronze(spark, tables_dir))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a later upload overrode the first value sent for a station timestamp."""
    return history.late_corrections(_bronze(spark, tables_dir))


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive grid days without a reading, which silver fills by interpolation."""
    return history.calendar_gaps(_bronze(spark, tables_dir))


def masked_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and measure: winning cells that were valid, missing or out of range."""
    return history.masked_cell_counts(_bronze(spark, tables_dir))


def silver_cell_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin of every silver cell: observed (with its bronze row), interpolated or edge-filled."""
    return history.cell_provenance(_bronze(spark, tables_dir))


def station_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: how much raw data survives each cleaning step into silver and gold."""
    return history.quality_scorecard(_bronze(spark, tables_dir))


def silver_span_guard(spark: SparkSession, tables_dir: str, max_days: int = 3650) -> DataFrame:
    """Stations whose daily grid would span more than ``max_days`` days."""
    return history.span_guard(_bronze(spark, tables_dir), max_days=max_days)


def contract_silver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver contract per station over the candidate series, failing stations included."""
    return silver_report(silver_candidate(_bronze(spark, tables_dir)))


def contract_gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold next-day contract per station over the gold rows before the gate."""
    return gold_report(gold_view(spark, tables_dir))


def gold_rows_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written station: silver rows, gold rows and whether gold = max(silver - 8, 0)."""
    return climate.gold_size_law(silver_view(spark, tables_dir))


def monthly_station_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: day count and mean, minimum and maximum of every measure."""
    return climate.monthly_climatology(silver_view(spark, tables_dir))


def regional_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature by region and month with region subtotals and a grand total."""
    return climate.regional_monthly_rollup(silver_view(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def daily_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score of every station-day against its station's usual value for that calendar month."""
    return climate.daily_anomalies(silver_view(spark, tables_dir))


def regional_daily_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three warmest stations of each region on each day."""
    return climate.regional_top_stations(silver_view(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def persistence_baseline_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of naive next-day forecasts per station, the bar a model must beat."""
    return climate.persistence_errors(gold_view(spark, tables_dir))


def gold_feature_drift(spark: SparkSession, tables_dir: str, recent_days: int = 30) -> DataFrame:
    """Recent against earlier distribution of every gold column, to catch drift before retraining."""
    latest = _bronze(spark, tables_dir).agg(F.max("ingested_at")).first()[0]
    return climate.feature_drift(gold_view(spark, tables_dir), latest, recent_days=recent_days)
