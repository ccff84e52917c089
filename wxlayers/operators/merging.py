"""Merging several series into one row per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlayers.config import MEASURES, STATION_KEYS
from wxlayers.operators.grid import mask_values
from wxlayers.operators.readings import parse_dates, winning_rows


def _midnight():
    return F.date_trunc("DAY", F.col("ts")).cast("timestamp_ntz").alias("ts")


def median_of_sensors(readings: DataFrame) -> DataFrame:
    """Per station and day (``ts``, midnight): the median of its sensors' valid values of each measure.

    A sensor that is far off moves the median little, unlike a mean.  A measure
    that no sensor gave is NULL.
    """
    winners = mask_values(winning_rows(parse_dates(readings), keys=(*STATION_KEYS, "sensor")))
    return winners.groupBy(*STATION_KEYS, _midnight()).agg(*[F.median(m).alias(m) for m in MEASURES])


def mean_of_stations(silver: DataFrame) -> DataFrame:
    """Per day (``ts``, midnight): the mean of each measure over all stations, each counting once."""
    return silver.withColumnRenamed("date", "ts").groupBy(_midnight()).agg(*[F.avg(m).alias(m) for m in MEASURES])


def with_stand_ins(days: DataFrame, others: DataFrame) -> DataFrame:
    """Per station and ``ts``, each measure from ``days``, or where that is NULL or has no such day, from ``others``."""
    a, b = (df.select(*STATION_KEYS, "ts", F.struct(*MEASURES).alias(name)) for df, name in ((days, "a"), (others, "b")))
    measures = [F.coalesce(f"a.{m}", f"b.{m}").alias(m) for m in MEASURES]
    return a.join(b, [*STATION_KEYS, "ts"], "full_outer").select(*STATION_KEYS, "ts", *measures)


def side_by_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ``station_id`` and ``date`` of either table, with the struct ``old`` of one and ``new`` of the other, or NULL.

    Both hold a day at most once.  Grouping, unlike a join, makes use of tables
    that already lie together by station, as after a window over it.
    """
    left = old.withColumn("new", F.lit(None).cast(new.schema["new"].dataType))
    right = new.withColumn("old", F.lit(None).cast(old.schema["old"].dataType))
    return left.unionByName(right).groupBy("station_id", "date").agg(F.max("old").alias("old"), F.max("new").alias("new"))
