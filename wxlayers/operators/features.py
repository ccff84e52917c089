"""Gold: the next-day temperature training table.

Per series, rows in date order; offsets count rows, which equal days because
silver is gap-free.  All eight window columns share one partitioning and one
ordering, so Spark evaluates them in a single sort and window pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.config import GOLD_FEATURES, GOLD_VALUE_COLUMNS, STATION_KEYS, WEEK_TARGETS


def next_day_wide(silver: DataFrame, keys: Sequence[str] = STATION_KEYS, carry: Sequence[str] = ()) -> DataFrame:
    """Every silver row with its gold columns and ``gold_complete``, before any row is dropped.

    ``gold_complete`` is true exactly on the rows ``next_day_features`` keeps:
    no feature, target or ``wind_speed`` is NULL.  ``carry`` columns pass through.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    last7 = w.rowsBetween(-6, 0)

    def roll7(c: str):
        return F.when(F.count(c).over(last7) == 7, F.avg(c).over(last7))

    # Most uses only ask whether there is a wind speed, so that the value itself need not be shuffled.
    wide = silver.withColumn("_windy", F.col("wind_speed").isNotNull()).select(
        *keys,
        "date",
        F.col("meantemp").alias("meantemp_today"),
        F.lag("meantemp", 1).over(w).alias("meantemp_lag_1"),
        F.lag("meantemp", 7).over(w).alias("meantemp_lag_7"),
        roll7("meantemp").alias("meantemp_roll_7"),
        F.col("humidity").alias("humidity_today"),
        F.lag("humidity", 1).over(w).alias("humidity_lag_1"),
        roll7("humidity").alias("humidity_roll_7"),
        F.col("meanpressure").alias("meanpressure_today"),
        F.lag("meanpressure", 1).over(w).alias("meanpressure_lag_1"),
        roll7("meanpressure").alias("meanpressure_roll_7"),
        F.lead("meantemp", 1).over(w).alias("target"),
        "wind_speed",
        "_windy",
        *carry,
    )
    complete = F.col("_windy")
    for c in (*keys, "date", *GOLD_VALUE_COLUMNS):
        complete = complete & F.col(c).isNotNull()
    return wide.withColumn("gold_complete", complete).drop("_windy")


def next_day_features(silver: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Lags, trailing 7-row means (NULL unless all 7 exist) and the next row's temperature.

    Rows with a NULL in any feature, the target or ``wind_speed`` are dropped,
    so a series of N rows yields ``max(N - 8, 0)`` rows: its first 7 and last go.
    """
    wide = next_day_wide(silver, keys=keys)
    return wide.where("gold_complete").select(*keys, "date", *GOLD_VALUE_COLUMNS)


def week_ahead_features(silver: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """The next-day features with the temperature of each of the next seven rows as targets.

    Rows with a NULL in any of them are dropped: N silver rows yield ``max(N - 14, 0)``.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    targets = [F.lead("meantemp", h).over(w).alias(c) for h, (c, _) in enumerate(WEEK_TARGETS, 1)]
    columns = [*keys, "date", *[c for c, _ in GOLD_FEATURES], *[c for c, _ in WEEK_TARGETS]]
    return next_day_wide(silver.select("*", *targets), keys=keys, carry=[c for c, _ in WEEK_TARGETS]).select(columns).dropna()
