"""Each station's nearest stations, and its temperature anomalies against theirs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Side of the finest cells that stations are put into, as a power of two of the earth's radius.
FINEST = -12


def nearest_stations(stations: DataFrame, count: int = 5) -> DataFrame:
    """``station_id`` and ``neighbour`` for the ``count`` others nearest on a sphere; ties go to the smaller id.

    Stations are points in space, put into cubes.  Whoever lies within one
    side's length is in the same cube or one next to it, so a station is done
    once ``count`` others are that near.  The rest go on with cubes twice as
    wide, until cubes span the sphere.  ``stations`` should be stored, as it is
    read once for each width.
    """
    lat, lon = F.radians("latitude"), F.radians(F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude")))
    points = stations.select(
        "station_id",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    total = points.count()
    # Start where a cube and those around it hold a few more stations than needed.
    power = max(FINEST, min(1, math.ceil(math.log2(math.sqrt(4 * (count + 1) / max(total, 1))))))
    found, open_points = [], points
    while True:
        side = 2.0**power
        cells = [F.floor(F.col(c) / side).alias(f"c{c}") for c in "xyz"]
        around = [F.explode(F.sequence(F.col(f"c{c}") - 1, F.col(f"c{c}") + 1)).alias(f"c{c}") for c in "xyz"]
        asking = open_points.select("*", *cells)
        for c, cell in zip("xyz", around, strict=True):
            asking = asking.select(*[n for n in asking.columns if n != f"c{c}"], cell)
        others = points.select(F.col("station_id").alias("neighbour"), *[F.col(c).alias(f"o{c}") for c in "xyz"], *cells)
        met = asking.join(others, ["cx", "cy", "cz"]).where("station_id <> neighbour")
        square = reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"o{c}")) ** 2 for c in "xyz"])
        # Twelve decimals are a few micrometres: equal distances stay equal despite rounding.
        met = met.withColumn("distance", F.round(F.sqrt(square), 12))
        order = Window.partitionBy("station_id").orderBy("distance", "neighbour")
        near = met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
        near = near.select("station_id", "neighbour", "distance", "place")
        if power >= 1:
            found.append(near.select("station_id", "neighbour"))
            return reduce(DataFrame.unionAll, found)
        near = near.checkpoint()
        done = near.where((F.col("place") == count) & (F.col("distance") < side)).select("station_id")
        found.append(near.join(done, "station_id", "left_semi").select("station_id", "neighbour"))
        open_points = open_points.join(done, "station_id", "left_anti").checkpoint()
        power += 1


def against_neighbours(scores: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Every station-day's ``z`` next to the median of its neighbours' on that calendar day.

    Days without any neighbour's score are left out.
    """
    day = F.to_date("date").alias("day")
    own = scores.select("station_id", day, F.struct("date", "z").alias("own"), F.lit(None).cast("double").alias("other"))
    told = scores.withColumnRenamed("station_id", "neighbour").join(neighbours, "neighbour")
    told = told.select("station_id", day, F.lit(None).cast(own.schema["own"].dataType).alias("own"), F.col("z").alias("other"))
    days = own.unionAll(told).groupBy("station_id", "day").agg(
        F.max("own").alias("own"), F.count("other").alias("neighbours"), F.median("other").alias("neighbour_z")
    )
    return days.where("own is not null and neighbours > 0").select(
        "station_id", "own.date", "own.z", "neighbours", "neighbour_z", (F.col("own.z") - F.col("neighbour_z")).alias("departure")
    )


def difference_breaks(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Where the daily difference of each pair of neighbours shifts the most, by the standard normal homogeneity test.

    ``days`` has one ``meantemp`` per ``station_id`` and ``day``.  Differences are
    standardised over the days that both have; for each way to cut them in two,
    the statistic weighs the squared means of both parts.  The cut with the
    greatest one is returned, the earliest of equals.  Pairs with fewer than
    three days in common, or whose difference is constant, have no break.
    """
    a, b = F.least("station_id", "neighbour"), F.greatest("station_id", "neighbour")
    pairs = neighbours.select(a.alias("station_a"), b.alias("station_b")).distinct()
    left = days.select(F.col("station_id").alias("station_a"), "day", F.col("meantemp").alias("left"))
    right = days.select(F.col("station_id").alias("station_b"), "day", F.col("meantemp").alias("right"))
    both = left.join(pairs, "station_a").join(right, ["station_b", "day"])
    both = both.select("station_a", "station_b", "day", (F.col("left") - F.col("right")).alias("d"))

    pair = Window.partitionBy("station_a", "station_b")
    earlier = pair.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = both.withColumns(
        {"n": F.count("*").over(pair), "mean": F.avg("d").over(pair), "spread": F.stddev_samp("d").over(pair)}
    ).where("n >= 3 and spread >= 1e-9")
    # k and s: how many days lie before this one, and the sum of their z; all z sum to zero.
    cuts = whole.withColumn("z", (F.col("d") - F.col("mean")) / F.col("spread"))
    cuts = cuts.withColumns({"k": F.count("*").over(earlier), "s": F.sum("z").over(earlier), "before": F.avg("d").over(earlier)})
    cuts = cuts.where("k > 0").withColumn("t", F.expr("s * s / k + s * s / (n - k)")).withColumn("most", F.max("t").over(pair))
    after = (F.col("n") * F.col("mean") - F.col("k") * F.col("before")) / (F.col("n") - F.col("k"))
    best = cuts.where(F.col("t") >= F.col("most") * (1 - 1e-9)).groupBy("station_a", "station_b")
    found = best.agg(F.min(F.struct("day", "n", "most", (after - F.col("before")).alias("shift"))).alias("cut"))
    return found.select(
        "station_a",
        "station_b",
        F.col("cut.n").alias("days"),
        F.col("cut.day").cast("timestamp_ntz").alias("break_date"),
        F.col("cut.most").alias("statistic"),
        "cut.shift",
    )
