"""Live telemetry: de-duplicated readings and the per-station views built on them.

Each message id is one reading; re-deliveries repeat it with equal values.
Every view first reduces deliveries to readings with a grouped aggregate on
``msg_id`` (combined map-side), then aggregates or windows the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.config import LIMITS, LIVE_MEASURES, SENSOR_FAILURE
from wxlayers.functions.dates import epoch_seconds

VALUE_COLUMNS = ("station_id", "observed_at", "temp", "humidity", "wind_speed", "pressure", "firmware")


def live_limits() -> dict[str, tuple[float, float]]:
    """Inclusive range of each telemetry measure, taken from its daily measure."""
    return {k: LIMITS[v] for k, v in LIVE_MEASURES.items()}


def dedup_messages(live: DataFrame) -> DataFrame:
    """One row per ``msg_id`` with its values, earliest ``received_at`` and delivery count."""
    payload = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    g = live.groupBy("msg_id").agg(
        F.min_by(payload, F.col("received_at")).alias("_v"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return g.select(
        "msg_id",
        "_v.station_id",
        "_v.observed_at",
        "received_at",
        "_v.temp",
        "_v.humidity",
        "_v.wind_speed",
        "_v.pressure",
        "_v.firmware",
        "deliveries",
    )


def _valid(c: str):
    lo, hi = live_limits()[c]
    return F.when(F.col(c).between(lo, hi) & ~F.isnan(c), F.col(c))


def daily_means(readings: DataFrame, distinct_readings: bool = True) -> DataFrame:
    """Daily station means in the silver layout; only in-range values count (-999 never does).

    Pass ``distinct_readings=False`` when the input already holds one row per
    ``msg_id`` (as a de-duplicated stream does) to count rows instead.
    """
    readings_count = F.count_distinct("msg_id") if distinct_readings else F.count(F.lit(1))
    return readings.groupBy("station_id", F.to_date("observed_at").alias("_day")).agg(
        *[F.avg(_valid(k)).alias(v) for k, v in LIVE_MEASURES.items()],
        readings_count.alias("readings"),
    ).select(
        "station_id",
        F.col("_day").cast("timestamp_ntz").alias("date"),
        *LIVE_MEASURES.values(),
        F.col("readings").cast("long"),
    )


def hourly_sliding(readings: DataFrame, length: str = "6 hours", slide: str = "1 hour") -> DataFrame:
    """Mean in-range temperature per station over sliding windows starting on whole hours.

    ``readings`` has one row per ``msg_id``.  They are summed up once for each
    ``slide``, and only these sums go into every window that holds them.
    """
    panes = readings.groupBy("station_id", F.window("observed_at", slide).alias("w")).agg(
        F.sum(_valid("temp")).alias("total"), F.count(_valid("temp")).alias("valid"), F.count("msg_id").alias("readings")
    )
    panes = panes.select("station_id", F.col("w.start").alias("pane"), "total", "valid", "readings")
    g = panes.groupBy("station_id", F.window("pane", length, slide).alias("w")).agg(
        F.try_divide(F.sum("total"), F.sum("valid")).alias("mean_temp"), F.sum("readings").alias("readings")
    )
    return g.select(
        "station_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "mean_temp",
        F.col("readings").cast("long"),
    )


def station_sessions(readings: DataFrame, max_silence_s: int = 1800) -> DataFrame:
    """Runs of a station's readings with no silence longer than ``max_silence_s`` seconds.

    First, sessions are cut inside (station, day) slices, so a station
    sending a large share of all telemetry still spreads over one task per
    day, and each slice collapses to its local sessions.  Then the local
    sessions of a station, a table far smaller than its readings, are
    stitched in time order: one continues the previous when the silence
    between them is short enough.  A high-rate station has few sessions, and
    a station with many sessions sends few readings, so the stitching window
    stays small either way.
    """
    t = epoch_seconds("observed_at")
    rows = readings.select("station_id", "msg_id", t.alias("_t"), F.to_date("observed_at").alias("_day"), "observed_at")
    in_day = Window.partitionBy("station_id", "_day").orderBy("_t", "msg_id")
    gap = F.col("_t") - F.lag("_t").over(in_day)
    rows = rows.withColumn("_cut", (gap.isNull() | (gap > max_silence_s)).cast("int"))
    rows = rows.withColumn("_local", F.sum("_cut").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    local = rows.groupBy("station_id", "_day", "_local").agg(
        F.min("observed_at").alias("session_start"),
        F.max("observed_at").alias("session_last"),
        F.count_distinct("msg_id").alias("readings"),
        F.min("_t").alias("_t0"),
        F.max("_t").alias("_t1"),
    )
    by_time = Window.partitionBy("station_id").orderBy("_t0")
    silence = F.col("_t0") - F.lag("_t1").over(by_time)
    local = local.withColumn("_new", (silence.isNull() | (silence > max_silence_s)).cast("int"))
    local = local.withColumn("_sid", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = local.groupBy("station_id", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_last").alias("session_last"),
        F.sum("readings").alias("readings"),
        F.min("_t0").alias("_t0"),
        F.max("_t1").alias("_t1"),
    )
    by_sid = Window.partitionBy("station_id").orderBy("_sid")
    return sessions.select(
        "station_id",
        "session_start",
        "session_last",
        F.col("readings").cast("long"),
        F.floor(F.lead("_t0").over(by_sid) - F.col("_t1")).cast("long").alias("silence_after_s"),
    )


def latest_state(readings: DataFrame) -> DataFrame:
    """Each station's reading with the greatest ``observed_at``, then greatest ``msg_id``.

    Among deliveries of that reading the earliest arrival is kept, so the
    result is the same over raw deliveries as over de-duplicated readings.
    """
    payload = F.struct(
        "msg_id", "observed_at", "received_at", "temp", "humidity", "wind_speed", "pressure", "firmware"
    )
    order = F.struct("observed_at", "msg_id", (-epoch_seconds("received_at")).alias("_early"))
    g = readings.groupBy("station_id").agg(F.max_by(payload, order).alias("_s"))
    return g.select("station_id", "_s.*")


def range_alerts(readings: DataFrame) -> DataFrame:
    """One alert per reading and measure whose value is a failure marker or out of range."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in LIVE_MEASURES])
    cells = readings.select("msg_id", "station_id", "observed_at", F.inline(pairs))
    lo = F.element_at(F.create_map(*[x for m, (a, _) in live_limits().items() for x in (F.lit(m), F.lit(a))]), F.col("measure"))
    hi = F.element_at(F.create_map(*[x for m, (_, b) in live_limits().items() for x in (F.lit(m), F.lit(b))]), F.col("measure"))
    bad = F.col("value").isNotNull() & (F.isnan("value") | ~F.col("value").between(lo, hi))
    kind = F.when(F.col("value") == SENSOR_FAILURE, "sensor_failure").otherwise("out_of_range")
    return cells.where(bad).select("msg_id", "measure", "station_id", "observed_at", "value", kind.alias("kind"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per station and day: readings, how many arrived over an hour or a day late, worst delay."""
    delay = epoch_seconds("received_at") - epoch_seconds("observed_at")
    return readings.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > 3600).cast("long").alias("late"),
        F.count_if(delay > 86400).cast("long").alias("very_late"),
        F.floor(F.max(delay)).cast("long").alias("max_delay_s"),
    )


def firmware_health(readings: DataFrame) -> DataFrame:
    """Per firmware: readings, stations, NULL and failure-marker cells, re-deliveries."""
    nulls = sum(F.col(m).isNull().cast("long") for m in LIVE_MEASURES)
    sentinels = sum(F.coalesce(F.col(m) == SENSOR_FAILURE, F.lit(False)).cast("long") for m in LIVE_MEASURES)
    return readings.groupBy("firmware").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").cast("long").alias("stations"),
        F.sum(nulls).cast("long").alias("null_cells"),
        F.sum(sentinels).cast("long").alias("sentinel_cells"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
    )


def daily_completeness(readings: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Per station and day: readings, distinct ten-minute slots, completeness and usable readings."""
    slot = F.floor((F.hour("observed_at") * 60 + F.minute("observed_at")) / slot_minutes)
    per_day = 24 * 60 // slot_minutes
    usable = F.lit(True)
    for m in LIVE_MEASURES:
        usable = usable & F.col(m).isNotNull() & (F.col(m) != SENSOR_FAILURE)
    g = readings.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(slot).alias("slots"),
        F.count_if(usable).cast("long").alias("usable"),
    )
    return g.select(
        "station_id",
        "day",
        F.col("readings").cast("long"),
        F.col("slots").cast("long"),
        (F.col("slots") / F.lit(float(per_day))).alias("completeness"),
        "usable",
    )


def approx_distinct_readings(live: DataFrame, lg_k: int = 14) -> DataFrame:
    """Deliveries and an HLL estimate of distinct readings per station and day.

    The sketch is merged map-side, so no shuffle carries message ids.  Small
    counts are exact because the sketch keeps individual hashes until it fills.
    """
    g = live.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("msg_id", lg_k)).alias("readings"),
    )
    return g.select("station_id", "day", F.col("deliveries").cast("long"), F.col("readings").cast("long"))
