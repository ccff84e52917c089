"""Live telemetry tables kept up to date by Structured Streaming.

The stream reads ``live_observations`` files as they land.  Stateful
operators keep one state row per reading, per station day or per station, in
the checkpointed state store, so a restart resumes exactly where it stopped.
Every trigger emits only the rows that changed (update mode); ``foreachBatch``
appends them to a changelog whose latest row per key is the current table.

Re-deliveries may arrive days late and still count, so no watermark drops
state.  On a cluster the RocksDB state store provider keeps that state off
the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxlayers.config import LIVE_MEASURES
from wxlayers.operators import telemetry
from wxlayers.session import new_run_dir
from wxlayers.sources.tables import SCHEMAS, stream_source
from wxlayers.streaming.changelog import append_changes, compact, current

LIVE_SCHEMA = SCHEMAS["live_observations"]


def read_live_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, name_glob: str | None = None
) -> DataFrame:
    """Stream the telemetry files landing in folder ``source`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source)


def _start(stateful: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        stateful.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: append_changes(df, epoch, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dedup_stateful(stream: DataFrame) -> DataFrame:
    """One row per ``msg_id``: values, earliest arrival and delivery count so far."""
    return telemetry.dedup_messages(stream)


def daily_means_stateful(stream: DataFrame) -> DataFrame:
    """Daily station means over distinct readings; a late reading updates its day."""
    readings = stream.dropDuplicates(["msg_id"])
    return telemetry.daily_means(readings, distinct_readings=False)


def latest_state_stateful(stream: DataFrame) -> DataFrame:
    """Each station's newest reading; an older late arrival never replaces it."""
    return telemetry.latest_state(stream)


def alerts_stateful(stream: DataFrame) -> DataFrame:
    """Alerts of each reading, emitted once: duplicates are dropped before alerting."""
    return telemetry.range_alerts(stream.dropDuplicates(["msg_id"]))


DEDUP_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType())]
    + [f for f in LIVE_SCHEMA.fields if f.name not in ("msg_id",)]
    + [T.StructField("deliveries", T.LongType())]
)
DAILY_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in LIVE_MEASURES.values()]
    + [T.StructField("readings", T.LongType())]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType())]
    + [f for f in LIVE_SCHEMA.fields if f.name != "station_id"]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("measure", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]
)

VIEWS = {
    "dedup": (dedup_stateful, ["msg_id"], DEDUP_SCHEMA),
    "daily_means": (daily_means_stateful, ["station_id", "date"], DAILY_SCHEMA),
    "latest_state": (latest_state_stateful, ["station_id"], STATE_SCHEMA),
    "alerts": (alerts_stateful, ["msg_id", "measure"], ALERT_SCHEMA),
}


def run_view(
    spark: SparkSession,
    view: str,
    source: str,
    work_dir: str,
    available_now: bool = True,
    name_glob: str | None = None,
) -> DataFrame:
    """Run one telemetry view to the end of the available files and return its current table.

    ``work_dir`` holds the checkpoint and the changelog; running again with
    the same ``work_dir`` resumes from the checkpoint.
    """
    build, keys, schema = VIEWS[view]
    out = f"{work_dir}/{view}/changes"
    stream = read_live_stream(spark, source, name_glob=name_glob)
    q = _start(build(stream), out, f"{work_dir}/{view}/checkpoint", available_now)
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc
    cols = [f.name for f in schema.fields]
    return current(spark, out, keys, T.StructType(list(schema.fields))).select(*cols)


def compact_view(spark: SparkSession, view: str, work_dir: str) -> int | None:
    """Compact the changelog of one telemetry view so its reads stay bounded."""
    _, keys, schema = VIEWS[view]
    return compact(spark, f"{work_dir}/{view}/changes", keys, T.StructType(list(schema.fields)))


def _run(spark: SparkSession, tables_dir: str, view: str) -> DataFrame:
    source, name_glob = stream_source(tables_dir, "live_observations")
    return run_view(spark, view, source, new_run_dir(spark, f"live-{view}"), name_glob=name_glob)


def live_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed: one row per reading with first arrival and delivery count."""
    return _run(spark, tables_dir, "dedup")


def live_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed: daily station means in the silver layout, upserted per changed day."""
    return _run(spark, tables_dir, "daily_means")


def live_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed: the state table of each station's most recent reading."""
    return _run(spark, tables_dir, "latest_state")


def live_range_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed: the alert table, one alert per reading and measure."""
    return _run(spark, tables_dir, "alerts")
