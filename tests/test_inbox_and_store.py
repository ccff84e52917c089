"""Inbox parsing and validation, the layer store, and the restartable inbox stream."""

import datetime as dt
import hashlib
import tempfile

from pyspark.sql import functions as F

from wxlayers.plans import pipeline
from wxlayers.plans.layers import quarantine_rows
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.tables import SCHEMAS
from wxlayers.streaming.inbox_stream import start_inbox_stream

HEADER = "date,meantemp,humidity,wind_speed,meanpressure"
# Made-up uploads for the test: file id -> (batch id, received day, lines).
FILES = {
    1: ("01", 1, [HEADER, "2020-01-01,10,50,5,1000", "2020-01-02, 11 ,\"50\",5,1000\r", ""]),
    2: ("02", 1, ["date,humidity,meantemp,wind_speed,meanpressure", "2020-01-01,50,12.5,5,1000"]),
    3: ("03", 1, [HEADER + ",remarks", "2020-01-01,10,50,5,1000,x"]),
    4: ("04", 1, [HEADER, "2020-01-01,10,50,5"]),
    5: ("05", 1, [HEADER, "2020-01-01,NA,50,5,1000"]),
    6: ("06", 1, [HEADER, "2021-02-30,10,50,5,1000"]),
    7: ("07", 1, [HEADER, "2020-01-01,12,5,50,5,1000"]),
    8: ("01", 2, [HEADER, "2020-01-03,13,50,5,1000"]),
    9: ("09", 1, [HEADER]),
}


def _inbox(spark, files=FILES):
    frows = [
        (fid, bid, 7, f"inbox/batch_{bid}.csv", dt.datetime(2026, 1, day, fid)) for fid, (bid, day, _) in files.items()
    ]
    lrows = [(fid, i + 1, line) for fid, (_, _, lines) in files.items() for i, line in enumerate(lines)]
    return (
        spark.createDataFrame(frows, SCHEMAS["inbox_files"]),
        spark.createDataFrame(lrows, SCHEMAS["inbox_lines"]),
    )


def test_quarantine_lists_failing_lines(spark):
    files, lines = _inbox(spark)
    got = {(r.file_id, r.line_no, r.reason) for r in quarantine_rows(files, lines).collect()}
    assert got == {(3, 1, "header"), (4, 2, "field_count"), (5, 2, "missing_value"), (6, 2, "bad_date"), (7, 2, "field_count")}


def test_ingest_replaces_only_its_batch_and_keeps_ids_as_text(spark):
    files, lines = _inbox(spark)
    root = tempfile.mkdtemp(prefix="store-")
    # Made-up stored bronze for the test.
    base = spark.createDataFrame(
        [("01", 1, 7, "2019-12-31", 1.0, 1.0, 1.0, 1000.0, "p", "s", None, dt.datetime(2020, 1, 1)),
         ("0123", 1, 7, "2019-12-31", 2.0, 1.0, 1.0, 1000.0, "p", "s", None, dt.datetime(2020, 1, 1))],
        SCHEMAS["bronze_readings"],
    )
    store = LayerStore(spark, root, bronze_base=base)
    pipeline.ingest_inbox(store, files, lines, "abc", dt.datetime(2026, 1, 9))
    got = store.bronze()
    per_batch = {r.batch_id: r["count"] for r in got.groupBy("batch_id").count().collect()}
    # Batch 01 now holds only the later file 8; 0123 is untouched; 09 is empty.
    assert per_batch == {"01": 1, "02": 1, "0123": 1}
    assert got.where(F.col("batch_id") == "01").first().date == "2020-01-03"


def test_failed_gate_leaves_previous_gold(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = LayerStore(spark, root)
    # A made-up silver table for the test.
    silver = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, d), float(d), 50.0, 5.0, 1000.0) for d in range(1, 12)],
        "station_id long, date timestamp_ntz, meantemp double, humidity double, wind_speed double, meanpressure double",
    )
    store.publish_table("silver", silver)
    first = pipeline.build_gold_next_day(store).count()
    bad = silver.withColumn("meantemp", F.when(F.col("date") == dt.datetime(2020, 1, 10), 500.0).otherwise(F.col("meantemp")))
    store.publish_table("silver", bad)
    try:
        pipeline.build_gold_next_day(store)
        raised = False
    except pipeline.ContractViolation:
        raised = True
    assert raised and first == 3
    assert store.table(pipeline.GOLD_NEXT_DAY).count() == 3


def test_stream_restart_equals_batch(spark):
    files, lines = _inbox(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    # Arrivals land as two files; the stream is stopped after the first and restarted.
    files.where("file_id <= 4").write.parquet(f"{landing}/a")
    work = tempfile.mkdtemp(prefix="stream-")
    store = LayerStore(spark, f"{work}/layers")
    stamp = dt.datetime(2026, 1, 9)
    src = f"{landing}/drop"
    files.where("file_id <= 4").coalesce(1).write.parquet(f"{src}/part1")
    q = start_inbox_stream(spark, f"{src}/*", lambda: lines, store, f"{work}/cp", "abc", stamp)
    q.awaitTermination()
    files.where("file_id > 4").coalesce(1).write.parquet(f"{src}/part2")
    q = start_inbox_stream(spark, f"{src}/*", lambda: lines, store, f"{work}/cp", "abc", stamp)
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in store.bronze().collect())
    batch_store = LayerStore(spark, tempfile.mkdtemp(prefix="store-"))
    pipeline.ingest_inbox(batch_store, files, lines, "abc", stamp)
    assert streamed == sorted(tuple(r) for r in batch_store.bronze().collect())


def test_stream_takes_lines_that_land_while_it_runs_and_reads_no_others(spark, tmp_path):
    files, lines = _inbox(spark)
    inbox_lines, arrivals = str(tmp_path / "lines"), str(tmp_path / "arrivals")
    # The lines of a file that has not arrived yet; reading them would fail.
    unread = tmp_path / "lines" / "file_id=77"
    unread.mkdir(parents=True)
    (unread / "part.parquet").write_text("not a Parquet file")
    (tmp_path / "arrivals").mkdir()
    store = LayerStore(spark, str(tmp_path / "layers"))

    def open_lines():
        return spark.read.schema(SCHEMAS["inbox_lines"]).parquet(inbox_lines)

    def land(condition):
        lines.where(condition).write.mode("append").partitionBy("file_id").parquet(inbox_lines)
        files.where(condition).coalesce(1).write.mode("append").parquet(arrivals)
        query.processAllAvailable()
        return {r.batch_id: r["count"] for r in store.bronze().groupBy("batch_id").count().collect()}

    query = start_inbox_stream(
        spark, arrivals, open_lines, store, str(tmp_path / "cp"), "abc", dt.datetime(2026, 1, 9), available_now=False, interval="1 second"
    )
    try:
        assert land("file_id <= 2") == {"01": 2, "02": 1}
        assert land("file_id = 8") == {"01": 1, "02": 1}
    finally:
        query.stop()
