"""Telemetry views on small hand-built feeds, including re-deliveries and day boundaries."""

import datetime as dt

from wxlayers.operators import telemetry
from wxlayers.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 10, 1, 23, 40)


def _feed(spark, rows):
    # Made-up telemetry deliveries for the test.
    full = [
        (mid, st, obs, rec, temp, 50.0, 5.0, 1000.0, "fw1")
        for mid, st, obs, rec, temp in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["live_observations"])


def _m(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_sessions_cross_midnight_and_exact_gap(spark):
    rows = [
        (1, 7, _m(0), _m(1), 10.0),
        (2, 7, _m(30), _m(31), 10.0),   # exactly 30 minutes later: same session, next day
        (2, 7, _m(30), _m(90), 10.0),   # re-delivery
        (3, 7, _m(61), _m(62), 10.0),   # 31 minutes of silence: new session
        (4, 8, _m(5), _m(6), 10.0),
    ]
    readings = telemetry.dedup_messages(_feed(spark, rows))
    got = sorted(tuple(r) for r in telemetry.station_sessions(readings).collect())
    assert got == [
        (7, _m(0), _m(30), 2, 31 * 60),
        (7, _m(61), _m(61), 1, None),
        (8, _m(5), _m(5), 1, None),
    ]


def test_dedup_keeps_first_arrival_and_counts_deliveries(spark):
    rows = [(1, 7, _m(0), _m(5), 10.0), (1, 7, _m(0), _m(2), 10.0), (1, 7, _m(0), _m(2), 10.0)]
    r = telemetry.dedup_messages(_feed(spark, rows)).collect()
    assert len(r) == 1 and r[0].received_at == _m(2) and r[0].deliveries == 3


def test_daily_means_ignore_failure_markers(spark):
    rows = [(1, 7, _m(0), _m(1), 10.0), (2, 7, _m(1), _m(2), -999.0), (3, 7, _m(2), _m(3), 20.0)]
    r = telemetry.daily_means(telemetry.dedup_messages(_feed(spark, rows))).collect()
    assert [(x.meantemp, x.readings) for x in r] == [(15.0, 3)]


def test_latest_state_ignores_older_late_arrival(spark):
    rows = [(1, 7, _m(10), _m(11), 10.0), (2, 7, _m(5), _m(600), 20.0)]
    r = telemetry.latest_state(_feed(spark, rows)).collect()
    assert [(x.msg_id, x.temp) for x in r] == [(1, 10.0)]


def test_alerts_once_per_reading_and_measure(spark):
    rows = [(1, 7, _m(0), _m(1), -999.0), (1, 7, _m(0), _m(9), -999.0), (2, 7, _m(1), _m(2), 61.0)]
    r = telemetry.range_alerts(telemetry.dedup_messages(_feed(spark, rows))).collect()
    assert sorted((x.msg_id, x.measure, x.kind) for x in r) == [(1, "temp", "sensor_failure"), (2, "temp", "out_of_range")]


def test_streams_resume_after_restart(spark):
    import tempfile

    from wxlayers.streaming.telemetry_stream import compact_view, run_view

    rows = [
        (1, 7, _m(0), _m(1), 10.0),
        (2, 7, _m(10), _m(11), -999.0),
        (1, 7, _m(0), _m(400), 10.0),   # late re-delivery in the second file
        (3, 8, _m(20), _m(21), 70.0),
    ]
    feed = _feed(spark, rows)
    landing = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="live-work-")
    feed.where("received_at < timestamp_ntz'2025-10-02 02:00:00'").coalesce(1).write.parquet(f"{landing}/a")
    for view in ("dedup", "daily_means", "latest_state", "alerts"):
        run_view(spark, view, f"{landing}/*", work)
        compact_view(spark, view, work)
    feed.where("received_at >= timestamp_ntz'2025-10-02 02:00:00'").coalesce(1).write.parquet(f"{landing}/b")
    batch = {
        "dedup": telemetry.dedup_messages(feed),
        "daily_means": telemetry.daily_means(telemetry.dedup_messages(feed)),
        "latest_state": telemetry.latest_state(telemetry.dedup_messages(feed)),
        "alerts": telemetry.range_alerts(telemetry.dedup_messages(feed)),
    }
    for view, want in batch.items():
        got = run_view(spark, view, f"{landing}/*", work)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect())), view
