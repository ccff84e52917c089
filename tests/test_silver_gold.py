"""Golden example and edge cases of the silver and gold builds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_rows
from wxlayers.operators.features import next_day_features
from wxlayers.operators.history import calendar_gaps, cell_provenance, written_silver
from wxlayers.operators.quality import gold_report, silver_report

# A hand-worked two-batch example, made up for the test: a duplicate across
# batches, one within a batch, a gap, unsorted rows, bound values and outliers.
BATCH_01 = [
    ("2020-01-01", 99, 50, 0, 1000),
    ("2020-01-02", 10, 100, 2, 59),
    ("2020-01-03", 11, 70, 4, 1004),
    ("2020-01-06", 18, 40, 10, 1010),
    ("2020-01-07", 20, 101, 12, 1012),
]
BATCH_02 = [
    ("2020-01-10", 26, 20, 181, 1100),
    ("2020-01-03", 12, 70, 4, 1004),
    ("2020-01-08", 0, 0, 0, 900),
    ("2020-01-08", 22, 60, 14, 1014),
    ("2020-01-09", 24, 0, 16, 7000),
]
SILVER = [
    (10, 50, 0, 1000), (10, 100, 2, 1002), (12, 70, 4, 1004), (14, 60, 6, 1006), (16, 50, 8, 1008),
    (18, 40, 10, 1010), (20, 50, 12, 1012), (22, 60, 14, 1014), (24, 0, 16, 1057), (26, 20, 16, 1100),
]


def _silver(spark, batches):
    return written_silver(bronze_rows(spark, batches)).orderBy("date")


def test_golden_silver(spark):
    rows = _silver(spark, {"01": BATCH_01, "02": BATCH_02}).collect()
    assert [r["date"] for r in rows] == [dt.datetime(2020, 1, d) for d in range(1, 11)]
    got = [(r.meantemp, r.humidity, r.wind_speed, r.meanpressure) for r in rows]
    assert got == [tuple(float(v) for v in s) for s in SILVER]


def test_golden_gold(spark):
    silver = _silver(spark, {"01": BATCH_01, "02": BATCH_02})
    gold = next_day_features(silver).orderBy("date").collect()
    assert len(gold) == 2
    first = gold[0].asDict()
    want = {
        "meantemp_today": 22, "meantemp_lag_1": 20, "meantemp_lag_7": 10, "meantemp_roll_7": 16,
        "humidity_today": 60, "humidity_lag_1": 50, "humidity_roll_7": 61.4285714286,
        "meanpressure_today": 1014, "meanpressure_lag_1": 1012, "meanpressure_roll_7": 1008, "target": 24,
    }
    for k, v in want.items():
        assert math.isclose(first[k], v, abs_tol=1e-9), k
    assert math.isclose(gold[1]["meanpressure_roll_7"], 1015.8571428571, abs_tol=1e-9)
    assert gold_report(next_day_features(silver)).where(~F.col("passed")).count() == 0


def test_batch_ids_compare_as_text(spark):
    rows = _silver(
        spark, {"10": [("2020-01-01", 10, 50, 5, 1000)], "2": [("2020-01-01", 20, 50, 5, 1000)]}
    ).collect()
    assert rows[0].meantemp == 20.0


def test_later_bad_value_displaces_and_is_interpolated(spark):
    b = {"01": [("2020-01-01", 10, 50, 5, 1000), ("2020-01-02", 15, 50, 5, 1000), ("2020-01-03", 30, 50, 5, 1000)],
         "02": [("2020-01-02", 99, 50, 5, 1000)]}
    assert [r.meantemp for r in _silver(spark, b).collect()] == [10.0, 20.0, 30.0]


def test_fill_interior_and_edges(spark):
    temps = [None, 2, None, None, 8, None]
    b = {"01": [(f"2020-01-0{i + 1}", t, 50, 5, 1000) for i, t in enumerate(temps)]}
    assert [r.meantemp for r in _silver(spark, b).collect()] == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_masking_bounds_nan_and_infinity(spark):
    hum = [0, 100, -0.1, 100.1, float("nan"), float("inf")]
    b = {"01": [(f"2020-01-0{i + 1}", 10, h, 5, 1000) for i, h in enumerate(hum)]}
    assert [r.humidity for r in _silver(spark, b).collect()] == [0.0, 100.0, 100.0, 100.0, 100.0, 100.0]


def test_grid_keeps_time_of_day_and_drops_off_grid_rows(spark):
    b = {"01": [("2020-01-01 06:00:00", 10, 50, 5, 1000), ("2020-01-02", 20, 50, 5, 1000), ("2020-01-04", 30, 50, 5, 1000)]}
    rows = _silver(spark, b).collect()
    assert [r.date for r in rows] == [dt.datetime(2020, 1, d, 6) for d in (1, 2, 3)]
    assert [r.meantemp for r in rows] == [10.0, 10.0, 10.0]


def test_station_without_valid_measure_is_not_written(spark):
    b = {"01": [("2020-01-01", 10, 50, 5, 5), ("2020-01-02", 11, 50, 5, 7000)]}
    assert _silver(spark, b).count() == 0


def test_unparseable_dates_are_dropped(spark):
    b = {"01": [("2020-01-01", 10, 50, 5, 1000), ("01/02/2020", 11, 50, 5, 1000), ("2021-02-30", 12, 50, 5, 1000),
                (" 2020-01-02 ", 14, 50, 5, 1000), ("junk", 1, 1, 1, 1000)]}
    assert [r.meantemp for r in _silver(spark, b).collect()] == [10.0, 14.0]


@pytest.mark.parametrize("days,rows", [(9, 1), (8, 0)])
def test_gold_size_law(spark, days, rows):
    b = {"01": [(f"2020-01-{d:02d}", d, 50, 5, 1000) for d in range(1, days + 1)]}
    assert next_day_features(_silver(spark, b)).count() == rows


def test_rolling_mean_needs_seven_values(spark):
    from wxlayers.operators.features import next_day_features as f

    silver = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, d), 10.0 if d != 4 else None, 50.0, 5.0, 1000.0) for d in range(1, 11)],
        "station_id long, date timestamp_ntz, meantemp double, humidity double, wind_speed double, meanpressure double",
    )
    assert f(silver).count() == 0


def test_calendar_gaps_and_provenance(spark):
    b = {"01": [("2020-01-01", 10, 50, 5, 1000), ("2020-01-04", 40, 50, 5, 1000), ("2020-01-05", 99, 50, 5, 1000)]}
    gaps = calendar_gaps(bronze_rows(spark, b)).collect()
    assert [(g.gap_start, g.gap_end, g.days) for g in gaps] == [(dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3), 2)]
    prov = {(r.date.day, r.measure): r for r in cell_provenance(bronze_rows(spark, b)).collect()}
    assert prov[(1, "meantemp")].origin == "observed" and prov[(1, "meantemp")].batch_id == "01"
    assert prov[(2, "meantemp")].origin == "interpolated" and prov[(2, "meantemp")].value == 20.0
    assert prov[(5, "meantemp")].origin == "edge" and prov[(5, "meantemp")].batch_id is None


def _dates_report(spark, days):
    df = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, d), i, 10.0, 50.0, 5.0, 1000.0) for i, d in enumerate(days)],
        "station_id long, date timestamp_ntz, pos long, meantemp double, humidity double, wind_speed double, meanpressure double",
    )
    rep = silver_report(df, order_cols=["pos"]).where(F.col("column_name") == "date").collect()
    return {r.check: r.passed for r in rep if r.check in ("unique", "increasing", "continuity")}


@pytest.mark.parametrize(
    "days,want",
    [
        ([1, 2, 2, 3], {"unique": False, "increasing": True, "continuity": False}),
        ([1, 3, 2], {"unique": True, "increasing": False, "continuity": False}),
        ([1, 2, 4], {"unique": True, "increasing": True, "continuity": False}),
        ([1, 2, 3], {"unique": True, "increasing": True, "continuity": True}),
    ],
)
def test_date_checks(spark, days, want):
    assert _dates_report(spark, days) == want


def test_multi_column_series_key(spark):
    from wxlayers.operators.grid import silver_frame, silver_series_rows

    b = bronze_rows(spark, {"01": BATCH_01, "02": BATCH_02})
    # The same made-up readings under two sensors of one station.
    two = b.withColumn("sensor", F.lit("a")).unionByName(b.withColumn("sensor", F.lit("b")))
    keys = ("station_id", "sensor")
    silver = silver_series_rows(silver_frame(two, keys=keys), keys=keys)
    for sensor in ("a", "b"):
        rows = silver.where(F.col("sensor") == sensor).orderBy("date").collect()
        got = [(r.meantemp, r.humidity, r.wind_speed, r.meanpressure) for r in rows]
        assert got == [tuple(float(v) for v in s) for s in SILVER]
    assert next_day_features(silver, keys=keys).count() == 4
    assert silver_report(silver, keys=keys).where(~F.col("passed")).count() == 0
