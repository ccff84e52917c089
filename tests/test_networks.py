"""Series over other keys, merged series, forecasts, version differences, neighbours and line repairs."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_rows
from wxlayers.config import MEASURES
from wxlayers.operators.grid import series_of_days
from wxlayers.operators.history import written_silver
from wxlayers.operators.merging import mean_of_stations, median_of_sensors
from wxlayers.operators.neighbours import against_neighbours, nearest_stations
from wxlayers.plans import pipeline
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.repairs import repair_proposals

DAYS = [(dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(12)]


def readings(offset=0.0):
    return [(d, 10 + i % 5 + offset, 50 + i, 5, 1000 + i) for i, d in enumerate(DAYS) if i != 4]


def test_series_with_an_unnamed_sensor(spark, tmp_path):
    rows = [
        bronze_rows(spark, {"1": readings()}).withColumn("sensor", F.lit("T1")),
        bronze_rows(spark, {"2": readings(3)}).withColumn("sensor", F.lit("t1")),
        bronze_rows(spark, {"3": readings(6)}).withColumn("sensor", F.lit(None).cast("string")),
        bronze_rows(spark, {"4": [(d, 1, None, 5, 1000) for d in DAYS]}).withColumn("sensor", F.lit("")),
    ]
    bronze = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    keys = ("station_id", "sensor")
    built = pipeline.build_silver(LayerStore(spark, str(tmp_path), keys=keys), bronze, keys=keys)
    assert built.table.columns == [*keys, "date", *MEASURES]
    found = {s: built.table.where(F.col("sensor").eqNullSafe(s)).drop("sensor") for s in ("T1", "t1", None)}
    assert built.table.count() == 36
    for sensor, part in zip(("T1", "t1", None), rows, strict=False):
        assert sorted(found[sensor].collect()) == sorted(written_silver(part).collect())
    assert [r.sensor for r in built.rejected.collect()] == [""]


def test_median_of_sensors_ignores_one_faulty_sensor(spark):
    parts = [bronze_rows(spark, {str(i): readings(o)}).withColumn("sensor", F.lit(str(i))) for i, o in enumerate((0, 0.5, 30))]
    days = median_of_sensors(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert {r.ts.date().isoformat(): r.meantemp for r in days.collect()} == {r[0]: r[1] + 0.5 for r in readings()}
    one = series_of_days(median_of_sensors(parts[0]))
    assert sorted(one.collect()) == sorted(written_silver(parts[0]).collect())


def test_network_of_one_station_is_that_station(spark):
    silver = written_silver(bronze_rows(spark, {"1": readings()}))
    series = series_of_days(mean_of_stations(silver), keys=())
    assert sorted(series.collect()) == sorted(silver.drop("station_id").collect())


@pytest.mark.parametrize("size", [1, 4, 300])
def test_nearest_stations_match_all_distances(spark, size):
    rng = random.Random(size)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(size)]
    places += [(1000 + i, 50 + rng.gauss(0, 0.01), 180.0 if i % 2 else -180.0) for i in range(min(size, 40) - 1)]
    stations = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    got = {}
    for r in nearest_stations(stations).collect():
        got.setdefault(r.station_id, set()).add(r.neighbour)
    lat, lon = np.radians([p[1] for p in places]), np.radians([p[2] for p in places])
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    for i, (station, *_) in enumerate(places):
        far = np.round(np.linalg.norm(points - points[i], axis=1), 12)
        order = sorted((far[j], p[0]) for j, p in enumerate(places) if j != i)
        assert got.get(station, set()) == {n for _, n in order[:5]}


def test_departure_from_neighbours(spark):
    day = dt.datetime(2020, 1, 1)
    later = day + dt.timedelta(hours=6)
    scores = spark.createDataFrame(
        [(1, day, 5.0), (2, later, 1.0), (3, day, 2.0), (1, day + dt.timedelta(days=1), 0.0)],
        "station_id long, date timestamp_ntz, z double",
    )
    pairs = spark.createDataFrame([(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b], "station_id long, neighbour long")
    found = {(r.station_id, r.neighbours, r.neighbour_z, r.departure) for r in against_neighbours(scores, pairs).collect()}
    assert found == {(1, 2, 1.5, 3.5), (2, 2, 3.5, -2.5), (3, 2, 3.0, -1.0)}


def test_line_repairs(spark):
    # Lines made up for the test.
    texts = [
        "date,meantemp,humidity,wind_speed,meanpressure",
        "2020-01-01,12,5,80.1,3.5,1010.5",
        '2020-01-02,"12,5",80,"""3.5""","""1010,5"""\r',
        "2020-01-03,12,5,80,3,1010",
        "2020-01-04,12.5,80,3,1010",
        "2020-02-30,12,5,80.1,3.5,1010.5",
        "2020-01-05,12,5,,3,1010",
        '2020-01-06,12,"5",80.1,3.5,1010.5',
        "",
        "2020-01-07,1,5,2,5,3,5,4,5",
        "junk," * 500,
    ]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts, 1)], "file_id long, line_no int, line string")
    other = lines.withColumns({"file_id": F.lit(2), "line": F.regexp_replace("line", "humidity", "Humidity")})
    found = {r.line_no: (r.repairs, r.repaired_line) for r in repair_proposals(lines.unionAll(other)).collect()}
    assert found == {
        2: (1, "2020-01-01,12.5,80.1,3.5,1010.5"),
        3: (1, "2020-01-02,12.5,80,3.5,1010.5"),
        4: (4, None),
        10: (1, "2020-01-07,1.5,2.5,3.5,4.5"),
    }
