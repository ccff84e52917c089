"""Work by series shuffles its rows no more than once, however large the tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_rows
from wxlayers.operators.features import next_day_features
from wxlayers.operators.history import written_silver
from wxlayers.operators.merging import side_by_side
from wxlayers.plans import pipeline
from wxlayers.sources.layers import LayerStore


@pytest.fixture
def without_broadcasts(spark):
    """Joins as they are planned for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_by(df):
    """What each shuffle of the plan deals its rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?|, \d+$", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*)\), [A-Z]", plan)]


def made_up(spark, shift=0.0, days=20):
    """Made-up daily readings of one station, and of another whose humidity was never valid."""
    rows = [(f"2024-01-{d:02}", 10.0 + d + shift, 50.0, 3.0, 1000.0) for d in range(1, days + 1)]
    return bronze_rows(spark, {"a": rows}).unionByName(bronze_rows(spark, {"b": [(*r[:2], None, *r[3:]) for r in rows]}, 2))


def test_stored_series_are_not_shuffled(spark, tmp_path, without_broadcasts):
    store = LayerStore(spark, str(tmp_path))
    silver = pipeline.build_silver(store, made_up(spark)).table
    assert {r.station_id for r in silver.collect()} == {1}
    assert set(shuffled_by(next_day_features(silver))) <= {"unit", "_series_station_id"}
    other_session = LayerStore(spark.newSession(), str(tmp_path))
    assert sorted(other_session.table("silver").collect()) == sorted(silver.collect())


def test_the_grid_shuffles_readings_once_by_day_and_once_by_series(spark, without_broadcasts):
    assert sorted(shuffled_by(written_silver(made_up(spark)))) == ["station_id", "station_id", "station_id, ts"]


def test_versions_are_compared_where_their_series_lie(spark, without_broadcasts):
    old, new = (
        next_day_features(written_silver(made_up(spark, shift, days))).select("station_id", "date", F.struct("target").alias(name))
        for name, shift, days in (("old", 0.0, 20), ("new", 1.0, 21))
    )
    both = side_by_side(old, new)
    assert "station_id, date" not in shuffled_by(both)
    found = [(r.date.day, r.old and r.old.target, r.new.target) for r in both.orderBy("date").collect()]
    assert found == [(d, 11.0 + d if d < 20 else None, 12.0 + d) for d in range(8, 21)]
