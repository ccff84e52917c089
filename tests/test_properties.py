"""Properties of the silver and gold builds over generated dirty series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wxlayers.config import BRONZE_SCHEMA, MEASURES
from wxlayers.operators.features import next_day_features
from wxlayers.operators.history import written_silver

DAY0 = dt.date(2021, 3, 1)

# Generated readings, made up for the test.
reading = st.tuples(
    st.integers(min_value=0, max_value=25),  # day offset: gaps and repeats
    st.sampled_from(["01", "02", "10", "2"]),  # batch ids, compared as text
    st.one_of(st.none(), st.floats(min_value=-20, max_value=70, allow_nan=False)),
    st.floats(min_value=-5, max_value=105, allow_nan=False),
)


def _bronze(spark, station, rows):
    out = []
    for i, (off, bid, temp, hum) in enumerate(rows, 1):
        day = (DAY0 + dt.timedelta(days=off)).isoformat()
        out.append((bid, i, station, day, temp, hum, 5.0, 1000.0, "p", "s", None, dt.datetime(2021, 6, 1)))
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def _as_bronze(spark, silver_rows):
    out = [
        ("01", i, r.station_id, r.date.isoformat(sep=" "), *[r[m] for m in MEASURES], "p", "s", None, dt.datetime(2021, 6, 1))
        for i, r in enumerate(silver_rows, 1)
    ]
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=30), other=st.lists(reading, min_size=1, max_size=10))
def test_silver_properties(spark, rows, other):
    one = _bronze(spark, 1, rows)
    silver = written_silver(one)
    got = silver.collect()
    # Cleaning is idempotent.
    assert _rows(written_silver(_as_bronze(spark, got))) == _rows(silver)
    # Results do not depend on other series in the same input.
    both = one.unionByName(_bronze(spark, 2, other))
    assert _rows(written_silver(both).where("station_id = 1")) == _rows(silver)
    # Gold has max(N - 8, 0) rows.
    assert next_day_features(silver).count() == max(len(got) - 8, 0)
    # Valid winning cells are unchanged.
    winners = {}
    for i, (off, bid, temp, hum) in enumerate(rows, 1):
        key = (bid, i)
        if off not in winners or key > winners[off][0]:
            winners[off] = (key, temp, hum)
    by_day = {(r.date.date() - DAY0).days: r for r in got}
    for off, (_, temp, hum) in winners.items():
        if got and temp is not None and -10 <= temp <= 60:
            assert by_day[off].meantemp == temp
        if got and 0 <= hum <= 100:
            assert by_day[off].humidity == hum
