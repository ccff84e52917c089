import datetime as dt

from wxlayers.config import BRONZE_SCHEMA

STAMP = dt.datetime(2020, 2, 1)


def bronze_rows(spark, batches, station=1):
    """Bronze rows from {batch_id: [(date, meantemp, humidity, wind_speed, meanpressure), ...]}.

    The readings, paths and digests are made up for the tests.
    """
    rows = []
    for bid, readings in batches.items():
        for i, r in enumerate(readings, 1):
            vals = [None if v is None else float(v) for v in r[1:]]
            rows.append((bid, i, station, r[0], *vals, "file:///in/x.csv", "sha", None, STAMP))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def plan_of(df):
    """The optimised plan as text, the last step first."""
    return df._jdf.queryExecution().optimizedPlan().toString()
