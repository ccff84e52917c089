"""Plan shape: core operators stay in the JVM and shuffle only where they must."""

from wxlayers.plans import series


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = series.latest_reading_per_day(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert "source_path" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_windows_are_partitioned_by_station(spark, data_root):
    plan = _plan(series.gold_view(spark, str(data_root / "sf0.001")))
    assert "SinglePartition" not in plan
