"""What keeps memory, shuffles and tasks small on large tables: the order of steps in the plans."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import bronze_rows, plan_of
from wxlayers.config import BRONZE_SCHEMA
from wxlayers.operators import telemetry
from wxlayers.operators.history import written_silver
from wxlayers.operators.quality import silver_report
from wxlayers.plans import layers
from wxlayers.sources.layers import LayerStore


def test_ordered_bronze_is_stored_as_it_comes(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = bronze_rows(spark, {"1": [("2024-01-01", 1, 2, 3, 4)] * 3, "2": [("2024-01-02", 1, 2, 3, 4)]})
    store = LayerStore(spark, str(tmp_path))
    store.adopt_bronze(rows.mapInPandas(counted, BRONZE_SCHEMA), ordered=True)
    assert computed.value == 4 and sorted(store.bronze().collect()) == sorted(rows.collect())


def test_each_model_reads_stored_rows(spark, data_root):
    assert "Window" not in plan_of(layers.next_day_temp_tuned_model(spark, str(data_root / "sf0.001")))


def test_date_checks_shuffle_no_measures(spark):
    silver = written_silver(bronze_rows(spark, {"1": [("2024-01-01", 1, 2, 3, 4)]})).localCheckpoint()
    plan = plan_of(silver_report(silver))
    below = plan[plan.rindex("Window") :].splitlines()[1]
    assert "_faults" in below and "Project [station_id" in below


def test_sliding_windows_take_hourly_sums(spark):
    at = [dt.datetime(2024, 1, 1, 5, 10), dt.datetime(2024, 1, 1, 5, 50), dt.datetime(2024, 1, 1, 7, 0)]
    rows = [(i, 1, t, v) for i, (t, v) in enumerate(zip(at, [10.0, 20.0, -999.0], strict=True))]
    found = telemetry.hourly_sliding(spark.createDataFrame(rows, "msg_id long, station_id long, observed_at timestamp_ntz, temp double"))
    plan = plan_of(found)
    assert "Aggregate" in plan[plan.rindex("Expand") :]
    means = {r.window_start.isoformat()[5:13]: (r.mean_temp, r.readings) for r in found.collect()}
    assert means == {f"01-01T{h:02}": (15.0, 2 if h < 2 else 3) for h in range(6)} | {"01-01T06": (None, 1), "01-01T07": (None, 1)}


def test_missing_days_are_added_after_the_last_window(spark):
    plan = plan_of(written_silver(bronze_rows(spark, {"1": [("2024-01-01", 1, 2, 3, 4), ("2024-01-05", 1, 2, 3, 4)]})))
    assert "Window" not in plan[: plan.index("Generate")]
