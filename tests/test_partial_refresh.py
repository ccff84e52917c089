"""Rebuilding some series only, audits of stored columns, withdrawn versions and stand-ins from telemetry."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_rows
from wxlayers.operators.history import written_silver
from wxlayers.operators.neighbours import difference_breaks
from wxlayers.plans import layers, pipeline
from wxlayers.sources.layers import LayerStore

START = dt.date(2024, 1, 1)


def readings(days, offset=0.0, seed=1):
    """Made-up daily readings."""
    rng = np.random.default_rng(seed)
    values = rng.uniform([5, 40, 1, 990], [25, 80, 9, 1020], (days, 4)).round(3)
    return [(str(START + dt.timedelta(days=i)), v[0] + offset, *v[1:].tolist()) for i, v in enumerate(values)]


def network(spark, *stations):
    parts = [bronze_rows(spark, batches, number) for number, batches in enumerate(stations, 1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_a_partial_refresh_leaves_other_series_and_their_files(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    bronze = network(spark, {"a": readings(20)}, {"b": readings(20, seed=2)}, {"c": readings(20, seed=3)})
    pipeline.build_silver(store, bronze)
    files = {p: p.stat().st_mtime_ns for p in Path(tmp_path, "silver").rglob("*.parquet")}
    changed = network(spark, {"a": readings(20)}, {"b": readings(15, 1.0)}, {"c": [(d, None, *r) for d, _, *r in readings(9)]})
    touched = spark.createDataFrame([(2,), (3,)], "station_id long")
    pipeline.build_silver(store, changed, touched_keys=touched)
    assert sorted(store.table("silver").collect()) == sorted(written_silver(changed).collect())
    assert store.table("silver").where("station_id = 3").isEmpty()
    assert {r.unit for r in store.rewritten_series("silver").collect()} == {'{"station_id":2}', '{"station_id":3}'}
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    pipeline.build_silver(store, bronze)
    assert store.rewritten_series("silver").isEmpty()
    assert sorted(store.table("silver").collect()) == sorted(written_silver(bronze).collect())


def test_short_series_give_an_empty_gold_table(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "a"))
    pipeline.build_silver(store, network(spark, {"a": readings(8)}))
    assert pipeline.build_gold_next_day(store).count() == 0
    with pytest.raises(pipeline.ContractViolation):
        pipeline.build_silver(LayerStore(spark, str(tmp_path / "b"), keys=()), network(spark, {"a": [("junk", 1, 2, 3, 4)]}), keys=())


def test_the_audit_reports_missing_and_extra_columns_of_each_layer(spark, tmp_path):
    bronze = network(spark, {"a": readings(20)})
    columns = [*(c for c in bronze.columns if c != "git_commit_hash"), "extra"]
    store = LayerStore(spark, str(tmp_path), bronze_base=bronze, base_columns=columns)
    pipeline.build_silver(store, store.bronze())
    pipeline.build_gold_next_day(store)
    store.publish_table("silver", store.table("silver").drop("humidity").withColumn("extra", F.lit(1)))
    store.publish_table(pipeline.GOLD_NEXT_DAY, store.table(pipeline.GOLD_NEXT_DAY).withColumn("more", F.lit(1)))
    report = pipeline.run_audit(store, fail_on_violation=False).where("check = 'columns' and not passed")
    found = {(r.layer, r.unit, r.column_name, r.violations) for r in report.collect()}
    assert found == {("bronze", "a", "*", 2), ("silver", "*", "humidity", 1), ("silver", "*", "extra", 1), ("gold", "*", "more", 1)}


def test_withdrawing_a_version_restores_the_days_before_it(spark, tmp_path):
    good, bad = readings(20), [(d, t + (d > "2024-01-10"), *r) for d, t, *r in readings(23)]
    bronze = network(spark, {"1": good, "2": bad}, {"3": readings(12)})
    at = F.when(F.col("batch_id") == "2", F.lit(dt.datetime(2024, 5, 1))).otherwise(F.col("ingested_at"))
    version = F.when(F.col("batch_id") == "2", "faulty").when(F.col("batch_id") == "1", "fine")
    bronze = bronze.withColumns({"ingested_at": at, "git_commit_hash": version})
    bronze.write.parquet(str(tmp_path / "bronze_readings.parquet"))
    found = layers.withdraw_code_version(spark, str(tmp_path)).orderBy("date").collect()
    assert [(r.date.day, r.change, r.changed_measures) for r in found] == [
        *((d, "changed", ["meantemp"]) for d in range(11, 21)),
        *((d, "removed", []) for d in (21, 22, 23)),
    ]
    assert {round(r.meantemp_before - r.meantemp_after, 6) for r in found[:10]} == {1.0}
    assert layers.withdraw_code_version(spark, str(tmp_path), "unknown").count() == 0


def test_breaks_match_every_cut_tried_in_turn(spark):
    rng = np.random.default_rng(3)
    values = {s: dict(enumerate(rng.normal(10 + (s == 2) * (np.arange(60) > 40), 0.5))) for s in (1, 2, 3)}
    values[3] = {d: t for d, t in values[3].items() if d % 3}
    values[4] = {0: 1.0, 1: 2.0}
    values[5] = {d: t + 1 for d, t in values[1].items()}  # always the same difference
    rows = [(s, START + dt.timedelta(days=d), float(t)) for s, days in values.items() for d, t in days.items()]
    near = [(1, 2), (2, 1), (3, 1), (2, 3), (4, 1), (5, 1)]
    found = difference_breaks(
        spark.createDataFrame(rows, "station_id long, day date, meantemp double"),
        spark.createDataFrame(near, "station_id long, neighbour long"),
    )
    expected = {}
    for a, b in ((1, 2), (1, 3), (2, 3)):
        days = sorted(values[a].keys() & values[b].keys())
        d = np.array([values[a][x] - values[b][x] for x in days])
        z, n = (d - d.mean()) / d.std(ddof=1), len(d)
        t = [k * z[:k].mean() ** 2 + (n - k) * z[k:].mean() ** 2 for k in range(1, n)]
        k = int(np.argmax(t)) + 1
        expected[a, b] = (n, START + dt.timedelta(days=days[k]), t[k - 1], d[k:].mean() - d[:k].mean())
    got = {(r.station_a, r.station_b): (r.days, r.break_date.date(), r.statistic, r.shift) for r in found.collect()}
    assert got.keys() == expected.keys()
    for pair, (n, day, statistic, shift) in expected.items():
        assert got[pair][:2] == (n, day) and got[pair][2:] == pytest.approx((statistic, shift))
