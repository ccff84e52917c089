"""Stores used over several runs, CSV uploads without a station, and contracts on columns."""

import datetime as dt

import pytest

from tests.helpers import bronze_rows
from wxlayers.__main__ import main
from wxlayers.operators.quality import  ContractViolation
from wxlayers.plans import pipeline
from wxlayers.sources.layers import LayerStore


def readings(days, first=dt.date(2024, 1, 1)):
    """Made-up daily readings."""
    return [(str(first + dt.timedelta(days=i)), 10 + i % 7, 50 + i % 9, 5, 1000 + i % 5) for i in range(days)]


def test_a_base_is_kept_or_asked_for(spark, tmp_path):
    base = bronze_rows(spark, {"1": readings(12)})
    store = LayerStore(spark, str(tmp_path / "a"), bronze_base=base)
    first = sorted(map(tuple, pipeline.build_silver(store, store.bronze()).table.collect()))
    with pytest.raises(FileNotFoundError):
        LayerStore(spark, str(tmp_path / "a")).bronze()
    LayerStore(spark, str(tmp_path / "b")).adopt_bronze(base)
    store = LayerStore(spark, str(tmp_path / "b"))
    assert sorted(map(tuple, pipeline.build_silver(store, store.bronze()).table.collect())) == first
    with pytest.raises(FileNotFoundError):
        LayerStore(spark, str(tmp_path / "c")).bronze()


def test_csv_files_without_a_station_become_gold(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, rows in (("01", readings(20)), ("02", readings(15, dt.date(2024, 1, 18)))):
        lines = ["date,meantemp,humidity,wind_speed,meanpressure", *(",".join(map(str, r)) for r in rows)]
        (tmp_path / "in" / f"batch_{name}.csv").write_text("\n".join(lines) + "\n")
    assert main(["refresh", "--csv", str(tmp_path / "in"), "--root", str(tmp_path / "out")]) == 0
    store = LayerStore(spark, str(tmp_path / "out"), keys=())
    assert store.table("silver").count() == 32
    assert store.table(pipeline.GOLD_NEXT_DAY).count() == 24
    assert "station_id" not in store.table("silver").columns
