"""Refreshing layers: partial rebuilds equal full rebuilds over the refreshed bronze."""

import datetime as dt
import tempfile

from wxlayers.operators.features import next_day_features
from wxlayers.operators.history import written_silver
from wxlayers.plans import layers, pipeline
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.tables import read_table

STAMP = dt.datetime(2026, 1, 9)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upserts_equal_full_rebuild(spark, data_root):
    tables = str(data_root / "sf0.001")
    files = read_table(spark, tables, "inbox_files")
    lines = read_table(spark, tables, "inbox_lines")
    base = read_table(spark, tables, "bronze_readings")

    full = LayerStore(spark, tempfile.mkdtemp(prefix="full-"), bronze_base=base)
    pipeline.ingest_inbox(full, files, lines, None, STAMP)
    refreshed = full.bronze()
    want_silver = _rows(written_silver(refreshed))
    want_gold = _rows(next_day_features(written_silver(refreshed)))

    part = LayerStore(spark, tempfile.mkdtemp(prefix="part-"), bronze_base=base)
    pipeline.build_silver(part, part.bronze())
    pipeline.build_gold_next_day(part)
    touched = pipeline.checkpointed(layers.touched_stations(files, lines, part.bronze()))
    pipeline.ingest_inbox(part, files, lines, None, STAMP)
    pipeline.build_silver(part, part.bronze(), touched_keys=touched)
    pipeline.build_gold_next_day(part, touched_keys=touched)
    assert _rows(part.table("silver")) == want_silver
    assert _rows(part.table(pipeline.GOLD_NEXT_DAY)) == want_gold


def test_refresh_layers_returns_gold_over_refreshed_bronze(spark, data_root):
    tables = str(data_root / "sf0.001")
    got = _rows(layers.refresh_layers(spark, tables, ingested_at=STAMP))
    files = read_table(spark, tables, "inbox_files")
    lines = read_table(spark, tables, "inbox_lines")
    store = LayerStore(spark, tempfile.mkdtemp(prefix="ref-"), bronze_base=read_table(spark, tables, "bronze_readings"))
    pipeline.ingest_inbox(store, files, lines, None, STAMP)
    assert got == _rows(next_day_features(written_silver(store.bronze())))


def test_resolution_and_replace_diff_agree(spark, data_root):
    tables = str(data_root / "odd")
    res = {r.batch_id: r for r in layers.inbox_batch_resolution(spark, tables).collect()}
    diff = {r.batch_id: r for r in layers.bronze_replace_diff(spark, tables).collect()}
    assert set(diff) == {b for b, r in res.items() if r.action == "replace"}
    for b, d in diff.items():
        assert d.new_rows == res[b].new_rows
