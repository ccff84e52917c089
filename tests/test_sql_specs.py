"""Each query with an SQL specification returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import pytest

from wxlayers.plans import layers, live, sql_specs, series, storage

QUERIES = {
    "latest_reading_per_day": series.latest_reading_per_day,
    "silver_series": series.silver_view,
    "gold_next_day": series.gold_view,
    "monthly_station_climatology": series.monthly_station_climatology,
    "persistence_baseline_error": series.persistence_baseline_error,
    "gold_rows_per_station": series.gold_rows_per_station,
    "live_dedup_messages": live.live_dedup_messages,
    "live_daily_means": live.live_daily_means,
    "live_late_arrivals": live.live_late_arrivals,
    "changed_files": storage.changed_files,
    "dataset_fingerprint": storage.dataset_fingerprint,
    "duplicate_conflicts": series.duplicate_conflicts,
    "late_corrections": series.late_corrections,
    "calendar_gaps": series.calendar_gaps,
    "masked_cell_counts": series.masked_cell_counts,
    "daily_anomaly_scores": series.daily_anomaly_scores,
    "regional_monthly_rollup": series.regional_monthly_rollup,
    "regional_daily_top_stations": series.regional_daily_top_stations,
    "silver_as_of": layers.silver_as_of,
    "silver_series_day_truncated": series.silver_day_truncated_view,
    "duplicate_file_content": storage.duplicate_file_content,
    "live_firmware_health": live.live_firmware_health,
    "live_daily_completeness": live.live_daily_completeness,
    "live_range_alerts": live.live_range_alerts,
    "live_latest_state": live.live_latest_state,
    "live_hourly_sliding": live.live_hourly_sliding,
    "live_station_sessions": live.live_station_sessions,
    "layer_rebuild_decision": storage.layer_rebuild_decision,
    "live_vs_bronze_reconciliation": live.live_vs_bronze_reconciliation,
    "silver_cell_provenance": series.silver_cell_provenance,
    "contract_silver_report": series.contract_silver_report,
    "gold_feature_drift": series.gold_feature_drift,
}
TABLES = ["bronze_readings", "stations", "live_observations", "layer_files", "inbox_files", "inbox_lines"]


DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_specs(spark, data_root, folder, name):
    tables_dir = str(data_root / folder)
    df = QUERIES[name](spark, tables_dir)
    cols = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    spec = sql_specs.SQL_SPECS[name]
    types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in con.sql(spec).types]
    assert types == [f.dataType.simpleString() for f in df.schema.fields]
    rel = con.execute(spec)
    names = [d[0] for d in rel.description]
    assert names == cols
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
