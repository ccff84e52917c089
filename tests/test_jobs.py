"""Jobs and reports without an SQL specification, against brute-force versions."""

import hashlib
import math
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from wxlayers.plans import layers, pipeline, series
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.tables import read_table


def test_audit_fails_on_a_bad_stored_layer(spark):
    import datetime as dt

    store = LayerStore(spark, tempfile.mkdtemp(prefix="audit-"))
    # A made-up silver table with a missing day.
    silver = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, d), 10.0, 50.0, 5.0, 1000.0) for d in (1, 2, 4)],
        "station_id long, date timestamp_ntz, meantemp double, humidity double, wind_speed double, meanpressure double",
    )
    store.publish_table("silver", silver)
    try:
        pipeline.run_audit(store)
        raised = False
    except pipeline.ContractViolation:
        raised = True
    assert raised


def test_current_view_rewrites_only_repeated_batches(spark, data_root):
    tables = str(data_root / "odd")
    raw = read_table(spark, tables, "bronze_readings")
    got = layers.bronze_current_view(spark, tables)

    def norm(df):
        rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()]
        return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))

    want = raw.dropDuplicates(["batch_id", "source_row"])
    assert got.count() == want.count()
    assert norm(got) == norm(want)


def test_span_guard_matches_pandas(spark, data_root):
    tables = str(data_root / "sf0.1")
    got = {r.station_id: r for r in series.silver_span_guard(spark, tables, max_days=3650).collect()}
    pdf = read_table(spark, tables, "bronze_readings").select("station_id", "date").toPandas()
    text = pdf.date.str.strip()
    ok = text.str.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2})?").fillna(False)
    ts = pd.to_datetime(text.where(ok), errors="coerce", format="mixed")
    pdf = pdf.assign(ts=ts).dropna(subset=["ts"])
    want = {}
    for sid, g in pdf.groupby("station_id"):
        lo, hi = g.ts.min(), g.ts.max()
        days = (hi.normalize() - lo.normalize()).days - (1 if hi.time() < lo.time() else 0) + 1
        if days > 3650:
            med = g.ts.sort_values().iloc[(len(g) + 1) // 2 - 1]
            outliers = int(((g.ts - med).abs() > pd.Timedelta(days=365)).sum())
            want[sid] = (days, outliers)
    assert {k: (v.grid_days, v.outliers) for k, v in got.items()} == want
    assert want


def test_identical_inbox_files_match_hashlib(spark, data_root):
    tables = str(data_root / "sf0.01")
    files = read_table(spark, tables, "inbox_files").toPandas().sort_values(["received_at", "file_id"])
    lines = read_table(spark, tables, "inbox_lines").toPandas().sort_values(["file_id", "line_no"])
    digest = {
        fid: hashlib.sha256("".join(l + "\n" for l in g.line).encode("utf-8")).hexdigest()
        for fid, g in lines.groupby("file_id")
    }
    first, want = {}, {}
    for f in files.itertuples():
        d = digest.get(f.file_id, hashlib.sha256(b"").hexdigest())
        if d in first:
            want[f.file_id] = (first[d][0], first[d][1] == f.batch_id, d)
        else:
            first[d] = (f.file_id, f.batch_id)
    got = {r.file_id: (r.first_file_id, r.same_batch, r.digest) for r in layers.inbox_identical_files(spark, tables).collect()}
    assert got == want


def test_span_guard_stops_flagged_stations(spark, data_root):
    tables = str(data_root / "sf0.1")
    store = LayerStore(spark, tempfile.mkdtemp(prefix="guard-"), bronze_base=read_table(spark, tables, "bronze_readings"))
    built = pipeline.build_silver(store, store.bronze(), max_span_days=3650)
    flagged = {r.station_id for r in built.flagged.collect()}
    written = {r.station_id for r in built.table.select("station_id").distinct().collect()}
    assert flagged and not (flagged & written)
    assert built.table.groupBy("station_id").count().agg(F.max("count")).first()[0] <= 3650
