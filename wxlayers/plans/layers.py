"""Jobs that ingest the inbox and store, refresh and audit the layers.

Each function takes ``(spark, tables_dir)``: ``bronze_readings`` is the bronze
stored so far and ``inbox_files`` / ``inbox_lines`` the uploads waiting.  The
layers are stored under a new folder in the session's shared checkpoint
folder, and each function returns what it stored, read back from storage.
``git_commit_hash`` and ``ingested_at`` are the lineage values stamped on new
batches; by default no code version and the latest inbox arrival time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlayers.config import BRONZE_SCHEMA, MEASURES
from wxlayers.functions.measures import same_values
from wxlayers.operators import models, profile
from wxlayers.operators.features import next_day_features
from wxlayers.operators.history import written_silver
from wxlayers.operators.merging import side_by_side
from wxlayers.plans import pipeline
from wxlayers.session import new_run_dir
from wxlayers.sources import inbox
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.tables import read_table, stored_columns


def _inbox(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "inbox_files"), read_table(spark, tables_dir, "inbox_lines")


def _ingested_at(files: DataFrame, ingested_at: _dt.datetime | None) -> _dt.datetime:
    if ingested_at is not None:
        return ingested_at
    return files.agg(F.max("received_at")).first()[0] or _dt.datetime(1970, 1, 1)


def _store(spark: SparkSession, tables_dir: str, name: str, with_base: bool = True) -> LayerStore:
    if not with_base:
        return LayerStore(spark, new_run_dir(spark, name))
    base, columns = read_table(spark, tables_dir, "bronze_readings"), stored_columns(spark, tables_dir, "bronze_readings")
    return LayerStore(spark, new_run_dir(spark, name), bronze_base=base, base_columns=columns)


# -- inbox -------------------------------------------------------------------


def inbox_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox file: whether it passes the bronze contract, the first reason if not, data rows."""
    files, lines = _inbox(spark, tables_dir)
    v = inbox.validate_files(files, lines)
    return v.select("file_id", "batch_id", "accepted", "reason", "data_rows")


def quarantine_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every inbox line that keeps its file out of bronze, with its reason."""
    h = inbox.headers(files, lines)
    bad_header = (
        lines.where(F.col("line_no") == 1)
        .join(h.where(~F.col("header_ok")).select("file_id"), "file_id")
        .select("file_id", "line_no", F.lit("header").alias("reason"), "line")
    )
    bad_lines = inbox.data_lines(files, lines).where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )
    ids = files.select("file_id", "batch_id")
    return bad_header.unionByName(bad_lines).join(ids, "file_id").select(
        "file_id", "line_no", "batch_id", "reason", "line"
    )


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of failing inbox lines and return it as stored."""
    files, lines = _inbox(spark, tables_dir)
    store = LayerStore(spark, new_run_dir(spark, "quarantine"))
    path = store.write_output("quarantine", quarantine_rows(files, lines))
    return spark.read.parquet(path)


def inbox_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct header line: files, accepted files and stations sending it."""
    files, lines = _inbox(spark, tables_dir)
    v = inbox.validate_files(files, lines).where(F.col("header").isNotNull())
    return v.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").cast("long").alias("accepted"),
        F.count_distinct("station_id").cast("long").alias("stations"),
    )


def inbox_identical_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files whose bytes equal an earlier file's, with the earliest such file."""
    files, lines = _inbox(spark, tables_dir)
    d = files.join(inbox.file_digests(lines), "file_id", "left").withColumn(
        "digest", F.coalesce(F.col("digest"), F.sha2(F.lit(""), 256))
    )
    first = d.groupBy("digest").agg(
        F.min_by(F.struct("file_id", "batch_id"), F.struct("received_at", "file_id")).alias("_first")
    )
    j = d.join(first, "digest").where(F.col("file_id") != F.col("_first.file_id"))
    return j.select(
        "file_id",
        F.col("_first.file_id").alias("first_file_id"),
        (F.col("batch_id") == F.col("_first.batch_id")).alias("same_batch"),
        "digest",
    )


def batch_resolution(
    files: DataFrame, lines: DataFrame, bronze: DataFrame, validation: DataFrame | None = None
) -> DataFrame:
    """Per inbox batch id: files, accepted files, the applied file and the action."""
    v = inbox.validate_files(files, lines) if validation is None else validation
    g = v.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").cast("long").alias("accepted_files"),
        F.max_by(F.when(F.col("accepted"), F.struct("file_id", "data_rows")), F.when(F.col("accepted"), F.struct("received_at", "file_id"))).alias("_win"),
    )
    stored = bronze.select("batch_id").distinct().withColumn("_stored", F.lit(True))
    j = g.join(stored, "batch_id", "left")
    action = (
        F.when(F.col("accepted_files") == 0, "rejected")
        .when(F.col("_stored").isNotNull(), "replace")
        .otherwise("new")
    )
    return j.select(
        "batch_id",
        F.col("files").cast("long"),
        "accepted_files",
        F.col("_win.file_id").alias("file_id"),
        action.alias("action"),
        F.col("_win.data_rows").cast("long").alias("new_rows"),
    )


def inbox_batch_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox batch id: which file applies and whether it adds, replaces or is rejected."""
    files, lines = _inbox(spark, tables_dir)
    return batch_resolution(files, lines, read_table(spark, tables_dir, "bronze_readings"))


def bronze_replace_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each replacing inbox batch changes in bronze: rows, digests and days."""
    files, lines = _inbox(spark, tables_dir)
    bronze = read_table(spark, tables_dir, "bronze_readings")
    # The resolution is one row per batch id: materialise it once for its three uses.
    res = pipeline.checkpointed(batch_resolution(files, lines, bronze).where(F.col("action") == "replace"))
    new = pipeline.checkpointed(
        inbox.bronze_rows(files, lines, res.select("file_id"), None, _dt.datetime(1970, 1, 1))
    )
    old = bronze.join(res.select("batch_id"), "batch_id", "left_semi").dropDuplicates(["batch_id", "source_row"])

    def per_date(df: DataFrame, side: str) -> DataFrame:
        payload = F.struct(*[F.col(m) for m in MEASURES])
        return df.groupBy("batch_id", "date").agg(F.max_by(payload, F.col("source_row")).alias(side))

    def summary(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.max("source_sha").alias(f"{side}_sha")
        )

    days = per_date(old, "o").join(per_date(new, "n"), ["batch_id", "date"], "full_outer")
    same = same_values([F.col(f"o.{m}") for m in MEASURES], [F.col(f"n.{m}") for m in MEASURES])
    day_counts = days.groupBy("batch_id").agg(
        F.count_if(F.col("o").isNull()).cast("long").alias("days_added"),
        F.count_if(F.col("n").isNull()).cast("long").alias("days_removed"),
        F.count_if(F.col("o").isNotNull() & F.col("n").isNotNull() & ~same).cast("long").alias("days_changed"),
    )
    out = res.select("batch_id").join(summary(old, "old"), "batch_id", "left").join(
        summary(new, "new"), "batch_id", "left"
    ).join(day_counts, "batch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id",
        F.coalesce(F.col("old_rows"), zero).cast("long").alias("old_rows"),
        F.coalesce(F.col("new_rows"), zero).cast("long").alias("new_rows"),
        "old_sha",
        "new_sha",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("days_added", "days_removed", "days_changed")],
    )


def bronze_ingest(
    spark: SparkSession,
    tables_dir: str,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Ingest every inbox file into a bronze store; return the batches it wrote, as stored."""
    files, lines = _inbox(spark, tables_dir)
    store = _store(spark, tables_dir, "bronze_ingest", with_base=False)
    pipeline.ingest_inbox(store, files, lines, git_commit_hash, _ingested_at(files, ingested_at))
    try:
        return store.bronze()
    except FileNotFoundError:  # every file was rejected
        return spark.createDataFrame([], BRONZE_SCHEMA)


# -- silver and gold -----------------------------------------------------------


def silver_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, validate and store silver from all stored bronze; return the stored table."""
    store = _store(spark, tables_dir, "silver_series")
    return pipeline.build_silver(store, store.bronze()).table


def silver_series_day_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built after truncating every timestamp to its day; returns the stored table."""
    store = _store(spark, tables_dir, "silver_day_truncated")
    return pipeline.build_silver(store, store.bronze(), truncate_to_day=True).table


def gold_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and the next-day gold table; return gold as stored."""
    store = _store(spark, tables_dir, "gold_next_day")
    pipeline.build_silver(store, store.bronze())
    return pipeline.build_gold_next_day(store)


def audit_stored_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver and gold over bronze, then audit all three layers from storage.

    Returns the stored report; failed checks are reported in it rather than raised.
    """
    store = _store(spark, tables_dir, "audit")
    pipeline.build_silver(store, store.bronze())
    pipeline.build_gold_next_day(store)
    return pipeline.run_audit(store, fail_on_violation=False)


def refresh_layers(
    spark: SparkSession,
    tables_dir: str,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Add the inbox to bronze, rebuild silver and gold, audit; return the stored gold."""
    files, lines = _inbox(spark, tables_dir)
    store = _store(spark, tables_dir, "refresh")
    gold, _report = pipeline.refresh(
        store, files, lines, git_commit_hash, _ingested_at(files, ingested_at), fail_on_audit=False
    )
    return gold


def touched_stations(files: DataFrame, lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Stations of inbox batches that add or replace a batch, and of the batches they replace."""
    res = batch_resolution(files, lines, bronze).where(F.col("action").isin("new", "replace"))
    from_files = files.join(res.select("file_id"), "file_id", "left_semi").select("station_id")
    from_stored = bronze.join(res.where(F.col("action") == "replace").select("batch_id"), "batch_id", "left_semi").select(
        "station_id"
    )
    return from_files.unionByName(from_stored).distinct()


def _upsert(spark: SparkSession, tables_dir: str, name: str, with_gold: bool, ingested_at=None):
    """Store the layers, ingest the inbox and rebuild silver for the stations it touches, which are written as a report."""
    files, lines = _inbox(spark, tables_dir)
    store = _store(spark, tables_dir, name)
    pipeline.build_silver(store, store.bronze())
    if with_gold:
        pipeline.build_gold_next_day(store)
    touched = pipeline.checkpointed(touched_stations(files, lines, store.bronze()))
    pipeline.ingest_inbox(store, files, lines, None, _ingested_at(files, ingested_at))
    store.write_output("rewritten-stations", touched)
    pipeline.build_silver(store, store.bronze(), touched_keys=touched)
    return store, touched


def silver_upsert_changed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, ingest the inbox, rebuild only touched stations; return the merged silver."""
    store, _ = _upsert(spark, tables_dir, "silver_upsert", with_gold=False)
    return store.table("silver")


def gold_upsert_changed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the silver upsert, then refresh gold only for touched stations; return the merged gold."""
    store, touched = _upsert(spark, tables_dir, "gold_upsert", with_gold=True)
    return pipeline.build_gold_next_day(store, touched_keys=touched)


def withdraw_code_version(
    spark: SparkSession, tables_dir: str, git_commit_hash: str | None = None, tolerance: float = 1e-6
) -> DataFrame:
    """Withdraw the bronze that one code version ingested, rebuild silver and gold, and return the days that change.

    By default that is the version of the latest ingest.  Only batches holding
    its rows are written again, and only their stations rebuilt.
    """
    store = _store(spark, tables_dir, "withdraw_code_version")
    bronze = store.bronze()
    if git_commit_hash is None:
        latest = bronze.where("git_commit_hash is not null").orderBy(F.desc("ingested_at"), "git_commit_hash").first()
        git_commit_hash = latest["git_commit_hash"] if latest else None
    withdrawn = F.col("git_commit_hash").eqNullSafe(git_commit_hash) & F.col("git_commit_hash").isNotNull()
    batches = pipeline.checkpointed(bronze.where(withdrawn).select("batch_id", "station_id").distinct())
    stations = batches.select("station_id").distinct()
    # Stored versions stay as they are, so this one can be read again after the next is published.
    before = pipeline.build_silver(store, bronze).table.join(stations, "station_id", "left_semi")
    pipeline.build_gold_next_day(store)

    ids = batches.select("batch_id").distinct()
    store.publish_bronze(bronze.join(ids, "batch_id", "left_semi").where(~withdrawn), ids)
    after = pipeline.build_silver(store, store.bronze(), touched_keys=stations).table
    pipeline.build_gold_next_day(store, touched_keys=stations)

    old = before.select("station_id", "date", F.struct(*MEASURES).alias("old"))
    new = after.join(stations, "station_id", "left_semi").select("station_id", "date", F.struct(*MEASURES).alias("new"))
    differing = [F.when(F.abs(F.col(f"old.{m}") - F.col(f"new.{m}")) > tolerance, F.lit(m)) for m in MEASURES]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    days = side_by_side(old, new).select(
        "station_id",
        "date",
        change.alias("change"),
        F.array_compact(F.array(*differing)).alias("changed_measures"),
        F.col("old.meantemp").alias("meantemp_before"),
        F.col("new.meantemp").alias("meantemp_after"),
    )
    return days.where((F.col("change") != "changed") | (F.size("changed_measures") > 0))


def silver_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = _dt.datetime(2024, 1, 1)) -> DataFrame:
    """Silver as it would have been built from the batches ingested up to ``as_of``."""
    bronze = read_table(spark, tables_dir, "bronze_readings").where(F.col("ingested_at") <= F.lit(as_of))
    return written_silver(bronze)


def bronze_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite only the batches holding repeated rows, then return the current bronze."""
    store = _store(spark, tables_dir, "bronze_current_view")
    bronze = store.bronze()
    repeated = pipeline.checkpointed(profile.batches_with_repeats(bronze))
    rows = profile.current_view(bronze.join(repeated, "batch_id", "left_semi"))
    store.publish_bronze(rows, repeated)
    return store.bronze()


# -- models --------------------------------------------------------------------


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows for model fitting, with the latest ones held out; stored once, since each fit reads them again."""
    gold = next_day_features(written_silver(read_table(spark, tables_dir, "bronze_readings")))
    store = LayerStore(spark, new_run_dir(spark, "model_rows"))
    return spark.read.parquet(store.write_output("gold", models.with_latest_held_out(gold)))


def next_day_temp_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of next-day temperature on the gold features."""
    return models.coefficients(_gold(spark, tables_dir))


def next_day_temp_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per station of the model trained before 2025 and scored from 2025 on."""
    return models.backtest(_gold(spark, tables_dir))


def next_day_temp_tuned_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best forecaster per station on its held-out latest days."""
    return models.tuned_forecasters(_gold(spark, tables_dir))
