"""The layer jobs: ingest the inbox into bronze, build silver and gold, audit.

Each job validates before it publishes.  Candidate rows are first written as a
version that no reader sees; the gate reads them from there, and only what
passes is made current.  Bronze candidates are checkpointed to the shared
checkpoint folder, so that the gate and the write read the same rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlayers.config import STATION_KEYS
from wxlayers.operators.features import next_day_features
from wxlayers.operators.grid import silver_frame, silver_series_rows
from wxlayers.operators.quality import (
    GOLD_NEXT_DAY_CONTRACT,
    SILVER_CONTRACT,
    Contract,
    ContractViolation,
    bronze_report,
    failing_units,
    gate,
    gold_report,
    require_columns,
    silver_report,
    wrong_columns,
)
from wxlayers.operators.readings import join_series
from wxlayers.session import shared_dir
from wxlayers.sources import inbox
from wxlayers.sources.layers import LayerStore

GOLD_NEXT_DAY = "gold/next_day_temp"


@dataclass
class SilverBuild:
    """Result of a silver build: the stored table, the full report and rejected series.

    ``flagged`` lists the series the span guard stopped (None when it is off).
    """

    table: DataFrame
    report: DataFrame
    rejected: DataFrame
    flagged: DataFrame | None = None


@dataclass
class IngestResult:
    """Result of an inbox ingest: per-file verdicts and the batches published."""

    validation: DataFrame
    published: DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def silver_candidate(
    bronze: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    truncate_to_day: bool = False,
    max_span_days: int | None = None,
) -> DataFrame:
    """Silver rows of every series before the gate, in the silver layout."""
    frame = silver_frame(bronze, keys=keys, truncate_to_day=truncate_to_day, max_span_days=max_span_days)
    return silver_series_rows(frame, keys=keys)


def build_silver(
    store: LayerStore,
    bronze: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    truncate_to_day: bool = False,
    max_span_days: int | None = None,
    touched_keys: DataFrame | None = None,
) -> SilverBuild:
    """Build, validate and publish silver; series that fail the contract are left out.

    With ``touched_keys`` only those series are rebuilt and merged into the
    stored table (a series that no longer passes loses its rows).  The report
    is stored in full.  Without ``keys`` there is one series, and a failure
    raises ``ContractViolation``.
    """
    if touched_keys is not None:
        bronze = join_series(bronze, touched_keys.select(*keys), keys, "left_semi")
    candidate = silver_candidate(bronze, keys=keys, truncate_to_day=truncate_to_day, max_span_days=max_span_days)
    built = store_silver(store, candidate, keys, touched_keys)
    if max_span_days is not None:
        from wxlayers.operators.history import span_guard

        built.flagged = span_guard(bronze, max_days=max_span_days, keys=keys)
    return built


def store_silver(
    store: LayerStore,
    candidate: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    touched_keys: DataFrame | None = None,
) -> SilverBuild:
    """Validate candidate silver rows and publish the series that pass, as ``build_silver`` does."""
    require_columns(candidate.columns, SILVER_CONTRACT, keys)
    staged = store.stage_table("silver", candidate, touched_keys)
    rows = store.read_staged(staged)
    report = store.spark.read.parquet(store.write_output("silver-report", silver_report(rows, keys=keys)))
    rejected = failing_units(report, keys)
    if not keys:
        if rows.isEmpty():
            raise ContractViolation("silver has no rows, so its dates are not continuous")
        gate(report, "silver")
    store.commit_staged(staged, without=rejected if keys else None)
    return SilverBuild(table=store.table("silver"), report=report, rejected=rejected)


def build_gold(
    store: LayerStore,
    name: str,
    features: Callable[..., DataFrame],
    contract: Contract,
    keys: Sequence[str] = STATION_KEYS,
    touched_keys: DataFrame | None = None,
) -> DataFrame:
    """Read stored silver, derive its ``features``, gate them by ``contract`` and publish them as table ``name``.

    Raises ``ContractViolation`` and publishes nothing when any check fails:
    the version is written first but only committed after the gate passes.  The
    report is stored in full either way.
    """
    silver = store.table("silver")
    if silver is None:
        raise FileNotFoundError(f"no silver table published under {store.root}")
    if touched_keys is not None:
        silver = join_series(silver, touched_keys.select(*keys), keys, "left_semi")
    # The staged write is the only materialisation: the gate reads the staged
    # files, and only a passing version is committed.  Stored row order is
    # checked by the audit of the stored layers.
    staged = store.stage_table(name, features(silver, keys=keys), touched_keys=touched_keys)
    rows = store.read_staged(staged)
    require_columns(rows.columns, contract, keys)
    report = gold_report(rows, keys=keys, contract=contract)
    report = store.spark.read.parquet(store.write_output("gold-report", report))
    if not keys and rows.isEmpty():  # with keys, all series may just be short
        raise ContractViolation(f"{name} has no rows, so its dates are not continuous")
    gate(report, name)
    store.commit_staged(staged)
    return store.table(name)


def build_gold_next_day(
    store: LayerStore, keys: Sequence[str] = STATION_KEYS, touched_keys: DataFrame | None = None
) -> DataFrame:
    """The next-day temperature table, built from stored silver as ``build_gold`` does."""
    return build_gold(store, GOLD_NEXT_DAY, next_day_features, GOLD_NEXT_DAY_CONTRACT, keys, touched_keys)


def ingest_inbox(
    store: LayerStore,
    files: DataFrame,
    lines: DataFrame,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
    keys: Sequence[str] = STATION_KEYS,
) -> IngestResult:
    """Validate every inbox file and publish the winning accepted file of each batch id.

    Rejected files write nothing.  A header-only accepted file empties its
    batch.  The returned validation has one row per file with its reason, and is
    stored.
    """
    if ingested_at is None:
        ingested_at = _dt.datetime.now()
    # Parse every line once; verdicts and bronze rows both read the parsed lines.
    heads = checkpointed(inbox.headers(files, lines))
    parsed = checkpointed(inbox.data_lines(files, lines, heads))
    verdicts = store.write_output("inbox-validation", inbox.validate_files(files, lines, heads, parsed))
    validation = store.spark.read.parquet(verdicts)
    chosen = inbox.winning_files(validation)
    rows = checkpointed(inbox.bronze_rows(files, lines, chosen, git_commit_hash, ingested_at, parsed))
    gate(bronze_report(rows, keys=keys), "inbox batches")
    published = chosen.join(validation.select("file_id", "station_id", "data_rows"), "file_id")
    store.publish_bronze(rows, chosen.select("batch_id"))
    return IngestResult(validation=validation, published=published)


def audit_layers(store: LayerStore, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Re-read every stored layer and validate it into one report with a ``layer`` column.

    Bronze is validated batch by batch, silver and gold series by series, in
    the physical order of the stored files.  A silver or gold column that is
    missing or surplus adds a failed row for unit ``*``.  Absent layers add no rows.
    """
    parts = []
    columns = ["layer", "unit", "check", "column_name", "violations", "passed"]
    unit_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    with suppress(FileNotFoundError):
        for rows, stored_columns in store.bronze_parts():
            report = bronze_report(rows, stored_columns=stored_columns, keys=keys)
            parts.append(report.withColumns({"layer": F.lit("bronze"), "unit": F.col("batch_id")}).select(columns))
    for layer, name, fn in (("silver", "silver", silver_report), ("gold", GOLD_NEXT_DAY, gold_report)):
        table = store.table(name, with_position=True)
        if table is None:
            continue
        contract = SILVER_CONTRACT if layer == "silver" else GOLD_NEXT_DAY_CONTRACT
        missing, extra = wrong_columns([c for c in table.columns if not c.startswith("_")], contract, keys)
        if missing or extra:
            wrong = [(layer, "*", "columns", c, 1, False) for c in (*missing, *extra)]
            parts.append(store.spark.createDataFrame(wrong, "layer string, unit string, check string, column_name string, violations long, passed boolean"))
        report = fn(table, keys=keys, order_cols=["_file", "_row"])
        parts.append(report.withColumns({"layer": F.lit(layer), "unit": unit_text}).select(columns))
    if not parts:
        raise FileNotFoundError(f"no layer published under {store.root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh(
    store: LayerStore,
    files: DataFrame,
    lines: DataFrame,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
    keys: Sequence[str] = STATION_KEYS,
    fail_on_audit: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Ingest the inbox, rebuild silver and gold from all bronze, then audit every layer.

    Stops at the first failed gate, leaving earlier outputs in place.  The
    audit report is stored first; with ``fail_on_audit`` a failed audit row
    then raises ``ContractViolation``.  Returns the stored gold table and the
    stored audit report.
    """
    ingest_inbox(store, files, lines, git_commit_hash, ingested_at, keys)
    build_silver(store, store.bronze(), keys=keys)
    gold = build_gold_next_day(store, keys=keys)
    report = run_audit(store, keys=keys, fail_on_violation=fail_on_audit)
    return gold, report


def run_audit(
    store: LayerStore, keys: Sequence[str] = STATION_KEYS, fail_on_violation: bool = True
) -> DataFrame:
    """Audit the stored layers, store the report, then fail if any check failed.

    Returns the stored report when ``fail_on_violation`` is off or all passed.
    """
    path = store.write_output("audit", audit_layers(store, keys=keys))
    stored = store.spark.read.parquet(path)
    if fail_on_violation:
        gate(stored, "stored layers")
    return stored


__all__ = [
    "ContractViolation",
    "GOLD_NEXT_DAY",
    "IngestResult",
    "SilverBuild",
    "audit_layers",
    "build_gold_next_day",
    "build_silver",
    "checkpointed",
    "ingest_inbox",
    "refresh",
    "run_audit",
    "silver_candidate",
    "store_silver",
]
