"""How bronze history turns into silver: winners, conflicts, corrections, gaps and provenance.

These operators explain the silver build rather than perform it: which row
won each station timestamp, where uploads disagreed or were corrected, which
grid days were missing and how each silver cell came to be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.config import LIMITS, MEASURES, STATION_KEYS
from wxlayers.functions.dates import epoch_seconds, parse_iso_timestamp
from wxlayers.functions.measures import is_missing, nan_to_null, same_values
from wxlayers.operators.features import next_day_wide
from wxlayers.operators.grid import (
    in_complete_series,
    on_grid_rows,
    silver_frame,
)
from wxlayers.operators.readings import parse_dates, winning_rows


def written_silver(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS, **kwargs) -> DataFrame:
    """Silver rows of the series the silver build writes, computed lazily.

    A series is written when every measure has at least one valid value; the
    other silver rules hold by construction of the grid and the fill.
    """
    frame = silver_frame(bronze, keys=keys, **kwargs)
    return frame.where(in_complete_series()).select(*keys, "date", *MEASURES)


def latest_readings(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Current reading per station timestamp, with how many bronze rows sent it."""
    w = winning_rows(parse_dates(bronze), keys=keys)
    return w.select(*keys, F.col("ts").alias("date"), "batch_id", "source_row", *MEASURES, "rows_seen")


def duplicate_conflicts(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Station timestamps sent more than once with disagreeing measures."""
    rows = parse_dates(bronze).dropDuplicates(["batch_id", "source_row"])
    t = nan_to_null("meantemp")
    g = rows.groupBy(*keys, "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(m) for m in MEASURES])).alias("versions"),
        # Few batches send one timestamp: a set avoids a second distinct aggregate.
        F.size(F.collect_set("batch_id")).alias("batches"),
        F.max_by("batch_id", F.struct("batch_id", "source_row")).alias("winning_batch_id"),
        F.min(t).alias("meantemp_min"),
        F.max(t).alias("meantemp_max"),
    )
    return g.where((F.col("copies") >= 2) & (F.col("versions") >= 2)).select(
        *keys,
        F.col("ts").alias("date"),
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        F.col("batches").cast("long"),
        "winning_batch_id",
        "meantemp_min",
        "meantemp_max",
    )


def late_corrections(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Station timestamps whose winning row came from another batch than the first sent."""
    rows = parse_dates(bronze)
    payload = F.struct("batch_id", "ingested_at", *[F.col(m) for m in MEASURES])
    g = rows.groupBy(*keys, "ts").agg(
        F.min_by(payload, F.struct("ingested_at", "batch_id", "source_row")).alias("first"),
        F.max_by(payload, F.struct("batch_id", "source_row")).alias("win"),
    )
    changed = ~same_values([F.col(f"first.{m}") for m in MEASURES], [F.col(f"win.{m}") for m in MEASURES])
    return g.where(F.col("first.batch_id") != F.col("win.batch_id")).select(
        *keys,
        F.col("ts").alias("date"),
        F.col("first.batch_id").alias("first_batch_id"),
        F.col("win.batch_id").alias("winning_batch_id"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("win.ingested_at").alias("winning_ingested_at"),
        nan_to_null(F.col("first.meantemp")).alias("first_meantemp"),
        nan_to_null(F.col("win.meantemp")).alias("winning_meantemp"),
        changed.alias("changed"),
    )


def calendar_gaps(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Maximal runs of grid days without a winning row, per station.

    Computed from the on-grid rows alone: a run starts the day after an
    on-grid row and ends the day before the next, so the calendar is never
    materialised.
    """
    on = on_grid_rows(winning_rows(parse_dates(bronze), keys=keys, value_cols=()), keys=keys)
    gap = F.col("_next") - F.col("_idx") - 1
    return on.where(gap > 0).select(
        *keys,
        F.timestamp_add("DAY", F.lit(1), F.col("ts")).alias("gap_start"),
        F.timestamp_add("DAY", gap, F.col("ts")).alias("gap_end"),
        gap.cast("long").alias("days"),
    )


def _unpivot_measures(df: DataFrame, keep: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per input row and measure: ``measure`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    return df.select(*keep, F.inline(pairs))


def masked_cell_counts(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Per station and measure: winning on-grid cells that are valid, missing or out of range."""
    on = on_grid_rows(winning_rows(parse_dates(bronze), keys=keys), keys=keys)
    cells = _unpivot_measures(on, keys)
    lo = F.element_at(F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.lit(LIMITS[m][0]))]), F.col("measure"))
    hi = F.element_at(F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.lit(LIMITS[m][1]))]), F.col("measure"))
    missing = is_missing(F.col("value"))
    valid = ~missing & F.col("value").between(lo, hi)
    return cells.groupBy(*keys, "measure").agg(
        F.count_if(valid).cast("long").alias("valid"),
        F.count_if(missing).cast("long").alias("missing"),
        F.count_if(~missing & ~valid).cast("long").alias("out_of_range"),
    )


def cell_provenance(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """For every silver cell of written series: observed, interpolated or edge-filled.

    Observed cells name the bronze row (``batch_id``, ``source_row``) that supplied them.
    """
    frame = silver_frame(bronze, keys=keys, with_origin=True)
    frame = frame.where(in_complete_series())
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__origin").alias("origin"),
                F.col(m).alias("value"),
            )
            for m in MEASURES
        ]
    )
    out = frame.select(*keys, "date", "batch_id", "source_row", F.inline(rows))
    observed = F.col("origin") == "observed"
    return out.select(
        *keys,
        "date",
        "measure",
        "origin",
        F.when(observed, F.col("batch_id")).alias("batch_id"),
        F.when(observed, F.col("source_row")).alias("source_row"),
        "value",
    )


def quality_scorecard(bronze: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Per station: how its raw rows survive parsing, de-duplication, the grid, silver and gold.

    Two passes over bronze: one grouped count per (station, timestamp, bronze
    row) for the raw, bad-date and superseded counts, and the silver build
    itself, whose grid, fill origins and gold completeness are summarised in
    the same window pass that computes them.
    """
    k = list(keys)
    ts = parse_iso_timestamp("date")
    per_row = bronze.groupBy(*k, ts.alias("ts"), "batch_id", "source_row").agg(F.count(F.lit(1)).alias("_n"))
    per_ts = per_row.groupBy(*k, "ts").agg(
        F.sum("_n").alias("_all"), F.max_by("_n", F.struct("batch_id", "source_row")).alias("_win")
    )
    raw = per_ts.groupBy(*k).agg(
        F.sum("_all").cast("long").alias("raw_rows"),
        F.sum(F.when(F.col("ts").isNull(), F.col("_all")).otherwise(0)).cast("long").alias("bad_dates"),
        F.sum(F.when(F.col("ts").isNotNull(), F.col("_all") - F.col("_win")).otherwise(0)).cast("long").alias("superseded"),
        F.count_if(F.col("ts").isNotNull()).cast("long").alias("_winners"),
    )
    frame = silver_frame(bronze, keys=keys, with_origin=True)
    frame = frame.withColumn("_ok", in_complete_series())
    not_observed = sum((F.col(f"{m}__origin") != "observed").cast("long") for m in MEASURES)
    wide = next_day_wide(frame, keys=keys, carry=("has_row", "grid_days", "_ok", not_observed.alias("_filled")))
    grid = wide.groupBy(*k).agg(
        F.count_if("has_row").alias("_on"),
        F.max("grid_days").alias("_grid_days"),
        F.min("_ok").alias("written"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_filled").alias("_filled"),
        F.count_if("gold_complete").alias("_gold"),
    )
    zero = F.lit(0).cast("long")
    written = F.coalesce(F.col("written"), F.lit(False))
    out = raw.join(grid, k, "left")
    return out.select(
        *k,
        "raw_rows",
        "bad_dates",
        "superseded",
        F.coalesce(F.col("_winners") - F.col("_on"), zero).cast("long").alias("off_grid"),
        F.coalesce(F.col("_grid_days") - F.col("_on"), zero).cast("long").alias("missing_days"),
        F.when(written, F.col("_filled")).otherwise(zero).cast("long").alias("filled_cells"),
        F.when(written, F.col("_rows")).otherwise(zero).cast("long").alias("silver_rows"),
        F.when(written, F.col("_gold")).otherwise(zero).cast("long").alias("gold_rows"),
        written.alias("written"),
    )


def span_guard(bronze: DataFrame, max_days: int = 3650, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Stations whose daily grid would exceed ``max_days`` days, with outlying rows counted.

    ``outliers`` counts rows more than 365 days from the station's lower
    median date.  The median is found exactly from per-timestamp row counts,
    so the ranking window holds one row per distinct timestamp, never the raw
    rows of a busy station.
    """
    k = list(keys)
    per_ts = parse_dates(bronze).groupBy(*k, "ts").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*k).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = Window.partitionBy(*k).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_ts.withColumns(
        {
            "first_date": F.min("ts").over(whole),
            "last_date": F.max("ts").over(whole),
            "_n": F.sum("_c").over(whole),
            "_cum": F.sum("_c").over(running),
        }
    )
    start, end = F.col("first_date"), F.col("last_date")
    tod = epoch_seconds(end) - epoch_seconds(F.to_date(end).cast("timestamp_ntz"))
    tod0 = epoch_seconds(start) - epoch_seconds(F.to_date(start).cast("timestamp_ntz"))
    grid_days = F.datediff(F.to_date(end), F.to_date(start)) - F.when(tod < tod0, 1).otherwise(0) + 1
    ranked = ranked.withColumn("grid_days", grid_days.cast("long")).where(F.col("grid_days") > max_days)
    # Lower median: the first timestamp whose running count reaches floor((n + 1) / 2).
    half = F.floor((F.col("_n") + 1) / 2)
    median = F.min(F.when(F.col("_cum") >= half, F.col("ts"))).over(whole)
    ranked = ranked.withColumn("_median", median)
    far = F.abs(epoch_seconds("ts") - epoch_seconds("_median")) > 365 * 86400.0
    return ranked.groupBy(*k, "first_date", "last_date", "grid_days").agg(
        F.sum(F.when(far, F.col("_c")).otherwise(0)).cast("long").alias("outliers")
    )
