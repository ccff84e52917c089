"""Silver: align each station's winning rows to a daily grid, mask and interpolate.

The grid starts at the station's earliest timestamp, time of day included, and
steps one day at a time up to its latest timestamp.  Winning rows that fall
between grid points are dropped; grid days without a row get NULL measures.

The grid is produced without a join: within one window pass per station the
on-grid rows learn the day index of the next on-grid row, and each row
explodes into itself plus the empty days that follow it.  After the winner
step a station holds at most one row per timestamp, so a window partition is
bounded by the span of its series rather than by raw row volume.

Interpolation is linear in row position between the nearest valid neighbours,
with leading and trailing gaps held at the nearest valid value.  Because
filled values use later rows, a feature computed on silver can carry
information from the day it is meant to predict; consumers should know.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.config import LIMITS, MEASURES, STATION_KEYS
from wxlayers.functions.measures import mask_out_of_range
from wxlayers.operators.readings import join_series, parse_dates, winning_rows


def _time_of_day(c: Column) -> Column:
    """Seconds since midnight, fraction included, read from the wall-clock fields."""
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)


def on_grid_rows(
    winners: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    time_col: str = "ts",
) -> DataFrame:
    """The winning rows that sit on their series' daily grid.

    Adds ``grid_start``, ``grid_days`` (number of grid days), ``_idx`` (the
    row's 0-based grid day) and ``_next`` (the grid day of the next on-grid
    row, or ``grid_days`` after the last one).

    Each series' first and last timestamps come from a grouped aggregate
    joined back by key, so off-grid rows are filtered before any ordering and the
    ordered window holds at most one row per grid day, however many sub-daily
    timestamps a busy station sends.  Without keys all rows are one series.
    """
    ts = F.col(time_col)
    bounds = winners.groupBy(*keys).agg(F.min(ts).alias("grid_start"), F.max(ts).alias("_end"))
    if len(keys) == 1:  # dealt by series, as the window below needs it; a join by sorting would take more memory
        bounds = bounds.hint("shuffle_hash")
    start, end = F.col("grid_start"), F.col("_end")
    # Day offsets and times of day are taken from the wall-clock fields, so no
    # session time zone (and no daylight-saving shift) enters the grid.
    last_day = F.datediff(F.to_date(end), F.to_date(start)) - F.when(
        _time_of_day(end) < _time_of_day(start), 1
    ).otherwise(0)
    on_grid = (
        (join_series(winners, bounds, keys) if keys else winners.join(F.broadcast(bounds)))
        # As a difference, or the time of day would become a join key and the rows be shuffled by it as well.
        .where(_time_of_day(ts) - _time_of_day(start) == 0)
        .withColumns(
            {
                "_idx": F.datediff(F.to_date(ts), F.to_date(start)).cast("long"),
                "grid_days": (last_day + 1).cast("long"),
            }
        )
    )
    ordered = Window.partitionBy(*keys).orderBy(time_col)
    return on_grid.withColumn(
        "_next", F.coalesce(F.lead("_idx").over(ordered), F.col("grid_days"))
    ).drop("_end")


def mask_values(
    grid: DataFrame,
    value_cols: Sequence[str] = MEASURES,
    limits: Mapping[str, tuple[float, float]] = LIMITS,
) -> DataFrame:
    """Set NaN and out-of-range cells to NULL, cell by cell; rows are never dropped."""
    return grid.withColumns(mask_out_of_range(value_cols, limits))


def filled_grid(
    winners: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    time_col: str = "ts",
    value_cols: Sequence[str] = MEASURES,
    carry: Sequence[str] = (),
    with_origin: bool = False,
    max_span_days: int | None = None,
) -> DataFrame:
    """One row per series and grid day, NULL cells filled linearly by position between the nearest valid neighbours.

    Leading and trailing NULLs take the nearest valid value; a column with no
    valid value stays NULL.  Columns: keys, ``date``, ``has_row`` (whether a
    winning row sits on that day), ``grid_days``, the value columns and the ``carry`` columns of
    that row (NULL on missing days).  With ``with_origin`` each value column gains
    ``<col>__origin``: 'observed', 'interpolated' or 'edge'.  Series whose grid
    would exceed ``max_span_days`` are left out when given.

    Neighbours are found among the winning rows, in the window that also finds
    the next one, and the missing days are added last: they are never sorted.
    """
    on_grid = on_grid_rows(winners, keys=keys, time_col=time_col)
    if max_span_days is not None:
        on_grid = on_grid.where(F.col("grid_days") <= F.lit(max_span_days))
    w = Window.partitionBy(*keys).orderBy(time_col)
    placed = on_grid.withColumns({f"_{c}__x": F.when(F.col(c).isNotNull(), F.col("_idx")) for c in value_cols})
    neighbours = {}
    for c in value_cols:
        for name in (f"_{c}__x", c):
            side = name if name != c else f"_{c}__y"
            neighbours[f"{side}_before"] = F.coalesce(F.col(name), F.expr(f"lag(`{name}`) IGNORE NULLS").over(w))
            neighbours[f"{side}_after"] = F.expr(f"lead(`{name}`) IGNORE NULLS").over(w)
    following = F.sequence(F.lit(0).cast("long"), F.col("_next") - F.col("_idx") - 1)
    days = placed.withColumns(neighbours).select("*", F.explode(following).alias("_k"))
    has_row, day = F.col("_k") == 0, (F.col("_idx") + F.col("_k")).cast("double")
    filled = []
    for c in value_cols:
        px, py, nx, ny = (F.col(f"_{c}__{s}") for s in ("x_before", "y_before", "x_after", "y_after"))
        observed, between = has_row & F.col(c).isNotNull(), px.isNotNull() & nx.isNotNull()
        line = (ny - py) / (nx - px).cast("double") * (day - px.cast("double")) + py
        filled.append(F.when(observed, F.col(c)).when(between, line).otherwise(F.coalesce(py, ny)).alias(c))
        if with_origin:
            origin = F.when(observed, "observed").when(between, "interpolated").otherwise("edge")
            filled.append(origin.alias(f"{c}__origin"))
    return days.select(
        *keys,
        F.timestamp_add("DAY", F.col("_k"), F.col(time_col)).alias("date"),
        has_row.alias("has_row"),
        "grid_days",
        *filled,
        *[F.when(has_row, F.col(c)).alias(c) for c in carry],
    )


def in_complete_series(value_cols: Sequence[str] = MEASURES) -> Column:
    """True on the rows of a filled series that has a valid value of every measure.

    The fill leaves a cell NULL only where its series has no valid value of that
    measure, so each row tells of its whole series.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in value_cols])


def silver_frame(
    bronze: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    limits: Mapping[str, tuple[float, float]] = LIMITS,
    truncate_to_day: bool = False,
    with_origin: bool = False,
    max_span_days: int | None = None,
) -> DataFrame:
    """Bronze rows to the cleaned daily grid of every series, before the gate.

    Parse dates, keep the winner of each timestamp, mask out-of-range cells
    (after the de-duplication, so a later bad value displaces an earlier good
    one and is then interpolated), align to the daily grid and fill.
    Series whose grid would exceed ``max_span_days`` are left out when given.
    The result keeps ``has_row``, ``batch_id`` and ``source_row`` of the
    winning row for provenance; ``silver_series_rows`` trims to the layout.
    """
    parsed = parse_dates(bronze, truncate_to_day=truncate_to_day)
    winners = mask_values(winning_rows(parsed, keys=keys), limits=limits)
    carry = ("batch_id", "source_row")
    return filled_grid(winners, keys=keys, carry=carry, with_origin=with_origin, max_span_days=max_span_days)


def silver_series_rows(frame: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Trim a silver frame to the silver layout: keys, date and the four measures."""
    return frame.select(*keys, "date", *MEASURES)


def series_of_days(days: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Silver rows from ``days``, which hold one row per series and ``ts``: missing days added, cells masked and filled."""
    return silver_series_rows(filled_grid(mask_values(days), keys=keys), keys=keys)
