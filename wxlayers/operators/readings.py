"""Parsing bronze dates and choosing the winning reading of each station timestamp.

Late corrections and re-sends make the same station day arrive many times.
The winner is the row with the greatest ``(batch_id, source_row)``, ids
compared as text.  It is chosen with a grouped ``max``: Spark combines rows
map-side before the shuffle, and the shuffle is keyed on
``(station, timestamp)``, so a station holding a large share of all rows is
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlayers.config import MEASURES, STATION_KEYS
from wxlayers.functions.dates import parse_iso_timestamp
from wxlayers.functions.measures import nan_to_null


def join_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables by their series key.

    The first key column is never NULL; in the others NULL is a value of its
    own, as for readings whose sensor is not named.
    """
    first, *others = keys
    renamed = right.withColumnsRenamed({k: f"_series_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_series_{k}")) for k in others]
    joined = left.join(renamed, reduce(lambda a, b: a & b, same, F.col(first) == F.col(f"_series_{first}")), how)
    return joined.drop(*[f"_series_{k}" for k in keys])


def parse_dates(bronze: DataFrame, time_col: str = "ts", truncate_to_day: bool = False) -> DataFrame:
    """Add the parsed ``date`` as ``time_col`` and drop rows whose date does not parse."""
    ts = parse_iso_timestamp("date")
    if truncate_to_day:
        ts = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    return bronze.withColumn(time_col, ts).where(F.col(time_col).isNotNull())


def winning_rows(
    parsed: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    time_col: str = "ts",
    value_cols: Sequence[str] = MEASURES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(*keys, time_col)``: the greatest ``(batch_id, source_row)``.

    Output columns: keys, ``time_col``, ``batch_id``, ``source_row``, the value
    columns with NaN shown as NULL, any ``carry`` columns of the winner, and
    ``rows_seen``, the number of input rows for that timestamp.
    """
    payload = F.struct(
        F.col("batch_id"),
        F.col("source_row"),
        *[nan_to_null(c).alias(c) for c in value_cols],
        *[F.col(c) for c in carry],
    )
    # The payload begins with the order, so its maximum is the winner, and the shuffle holds it once.
    return (
        parsed.groupBy(*keys, time_col)
        .agg(F.max(payload).alias("_w"), F.count(F.lit(1)).alias("rows_seen"))
        .select(*keys, time_col, "_w.*", "rows_seen")
    )
