"""Data-quality contracts evaluated as Spark aggregates into a report.

A report has one row per unit (a batch or a series), check and column:
``check``, ``column_name``, ``violations`` and ``passed``.  Every check of a
layer is one ``count_if`` term of a single grouped aggregation, so a whole
layer is validated in one pass; the date-sequence checks add one window over
the unit, in the order the caller names (physical file order for stored data,
date order otherwise).  ``gate`` raises when any row failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.config import (
    BRONZE_COLUMNS,
    GOLD_FEATURES,
    GOLD_TARGET,
    LIMITS,
    MEASURES,
    WEEK_TARGETS,
)
from wxlayers.functions.dates import parse_iso_timestamp


class ContractViolation(RuntimeError):
    """Raised by a gate when a contract check fails."""


@dataclass(frozen=True)
class Contract:
    """Columns and rules of one layer.

    ``not_null`` columns reject NULL (and NaN for ``nan_columns``); ``ranges``
    bound columns inclusively (NULLs are left to ``not_null``); ``coercible``
    columns must parse as ISO timestamps when present; ``date_checks`` adds
    uniqueness, ordering and daily continuity of ``date``.
    """

    name: str
    columns: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    nan_columns: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    coercible: tuple[str, ...] = ()
    date_checks: bool = False

    def extended(self, name: str, measures: Mapping[str, str]) -> Contract:
        """This contract with further columns, each non-null and in the range of the measure it maps to."""
        return replace(
            self,
            name=name,
            columns=(*self.columns, *measures),
            not_null=(*self.not_null, *measures),
            nan_columns=(*self.nan_columns, *measures),
            ranges={**self.ranges, **{c: LIMITS[m] for c, m in measures.items()}},
        )


BRONZE_CONTRACT = Contract(
    name="bronze",
    columns=BRONZE_COLUMNS,
    not_null=("date", *MEASURES, "station_id", "source_path", "source_sha", "ingested_at"),
    nan_columns=MEASURES,
    coercible=("date",),
)

#: What every table of daily series keeps to: a date per row, unique, increasing and daily within a series.
DAILY_CONTRACT = Contract(name="daily", columns=("station_id", "date"), not_null=("date",), date_checks=True)
SILVER_CONTRACT = DAILY_CONTRACT.extended("silver", {m: m for m in MEASURES})
GOLD_NEXT_DAY_CONTRACT = DAILY_CONTRACT.extended("gold_next_day", dict((*GOLD_FEATURES, GOLD_TARGET)))
GOLD_WEEK_AHEAD_CONTRACT = DAILY_CONTRACT.extended("gold_week_ahead", dict((*GOLD_FEATURES, *WEEK_TARGETS)))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def contract_report(
    df: DataFrame,
    contract: Contract,
    unit: Sequence[str],
    order_cols: Sequence[str] | None = None,
    stored_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate ``contract`` per ``unit`` group into report rows.

    The ``columns`` check compares ``stored_columns``, those of the table's own
    files, with the contract; by default the columns of ``df``.

    ``order_cols`` gives the row order the ``increasing`` and ``continuity``
    checks follow within a unit; by default the order is by date.
    """
    present = set(df.columns)
    missing_cols = [c for c in contract.columns if c not in present]
    extra_cols = [c for c in df.columns if c not in contract.columns and c not in unit and not c.startswith("_")]
    # The condition of a fault, or None where every row has it.
    terms: list[tuple[str, str, Column | None]] = []
    for c in contract.not_null:
        if c not in present:
            terms.append(("not_null", c, None))
            continue
        cond = F.col(c).isNull()
        if c in contract.nan_columns:
            cond = cond | F.isnan(F.col(c))
        terms.append(("not_null", c, cond))
    for c in contract.coercible:
        if c in present:
            terms.append(("coercible", c, F.col(c).isNotNull() & parse_iso_timestamp(c).isNull()))
    for c, (lo, hi) in contract.ranges.items():
        if c in present:
            v = F.col(c)
            bad = v.isNotNull() & ~F.isnan(v) & ~v.between(F.lit(lo), F.lit(hi))
            terms.append(("range", c, bad))
    source = df
    if contract.date_checks and "date" in present:
        # The windows shuffle every row: cells are judged before, and a row's verdicts go along as the bits of one number.
        faults = [(i, cond) for i, (_, _, cond) in enumerate(terms) if cond is not None]
        bits = [F.when(cond, F.lit(1 << i)).otherwise(0).cast("long") for i, cond in faults]
        order_only = [c for c in order_cols or () if c != "date" and c not in unit]
        df = df.select(*unit, "date", *order_only, reduce(Column.bitwiseOR, bits, F.lit(0).cast("long")).alias("_faults"))
        terms = [(check, c, None if cond is None else F.getbit("_faults", F.lit(i)) == 1) for i, (check, c, cond) in enumerate(terms)]
        order = list(order_cols) if order_cols else ["date"]
        w = Window.partitionBy(*unit).orderBy(*order)
        by_date = Window.partitionBy(*unit).orderBy("date")
        prev = F.lag("date").over(w)
        # Rows minus distinct dates: NULL dates plus repeats of the previous date in date order.
        repeat = F.col("date").isNull() | (F.col("date") == F.lag("date").over(by_date))
        source = df.withColumns({"_prev_date": prev, "_pos": F.row_number().over(w)}).withColumn(
            "_repeat", repeat
        )
        terms.append(("unique", "date", F.col("_repeat")))
        terms.append(("increasing", "date", F.col("date") < F.col("_prev_date")))
        step = F.timestamp_add("DAY", F.lit(1), F.col("_prev_date"))
        terms.append(("continuity", "date", (F.col("_pos") > 1) & ~F.col("date").eqNullSafe(step)))
    if stored_columns is not None:
        missing_cols = [c for c in contract.columns if c not in stored_columns]
        extra_cols = [c for c in stored_columns if c not in contract.columns and c not in unit]
    columns_violations = len(missing_cols) + len(extra_cols)
    counts = [F.count(F.lit(1)).cast("long") if cond is None else _count_if(cond) for _, _, cond in terms]
    terms.append(("columns", "*", None))
    counts.append(F.lit(columns_violations).cast("long"))
    agg = source.groupBy(*unit).agg(*[n.alias(f"_v{i}") for i, n in enumerate(counts)])
    rows = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), F.col(f"_v{i}").alias("violations"))
            for i, (check, col, _) in enumerate(terms)
        ]
    )
    return agg.select(*unit, F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def bronze_report(
    bronze: DataFrame, stored_columns: Sequence[str] | None = None, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Bronze contract per ``batch_id``: presence, coercible dates and the columns rule.

    A station is only required when it is one of the series ``keys``.
    """
    needed = tuple(c for c in BRONZE_CONTRACT.not_null if c != "station_id" or c in keys)
    return contract_report(
        bronze, replace(BRONZE_CONTRACT, not_null=needed), unit=["batch_id"], stored_columns=stored_columns
    )


def wrong_columns(
    columns: Sequence[str], contract: Contract, keys: Sequence[str] = ("station_id",)
) -> tuple[list[str], list[str]]:
    """Columns that a table lacks, and those it has beyond the contract's and the series ``keys``."""
    wanted = {*(c for c in contract.columns if c != "station_id"), *keys}
    return sorted(wanted - set(columns)), sorted(set(columns) - wanted)


def require_columns(columns: Sequence[str], contract: Contract, keys: Sequence[str] = ("station_id",)) -> None:
    """Raise ``ContractViolation`` unless a table has exactly the contract's columns and the series ``keys``."""
    missing, extra = wrong_columns(columns, contract, keys)
    if missing or extra:
        raise ContractViolation(f"{contract.name} columns: missing {missing}, unexpected {extra}")


def silver_report(
    silver: DataFrame, keys: Sequence[str] = ("station_id",), order_cols: Sequence[str] | None = None
) -> DataFrame:
    """Silver contract per series: non-null, in range, unique, increasing, daily continuity."""
    report = contract_report(silver, SILVER_CONTRACT, unit=list(keys), order_cols=order_cols)
    return report.where(F.col("check") != "columns")


def gold_report(
    gold: DataFrame,
    keys: Sequence[str] = ("station_id",),
    order_cols: Sequence[str] | None = None,
    contract: Contract = GOLD_NEXT_DAY_CONTRACT,
) -> DataFrame:
    """Contract of a feature table per series: non-null and bounded features, date checks."""
    report = contract_report(gold, contract, unit=list(keys), order_cols=order_cols)
    return report.where(F.col("check") != "columns")


def failing_units(report: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Distinct units with at least one failed check."""
    return report.where(~F.col("passed")).select(*unit).distinct()


def gate(report: DataFrame, what: str, sample: int = 20) -> None:
    """Raise ``ContractViolation`` when any report row failed.

    Only a bounded sample of failing rows travels to the driver for the message.
    """
    failed = report.where(~F.col("passed"))
    rows = failed.limit(sample).collect()
    if rows:
        detail = "; ".join(
            ", ".join(f"{k}={v}" for k, v in r.asDict().items() if k != "passed") for r in rows
        )
        raise ContractViolation(f"{what} failed its contract: {detail}")
