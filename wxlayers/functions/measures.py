"""Expressions over the four daily measures: NaN handling, range masks and comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlayers.config import LIMITS


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that Spark's ``NaN >= x`` (true) cannot pass a range test."""
    return F.nanvl(_as_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    col = _as_col(c)
    return col.isNull() | F.isnan(col)


def in_range(c: Column | str, lo: float, hi: float) -> Column:
    """Inclusive range test; NULL for a NULL input, false for NaN and infinities."""
    col = nan_to_null(c)
    return col.between(F.lit(lo), F.lit(hi))


def mask_out_of_range(
    columns: Iterable[str], limits: Mapping[str, tuple[float, float]] = LIMITS
) -> dict[str, Column]:
    """Map each measure to its value with NaN and out-of-range cells set to NULL."""
    out = {}
    for name in columns:
        lo, hi = limits[name]
        out[name] = F.when(in_range(name, lo, hi), nan_to_null(name))
    return out


def same_values(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Cell-by-cell equality where NULL equals NULL and NaN equals NaN."""
    terms = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out
