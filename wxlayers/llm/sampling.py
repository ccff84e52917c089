"""Bounded training samples, drawn by a hash of the row's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``; null ids count as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts


def sample_per_class(rows: DataFrame, label: str, id_column: str, per_class: int, classes: int = 200) -> DataFrame:
    """About ``per_class`` rows of each class, the same ones on every run.

    At most the ``classes`` most frequent classes are used, so the sample has
    a fixed bound however large the table is.
    """
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(classes).collect()
    if not counts:
        return rows.where(F.lit(False))
    draw = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r["count"]))])
    return rows.where(draw < F.coalesce(F.try_element_at(share, F.col(label)), F.lit(0.0)))
