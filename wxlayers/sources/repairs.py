"""Repairs for inbox lines that only fail because of how their numbers were typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlayers.config import MEASURES
from wxlayers.functions.dates import strict_csv_date
from wxlayers.sources.inbox import DECIMAL_PATTERN, clean_cell, headers, split_cells, strip_cr

_FIELDS = 1 + len(MEASURES)


def _merged(raw: Column, mask: Column) -> Column:
    """The cells of a line after each field whose bit is set in ``mask`` took in the cell to its right.

    Cells may only merge when neither is quoted and a digit meets a digit; an
    impossible merge gives a NULL cell.
    """
    fields = []
    for i in range(_FIELDS):
        at = F.lit(i + 1) + F.bit_count(mask.bitwiseAND(F.lit((1 << i) - 1)))
        left, right = F.trim(F.try_element_at(raw, at)), F.trim(F.try_element_at(raw, at + 1))
        both = left.rlike(r'^[^"].*\d$|^\d$') & right.rlike(r'^\d')
        fields.append(
            F.when(mask.bitwiseAND(F.lit(1 << i)) == 0, clean_cell(left)).when(both, F.concat(left, F.lit("."), right))
        )
    return F.array(*fields)


def _as_number(cell: Column) -> Column:
    """A measure cell with a decimal comma turned into a point and one pair of leftover quotes dropped."""
    return F.regexp_replace(F.regexp_replace(cell, r"(?<=\d),(?=\d)", "."), '^"(.*)"$', "$1")


def _passes(cells: Column, date_at: Column) -> Column:
    """Whether the cells hold a valid date at position ``date_at`` (from 0) and decimal numbers elsewhere."""
    checks = F.transform(
        cells,
        lambda c, i: F.coalesce(F.when(i == date_at, strict_csv_date(c)).otherwise(c.rlike(DECIMAL_PATTERN)), F.lit(False)),
    )
    return F.forall(checks, lambda ok: ok)


def repair_proposals(lines: DataFrame) -> DataFrame:
    """Failing data lines that pass once their numbers are written with a point and without quotes.

    Only lines of files with a good header count.  ``repairs`` is the number of
    different repaired lines possible; ``repaired_line`` is given when there is
    just one.  A bare decimal comma splits a number into two cells, so a line
    with some cells too many is tried with every choice of that many fields
    merged, at most ten choices for a line.
    """
    heads = headers(lines.where("line_no = 1").select("file_id"), lines).where("header_ok")
    heads = heads.select("file_id", (F.col("_pos_date") - 1).alias("date_at"))
    body = lines.where("line_no > 1").withColumn("text", strip_cr(F.col("line"))).where("text <> ''").join(heads, "file_id")
    body = body.withColumn("raw", split_cells(F.col("text")))
    extra = F.size("raw") - _FIELDS
    passes = (extra == 0) & _passes(F.transform("raw", clean_cell), F.col("date_at"))
    body = body.where(extra.between(0, _FIELDS) & ~passes)

    choices = F.filter(F.sequence(F.lit(0), F.lit((1 << _FIELDS) - 1)), lambda m: F.bit_count(m) == extra)
    tried = body.select("*", F.explode(choices).alias("mask")).withColumn("cells", _merged(F.col("raw"), F.col("mask")))
    mended = F.transform("cells", lambda c, i: F.when(i == F.col("date_at"), c).otherwise(_as_number(c)))
    good = tried.withColumn("cells", mended).where(_passes(F.col("cells"), F.col("date_at")))
    found = good.groupBy("file_id", "line_no", "line").agg(F.collect_set(F.concat_ws(",", "cells")).alias("found"))
    repairs = F.size("found").cast("long")
    return found.select(
        "file_id", "line_no", "line", repairs.alias("repairs"), F.when(repairs == 1, F.col("found")[0]).alias("repaired_line")
    )
