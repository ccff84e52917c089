"""Parsing and classifying the free-text ``date`` column of bronze readings.

Only ISO forms are accepted.  A guessed format would let a batch written as
``MM/DD/YYYY`` parse differently from its neighbours, so every other spelling
becomes NULL instead and the row is dropped by the silver build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date with an optional time of day, as accepted by the silver build.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{2}:\d{2}:\d{2})?$"
# Date cell of an inbox CSV: YYYY-M(M)-D(D), optionally a space and hh:mm:ss.
CSV_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2})?$"
# Exact spellings counted by the date-format census.
ISO_DATE_EXACT = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_EXACT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse an ISO date or date-time, ignoring surrounding spaces.

    Returns a ``TIMESTAMP_NTZ``; NULL when the text is null, not ISO or not a
    real calendar instant (``2021-02-30``).  No time zone is applied.
    """
    text = F.trim(_as_col(c))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def strict_csv_date(c: Column | str) -> Column:
    """True when an inbox cell is a valid ``YYYY-M(M)-D(D)[ hh:mm:ss]`` date."""
    text = _as_col(c)
    return F.coalesce(text.rlike(CSV_DATE_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def date_format_class(c: Column | str) -> Column:
    """Name how a date text is written: null, iso_date, iso_datetime, padded or other."""
    raw = _as_col(c)
    trimmed = F.trim(raw)

    def exact(t: Column) -> Column:
        valid = t.try_cast("timestamp_ntz").isNotNull()
        return (t.rlike(ISO_DATE_EXACT) | t.rlike(ISO_DATETIME_EXACT)) & valid

    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.rlike(ISO_DATE_EXACT) & raw.try_cast("timestamp_ntz").isNotNull(), F.lit("iso_date"))
        .when(raw.rlike(ISO_DATETIME_EXACT) & raw.try_cast("timestamp_ntz").isNotNull(), F.lit("iso_datetime"))
        .when((trimmed != raw) & exact(trimmed), F.lit("padded"))
        .otherwise(F.lit("other"))
    )


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``, read from its wall-clock fields.

    Differences of these values never depend on the session time zone, so a
    daylight-saving change cannot add or remove an hour.
    """
    t = _as_col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("double")
    tod = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t).cast("double")
    return days * 86400.0 + tod
