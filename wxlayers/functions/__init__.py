"""Column expressions: date parsing, measure masking and CSV cell handling.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from wxlayers.functions.dates import date_format_class, parse_iso_timestamp, strict_csv_date
from wxlayers.functions.measures import (
    in_range,
    is_missing,
    mask_out_of_range,
    nan_to_null,
    same_values,
)

__all__ = [
    "date_format_class",
    "in_range",
    "is_missing",
    "mask_out_of_range",
    "nan_to_null",
    "parse_iso_timestamp",
    "same_values",
    "strict_csv_date",
]
