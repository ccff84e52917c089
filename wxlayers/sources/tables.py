"""Reading the station tables from a folder of Parquet files.

Each table is read with an explicit schema so that a batch id such as
``0123`` stays text and column types never depend on inference; only the
columns a query uses reach the scan, because Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wxlayers.config import BRONZE_SCHEMA

SCHEMAS: dict[str, T.StructType] = {
    "bronze_readings": BRONZE_SCHEMA,
    "logger_readings": T.StructType([*BRONZE_SCHEMA.fields, T.StructField("sensor", T.StringType())]),
    "stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("station_code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("elevation_m", T.DoubleType()),
            T.StructField("region", T.StringType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("commissioned_on", T.DateType()),
            T.StructField("decommissioned_on", T.DateType()),
        ]
    ),
    "inbox_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("station_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "inbox_lines": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "typed_lines": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "live_observations": T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("station_id", T.LongType()),
            T.StructField("observed_at", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("temp", T.DoubleType()),
            T.StructField("humidity", T.DoubleType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("pressure", T.DoubleType()),
            T.StructField("firmware", T.StringType()),
        ]
    ),
    "layer_files": T.StructType(
        [
            T.StructField("snapshot_at", T.TimestampNTZType()),
            T.StructField("path", T.StringType()),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("md5", T.StringType()),
            T.StructField("modified_at", T.TimestampNTZType()),
        ]
    ),
}

SCHEMAS["station_telemetry"] = SCHEMAS["live_observations"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stored_columns(spark: SparkSession, base: str, name: str) -> list[str]:
    """The columns that the files of table ``name`` hold themselves."""
    return spark.read.parquet(table_path(base, name)).columns


def stream_source(base: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming table ``name`` from ``base``.

    A table stored as a folder of files streams from that folder.  A table
    stored as a single local file streams from its parent folder filtered to
    its name, since Spark's file stream source watches folders.
    """
    import os

    path = table_path(base, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return base.rstrip("/"), f"{name}.parquet"
    return path, None
