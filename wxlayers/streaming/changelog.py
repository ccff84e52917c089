"""Append-only changelog tables written from ``foreachBatch``.

A micro-batch appends its changed rows tagged with the batch id (epoch); the
current table is the latest change per key.  Appends never delete, and a
micro-batch replayed after a failure appends identical rows for the same
epoch, which the read collapses, so each change lands exactly once in the
current view.

``compact`` keeps reads bounded for long-running streams: it appends the
current view as one snapshot tagged with the latest epoch and records that
epoch in a small marker table.  Readers then only need rows from that epoch
on, and Parquet statistics on ``_epoch`` let the scan skip older files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([T.StructField("epoch", T.LongType())])


def append_changes(df: DataFrame, epoch_id: int, path: str) -> None:
    """Append ``df`` tagged with the micro-batch id ``epoch_id``."""
    df.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)


def _markers(path: str) -> str:
    return f"{path.rstrip('/')}_compactions"


def _last_compaction(spark: SparkSession, path: str) -> int | None:
    try:
        row = spark.read.schema(MARKER_SCHEMA).parquet(_markers(path)).agg(F.max("epoch")).first()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row[0]


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest change of every key."""
    fields = [f for f in schema.fields if f.name != "_epoch"]
    full = T.StructType(fields + [T.StructField("_epoch", T.LongType())])
    try:
        changes = spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch has written yet: the table is empty.
        return spark.createDataFrame([], T.StructType(fields))
    since = _last_compaction(spark, path)
    if since is not None:
        changes = changes.where(F.col("_epoch") >= since)
    values = [f.name for f in fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> int | None:
    """Append the current view as a snapshot at the latest epoch and mark it; returns that epoch."""
    fields = [f for f in schema.fields if f.name != "_epoch"]
    full = T.StructType(fields + [T.StructField("_epoch", T.LongType())])
    latest_epoch = spark.read.schema(full).parquet(path).agg(F.max("_epoch")).first()[0]
    if latest_epoch is None:
        return None
    snapshot = current(spark, path, keys, schema)
    snapshot.withColumn("_epoch", F.lit(latest_epoch).cast("long")).write.mode("append").parquet(path)
    spark.createDataFrame([(latest_epoch,)], MARKER_SCHEMA).write.mode("append").parquet(_markers(path))
    return latest_epoch
