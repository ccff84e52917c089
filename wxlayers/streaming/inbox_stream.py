"""Ingest inbox files into bronze as their arrival records stream in.

Each micro-batch of arrival records (``inbox_files`` rows) is validated
against its lines exactly as the batch ingest does.  The winning accepted
file of each batch id is published only when it arrived later than the file
already applied for that id, so files may arrive in any grouping and a
micro-batch replayed after a failure changes nothing.  The stream checkpoint
records which arrival files were handled; an ``applied`` log in the store
records which inbox file each batch currently holds, and a ``rejected`` log
reports every file that failed with its reason.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxlayers.plans.pipeline import checkpointed
from wxlayers.session import new_run_dir
from wxlayers.sources import inbox
from wxlayers.sources.layers import LayerStore, read_or_empty
from wxlayers.sources.tables import SCHEMAS, read_table, stream_source

APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def _applied(store: LayerStore) -> DataFrame:
    return read_or_empty(store.spark, f"{store.root}/streams/applied", APPLIED_SCHEMA)


def lines_of(files: DataFrame, lines: DataFrame, named: int = 1000) -> DataFrame:
    """The inbox lines of ``files``.

    Up to ``named`` file ids, or the range of more, are put into the filter
    itself, so that lines stored in a folder per file, or sorted by file, are
    only read where these files lie.
    """
    ids = [r[0] for r in files.select("file_id").limit(named + 1).collect()]
    if len(ids) > named:
        nearby = F.col("file_id").between(*files.agg(F.min("file_id"), F.max("file_id")).first())
    else:
        nearby = F.col("file_id").isin(ids)
    return lines.where(nearby).join(files.select("file_id"), "file_id", "left_semi")


def ingest_micro_batch(
    arrivals: DataFrame,
    lines: DataFrame,
    store: LayerStore,
    git_commit_hash: str | None,
    ingested_at: _dt.datetime,
) -> None:
    """Validate one micro-batch of arrivals and publish the batches it newly wins."""
    files = arrivals.dropDuplicates(["file_id"])
    mine = lines_of(files, lines)
    validation = inbox.validate_files(files, mine)
    validation.where(~F.col("accepted")).write.mode("append").parquet(f"{store.root}/streams/rejected")
    winners = inbox.winning_files(validation).join(files.select("file_id", "received_at"), "file_id")
    held = _applied(store).groupBy("batch_id").agg(
        F.max_by(F.struct("received_at", "file_id"), F.struct("received_at", "file_id")).alias("_held")
    )
    newer = winners.join(held, "batch_id", "left").where(
        F.col("_held").isNull() | (F.struct("received_at", "file_id") > F.col("_held"))
    ).select("batch_id", "file_id", "received_at")
    chosen = checkpointed(newer)
    if chosen.isEmpty():
        return
    rows = inbox.bronze_rows(files, mine, chosen.select("file_id"), git_commit_hash, ingested_at)
    store.publish_bronze(rows, chosen.select("batch_id"))
    chosen.write.mode("append").parquet(f"{store.root}/streams/applied")


def start_inbox_stream(
    spark: SparkSession,
    arrivals_source: str,
    lines: Callable[[], DataFrame],
    store: LayerStore,
    checkpoint: str,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    name_glob: str | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream over the arrival records landing in folder ``arrivals_source``.

    ``lines`` opens the table of inbox lines.  It is called for every
    micro-batch, so lines that landed since the start are found; a file's lines
    must land before its arrival record.  Without ``available_now`` the stream
    goes on, looking for arrivals at every ``interval``.
    """
    stamp = ingested_at or _dt.datetime.now()
    reader = spark.readStream.schema(SCHEMAS["inbox_files"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    writer = (
        reader.parquet(arrivals_source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: ingest_micro_batch(df, lines(), store, git_commit_hash, stamp))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def bronze_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    git_commit_hash: str | None = None,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Stream the inbox into a new bronze store and return the bronze rows it wrote."""
    files = read_table(spark, tables_dir, "inbox_files")
    if ingested_at is None:
        ingested_at = files.agg(F.max("received_at")).first()[0]
    work = new_run_dir(spark, "bronze_ingest_stream")
    store = LayerStore(spark, f"{work}/layers")
    source, name_glob = stream_source(tables_dir, "inbox_files")
    q = start_inbox_stream(
        spark,
        source,
        lambda: read_table(spark, tables_dir, "inbox_lines"),
        store,
        f"{work}/checkpoint",
        git_commit_hash,
        ingested_at,
        name_glob=name_glob,
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return store.bronze()
