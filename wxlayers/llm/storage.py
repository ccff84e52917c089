"""Intermediate tables kept on shared storage, which survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that is not read after the block; its folder is removed then."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a new column ``name``.

    Rows are numbered inside the blocks they were stored in, then shifted by
    the rows of earlier blocks, so no task handles a whole group.
    """
    place = F.struct(F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at"))
    rows = stored(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), place.alias("place")), "numbered")
    counts = rows.groupBy("group", "place.block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("group", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("group", "block").orderBy("place.at")) - 1
    return (
        rows.withColumn("block", F.col("place.block"))
        .withColumn("nth", nth)
        .join(starts, ["group", "block"])
        .select("row.*", (F.col("start") + F.col("nth")).alias(name))
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row``, each row as a struct, and ``key``, which orders rows by ``doc_id`` and tells repeated ones apart.

    The key names the row's place in its file.  Rows that do not come straight
    from files are stored first.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
    try:
        return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), place.alias("key"))
    except AnalysisException:
        return stored(docs, "documents").select(F.struct("*").alias("row"), place.alias("key"))
