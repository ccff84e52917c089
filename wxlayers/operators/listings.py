"""Storage listings of the layers: fingerprints, changes between listings, duplicate content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlayers.functions.digest import ordered_digest


def _distinct(listing: DataFrame) -> DataFrame:
    return listing.dropDuplicates(["snapshot_at", "path"])


def fingerprint(listing: DataFrame) -> DataFrame:
    """Per listing and layer: file count, total bytes and the MD5 of the sorted manifest.

    The manifest text holds one ``path TAB md5 LF`` line per file in bytewise
    path order (an unreadable file's md5 is empty); its digest streams per
    layer through ``ordered_digest``.
    """
    files = _distinct(listing).withColumn("layer", F.substring_index("path", "/", 1))
    counts = files.groupBy("snapshot_at", "layer").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("total_bytes")
    )
    text = files.select(
        "snapshot_at",
        "layer",
        "path",
        F.concat(F.col("path"), F.lit("\t"), F.coalesce(F.col("md5"), F.lit("")), F.lit("\n")).alias("line"),
    )
    digests = ordered_digest(text, ["snapshot_at", "layer"], ["path"], "line", "md5")
    return counts.join(digests, ["snapshot_at", "layer"]).select(
        "snapshot_at", "layer", F.col("files").cast("long"), "total_bytes", "digest"
    )


def latest_snapshots(listing: DataFrame, n: int = 2) -> list:
    """The ``n`` latest listing times, oldest first (a bounded driver-side read)."""
    rows = listing.select("snapshot_at").distinct().orderBy(F.desc("snapshot_at")).limit(n).collect()
    return sorted(r[0] for r in rows)


def changed_files(listing: DataFrame, old, new) -> DataFrame:
    """Per path in either listing: added, removed, modified or unchanged, with both sides' values."""
    files = _distinct(listing)
    o = files.where(F.col("snapshot_at") == F.lit(old)).select(
        "path", F.col("size_bytes").alias("old_size_bytes"), F.col("md5").alias("old_md5")
    )
    n = files.where(F.col("snapshot_at") == F.lit(new)).select(
        "path", F.col("size_bytes").alias("new_size_bytes"), F.col("md5").alias("new_md5"), F.lit(True).alias("_in_new")
    )
    o = o.withColumn("_in_old", F.lit(True))
    j = o.join(n, "path", "full_outer")
    same = (F.col("old_size_bytes") == F.col("new_size_bytes")) & F.coalesce(
        F.col("old_md5") == F.col("new_md5"), F.lit(False)
    )
    status = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(same, "unchanged")
        .otherwise("modified")
    )
    return j.select("path", status.alias("status"), "old_size_bytes", "new_size_bytes", "old_md5", "new_md5")


def rebuild_decision(changes: DataFrame) -> DataFrame:
    """Whether silver (inputs under ``bronze/``) and gold (under ``silver/``) must be rebuilt."""
    changed = F.col("status") != "unchanged"
    g = changes.agg(
        F.count_if(F.col("path").startswith("bronze/") & changed).cast("long").alias("silver"),
        F.count_if(F.col("path").startswith("silver/") & changed).cast("long").alias("gold"),
    )
    rows = F.array(
        F.struct(F.lit("silver").alias("stage"), F.col("silver").alias("changed_inputs"), (F.col("silver") > 0).alias("rebuild")),
        F.struct(
            F.lit("gold").alias("stage"),
            F.col("gold").alias("changed_inputs"),
            ((F.col("gold") > 0) | (F.col("silver") > 0)).alias("rebuild"),
        ),
    )
    return g.select(F.inline(rows))


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Per listing and md5: contents held by two or more distinct paths."""
    files = _distinct(listing).where(F.col("md5").isNotNull())
    g = files.groupBy("snapshot_at", "md5").agg(
        F.count(F.lit(1)).alias("paths"),
        F.array_sort(F.collect_list("path")).alias("path_list"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    )
    return g.where(F.col("paths") >= 2).select("snapshot_at", "md5", F.col("paths").cast("long"), "path_list", "total_bytes")


def listing_of(spark, root: str, snapshot_at=None) -> DataFrame:
    """A storage listing of every file under ``root``, in the ``layer_files`` layout.

    Paths are relative to ``root``; ``md5`` is the MD5 of each file's bytes,
    computed on the executors from a ``binaryFile`` scan (one file per row,
    so a file is bounded by Spark's binary file size limit).  Hidden files
    (names starting with ``_`` or ``.``) are left out, as Spark's readers do.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime", F.md5("content").alias("md5"))
    )
    stamp = F.lit(snapshot_at).cast("timestamp_ntz") if snapshot_at is not None else F.localtimestamp()
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(base.split("://")[-1]) + "/", "")
    return files.select(
        stamp.alias("snapshot_at"),
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        "md5",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _escape_regex(text: str) -> str:
    import re

    return re.escape(text)
