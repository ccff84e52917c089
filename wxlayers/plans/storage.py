"""Reports on storage listings of the layers (``layer_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlayers.operators import listings
from wxlayers.sources.tables import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "layer_files")


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and layer: file count, total bytes and manifest digest."""
    return listings.fingerprint(_listing(spark, tables_dir))


def changed_files(spark: SparkSession, tables_dir: str, old=None, new=None) -> DataFrame:
    """Status of every path between two listings, by default the two latest."""
    listing = _listing(spark, tables_dir)
    if old is None or new is None:
        latest = listings.latest_snapshots(listing, 2)
        old, new = (latest[0], latest[-1]) if old is None and new is None else (old or latest[0], new or latest[-1])
    return listings.changed_files(listing, old, new)


def layer_rebuild_decision(spark: SparkSession, tables_dir: str, old=None, new=None) -> DataFrame:
    """Whether silver and gold must be rebuilt because their inputs changed."""
    return listings.rebuild_decision(changed_files(spark, tables_dir, old, new))


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents held under more than one path in a listing."""
    return listings.duplicate_content(_listing(spark, tables_dir))
