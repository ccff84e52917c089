"""Stored bronze, silver and gold layers with atomic, append-only publishing.

Layout under one root folder::

    _manifest/                           which version of each unit is current
    bronze/version=<v>/                  the batches one publish replaced
    silver/version=<v>/                  the silver series one publish wrote
    gold/<name>/version=<v>/             one feature table per name

Writers never overwrite or delete.  A publish writes the new rows under a
fresh version folder and then appends one manifest row per replaced unit; the
manifest append is the commit.  A job that dies or fails its gate before that
leaves readers on the previous version, and old versions stay until an
operator's retention policy removes them.

Bronze units are batch ids and silver and gold units are series, so replacing
one touches no other.  A publish of a whole table has the unit ``*`` and
supersedes everything before it.  A partial refresh writes only the rows of the
series it touches; their older rows stay in their files, which readers skip by
a join with the manifest, whose rows name the rewritten series.

An optional ``bronze_base`` DataFrame is the bronze stored before this store
existed: its batches count as current until a batch id is published here.  A
store that was once published to with such a base refuses to read bronze
without it; ``adopt_bronze`` copies the base into the store instead.
``base_columns`` are those that the base's own files hold, for its audit.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.config import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, STATION_KEYS
from wxlayers.operators.readings import join_series

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


#: Manifest entry of a store whose bronze is incomplete without its base.
BASE = "bronze_base"
#: Manifest unit of a publish that replaces a whole table.
WHOLE = "*"
#: Layers are read many times and hold mostly decimals, which this codec packs well.
COMPRESSION = "zstd"
#: Ends the version of a series that a publish left out; it sorts after the publish and has no files.
LEFT_OUT = "~"


@dataclass
class StagedVersion:
    """A written but not yet current version of a series table."""

    layer: str
    version: str
    path: str
    units: DataFrame
    schema: T.StructType


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def new_version() -> str:
    """A version id that sorts in publishing order."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


class LayerStore:
    """Reader and publisher of the stored layers under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_base: DataFrame | None = None,
        keys: Sequence[str] = STATION_KEYS,
        base_columns: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_base = bronze_base
        self.keys = tuple(keys)
        self.base_columns = base_columns

    def adopt_bronze(self, rows: DataFrame, ordered: bool = False) -> None:
        """Store ``rows`` as the first bronze version, unless bronze was published before.

        With ``ordered`` each batch's rows already lie together in one partition,
        by ``source_row``, and are written as they come, computed only once.
        """
        if self._published("bronze"):
            return
        if not ordered:
            self.publish_bronze(rows, rows.select("batch_id").distinct())
            return
        version = new_version()
        out = f"{self.layer_path('bronze')}/version={version}"
        rows.select(*[c.name for c in BRONZE_SCHEMA.fields]).write.mode("errorifexists").parquet(out, compression=COMPRESSION)
        written = self.spark.read.schema(BRONZE_SCHEMA).parquet(out)
        self._commit("bronze", written.select(F.col("batch_id").alias("unit")).distinct(), version)

    # -- manifest ---------------------------------------------------------
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame:
        return read_or_empty(self.spark, self.manifest_path, MANIFEST_SCHEMA)

    def current_units(self, layer: str) -> DataFrame:
        """Current ``(unit, version)`` of every unit ever published for ``layer``."""
        m = self._manifest().where(F.col("layer") == layer)
        return m.groupBy("unit").agg(F.max("version").alias("version"))

    def _commit(self, layer: str, units: DataFrame, version: str) -> None:
        entries = units.select(
            F.lit(layer).alias("layer"),
            F.col("unit").cast("string").alias("unit"),
            (F.col("version") if "version" in units.columns else F.lit(version)).alias("version"),
            F.localtimestamp().alias("published_at"),
        ).distinct()
        entries.coalesce(1).write.mode("append").parquet(self.manifest_path)
        if self.bronze_base is not None and layer != BASE and not self._published(BASE):
            self._commit(BASE, self.spark.range(1).select(F.lit("needed").alias("unit")), version)

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    # -- bronze -----------------------------------------------------------
    def publish_bronze(self, rows: DataFrame, batch_ids: DataFrame) -> str:
        """Replace the batches listed in ``batch_ids`` by ``rows``.

        A listed batch without rows becomes empty.  Rows must have the bronze
        columns; they are written in ``source_row`` order within each batch.
        """
        version = new_version()
        out = f"{self.layer_path('bronze')}/version={version}"
        # One folder per publish, batches sorted by id: files stay few however
        # many batches a publish replaces, and row-group statistics on
        # batch_id let readers skip to a batch.
        (
            rows.select(*[c.name for c in BRONZE_SCHEMA.fields])
            .repartitionByRange("batch_id", "source_row")
            .sortWithinPartitions("batch_id", "source_row")
            .write.mode("errorifexists")
            .parquet(out, compression=COMPRESSION)
        )
        self._commit("bronze", batch_ids.select(F.col("batch_id").alias("unit")), version)
        return version

    def bronze(self) -> DataFrame:
        """The current bronze rows: stored batches plus base batches not replaced.

        Raises ``FileNotFoundError`` when there is no bronze at all, or when the
        base that the store was built on is not given.
        """
        return reduce(DataFrame.unionByName, [rows for rows, _ in self.bronze_parts()])

    def bronze_parts(self) -> list[tuple[DataFrame, Sequence[str]]]:
        """The current bronze rows of the store and those of its base, each with the columns their files hold."""
        if self.bronze_base is None and self._published(BASE):
            raise FileNotFoundError(f"{self.root} was built on a bronze base; open it with the same base")
        columns = [c.name for c in BRONZE_SCHEMA.fields]
        base_columns = self.base_columns or columns
        if not self._published("bronze"):
            if self.bronze_base is None:
                raise FileNotFoundError(f"no bronze published under {self.root}")
            return [(self.bronze_base.select(columns), base_columns)]
        # The manifest is a small Parquet table (one row per publish and batch),
        # so Spark sizes it from its files and broadcasts it under the threshold.
        current = self.current_units("bronze").select(F.col("unit").alias("batch_id"), F.col("version"))
        path = self.layer_path("bronze")
        schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("version", T.StringType())])
        stored = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        parts = [(stored.join(current, ["batch_id", "version"], "left_semi").select(columns), columns)]
        if self.bronze_base is not None:
            base = self.bronze_base.join(current.select("batch_id"), "batch_id", "left_anti")
            parts.append((base.select(columns), base_columns))
        return parts

    # -- series tables (silver, gold) ---------------------------------------
    def series_unit(self) -> F.Column:
        """The manifest unit of a series: its key as JSON, nulls included."""
        return F.to_json(F.struct(*self.keys), {"ignoreNullFields": "false"}) if self.keys else F.lit(WHOLE)

    def publish_table(self, layer: str, df: DataFrame, touched_keys: DataFrame | None = None) -> str:
        """Publish ``df`` as the new content of ``layer``, sorted by key and date.

        Without ``touched_keys`` the whole table is replaced.  With it, only those
        series are, and ``df`` holds no others; one without rows in ``df`` is removed.
        """
        together = df.repartition(*self.keys) if self.keys else df.coalesce(1)
        staged = self.stage_table(layer, together, touched_keys)
        self.commit_staged(staged)
        return staged.version

    def stage_table(self, layer: str, df: DataFrame, touched_keys: DataFrame | None = None) -> "StagedVersion":
        """Write a new version of ``layer`` without making it current.

        Each series must lie in one partition, as after a window over it, so
        that its rows are written in date order without another shuffle.
        Readers keep the current version until ``commit_staged``; a staged
        version that is never committed is never read.
        """
        version = new_version()
        out = f"{self.layer_path(layer)}/version={version}"
        if touched_keys is None:
            units = self.spark.range(1).select(F.lit(WHOLE).alias("unit"))
        else:
            units = touched_keys.select(self.series_unit().alias("unit")).distinct()
        write = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if self.keys:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            write = write.bucketBy(buckets, *self.keys).sortBy(*self.keys, "date")
            write.format("parquet").option("path", out).saveAsTable(self.table_name(layer, version))
        else:
            df.sortWithinPartitions("date").write.mode("errorifexists").parquet(out, compression=COMPRESSION)
        return StagedVersion(layer, version, out, units, df.schema)

    def table_name(self, layer: str, version: str) -> str:
        """The name under which the session that wrote a version knows it, and with it how its series are dealt into files."""
        return re.sub(r"\W", "_", f"{layer}_{version}")

    def read_version(self, layer: str, version: str, schema: T.StructType) -> DataFrame:
        """The rows of one version; in the session that wrote it, work by series then needs no shuffle."""
        name = self.table_name(layer, version)
        if self.spark.catalog.tableExists(name):
            return self.spark.table(name).select(*schema.names)
        return self.spark.read.schema(schema).parquet(f"{self.layer_path(layer)}/version={version}")

    def read_staged(self, staged: "StagedVersion", with_position: bool = False) -> DataFrame:
        """The rows of a staged version, read back from its files."""
        out = self.read_version(staged.layer, staged.version, staged.schema)
        if with_position:
            out = out.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
        return out

    def commit_staged(self, staged: "StagedVersion", without: DataFrame | None = None) -> None:
        """Make a staged version current for the series it replaces, less those in ``without``, which lose their rows."""
        units = staged.units.withColumn("version", F.lit(staged.version))
        if without is not None:
            left_out = F.lit(staged.version + LEFT_OUT)
            units = units.unionByName(without.select(self.series_unit().alias("unit"), left_out.alias("version")))
        self._commit(staged.layer, units, staged.version)

    def rewritten_series(self, layer: str) -> DataFrame:
        """``unit`` and ``version`` of every series rewritten since the whole table was last published."""
        current = self.current_units(layer)
        # Read at once, so that the plan shows how small the result is and joins with it need no shuffle of the table.
        whole = current.where(F.col("unit") == WHOLE).first()
        later = current.where(F.col("unit") != WHOLE)
        return later if whole is None else later.where(F.col("version") > whole["version"])

    def table(
        self, layer: str, schema: T.StructType | None = None, with_position: bool = False
    ) -> DataFrame | None:
        """Current content of a series table, or None when never published."""
        entries = self._manifest().where(F.col("layer") == layer)
        whole, last = entries.agg(F.max(F.when(F.col("unit") == WHOLE, F.col("version"))), F.max("version")).first()
        if last is None:
            return None
        if schema is None:
            schema = self.stored_schema(layer, last.removesuffix(LEFT_OUT))
        position = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")} if with_position else {}
        path = self.layer_path(layer)
        if whole == last:
            return self.read_version(layer, whole, schema).withColumns(position)
        series = T.StructType([schema[k] for k in self.keys])
        rewritten = self.rewritten_series(layer).select(F.from_json("unit", series).alias("key"), "version")
        parts = []
        if whole is not None:
            rows = self.read_version(layer, whole, schema).withColumns(position)
            parts.append(join_series(rows, rewritten.select("key.*"), self.keys, "left_anti"))
        if whole is None or last != whole + LEFT_OUT:
            full = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
            later = self.spark.read.schema(full).option("basePath", path).parquet(path).withColumns(position)
            later = later.where(F.col("version") > (whole or ""))
            latest = rewritten.select("key.*", F.col("version").alias("_version"))
            parts.append(join_series(later, latest, self.keys).where("version = _version").drop("version", "_version"))
        return reduce(DataFrame.unionByName, parts)

    def stored_schema(self, layer: str, version: str) -> T.StructType:
        """Columns of a series table's version as its files hold them; the standard ones if it has no rows."""
        try:
            found = self.spark.read.parquet(f"{self.layer_path(layer)}/version={version}").schema
        except AnalysisException:
            standard = GOLD_SCHEMA if layer.startswith("gold") else SILVER_SCHEMA
            named = [T.StructField(k, T.LongType() if k in STATION_KEYS else T.StringType()) for k in self.keys]
            return T.StructType(named + [f for f in standard.fields if f.name not in STATION_KEYS])
        return found

    # -- plain outputs ------------------------------------------------------
    def write_output(self, name: str, df: DataFrame) -> str:
        """Write a report or side table under a fresh version folder; returns its path."""
        out = f"{self.root}/outputs/{name}/version={new_version()}"
        df.write.mode("errorifexists").parquet(out, compression=COMPRESSION)
        return out

    def _published(self, layer: str) -> bool:
        return bool(self._manifest().where(F.col("layer") == layer).limit(1).collect())
