"""Run the layer jobs against a store of your own.

    spark-submit --py-files wxlayers.zip wxlayers/__main__.py refresh --tables /data/in --root s3://bucket/layers
    python -m wxlayers audit --tables /data/in --root /data/layers

    python -m wxlayers refresh --csv /data/uploads --root /data/layers

``--tables`` holds ``inbox_files.parquet`` and ``inbox_lines.parquet``; with
``--with-base`` its ``bronze_readings.parquet`` is first copied into a store
without bronze.  ``--csv`` takes a folder of files named ``batch_<id>.csv``
instead, of one ``--station`` or of a single series without one.  ``--root`` is
the layer store, which also keeps every report in full under ``outputs``.  Commands: ``ingest``, ``silver``, ``gold``,
``refresh`` and ``audit``.  A failed gate exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from wxlayers.config import STATION_KEYS
from wxlayers.plans import pipeline
from wxlayers.session import build_session
from wxlayers.sources.inbox import read_csv_files
from wxlayers.sources.layers import LayerStore
from wxlayers.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxlayers", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["ingest", "silver", "gold", "refresh", "audit"])
    parser.add_argument("--tables", help="folder of input tables")
    parser.add_argument("--csv", help="folder of CSV uploads")
    parser.add_argument("--station", type=int, help="station of the CSV uploads")
    parser.add_argument("--root", required=True, help="layer store folder or URI")
    parser.add_argument("--code-version", default=None, help="code version stamped on new batches")
    parser.add_argument("--with-base", action="store_true", help="treat bronze_readings as stored bronze")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    keys = () if args.csv and args.station is None else STATION_KEYS
    store = LayerStore(spark, args.root, keys=keys)
    if args.with_base:
        store.adopt_bronze(read_table(spark, args.tables, "bronze_readings"))

    def inbox():
        if args.csv:
            return read_csv_files(spark, args.csv, station_id=args.station)
        return read_table(spark, args.tables, "inbox_files"), read_table(spark, args.tables, "inbox_lines")

    try:
        if args.command == "ingest":
            pipeline.ingest_inbox(store, *inbox(), args.code_version, keys=keys)
        elif args.command == "silver":
            pipeline.build_silver(store, store.bronze(), keys=keys)
        elif args.command == "gold":
            pipeline.build_gold_next_day(store, keys=keys)
        elif args.command == "refresh":
            pipeline.refresh(store, *inbox(), args.code_version, keys=keys)
        else:
            pipeline.run_audit(store, keys=keys)
    except pipeline.ContractViolation as exc:
        print(exc, file=sys.stderr)
        return 1
    print(f"done: {args.command}; reports are under {args.root}/outputs")
    return 0


def build_session_from_submit():
    from pyspark.sql import SparkSession

    return SparkSession.builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
