"""Digests of ordered text streams, such as a file's lines or a layer's manifest.

MD5 and SHA-256 are sequential, so one group's digest is one pass in one
task.  Rows are shuffled by group and sorted within partitions, then fed to
``hashlib`` batch by batch through ``mapInPandas``: memory stays at one Arrow
batch however large a group is, and groups run in parallel across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_digest(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    text_col: str,
    algorithm: str = "sha256",
) -> DataFrame:
    """Hex digest per group of the concatenation of ``text_col``, in UTF-8 or binary, in ``order_cols`` order.

    Ordering is Spark's: strings compare bytewise.  Returns ``group_cols`` and ``digest``.
    """
    group_cols = list(group_cols)
    schema = T.StructType(
        [df.schema[c] for c in group_cols] + [T.StructField("digest", T.StringType())]
    )
    prepared = (
        df.select(*group_cols, *[c for c in order_cols if c not in group_cols], F.col(text_col).alias("_text"))
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .select(*group_cols, "_text")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        h = None
        out_keys: list[tuple] = []
        out_digests: list[str] = []
        for pdf in batches:
            keys = list(zip(*[pdf[c] for c in group_cols])) if group_cols else [()] * len(pdf)
            for key, text in zip(keys, pdf["_text"]):
                if key != current:
                    if h is not None:
                        out_keys.append(current)
                        out_digests.append(h.hexdigest())
                    current, h = key, hashlib.new(algorithm)
                if text is not None:
                    h.update(text.encode("utf-8") if isinstance(text, str) else text)
            if out_keys:
                yield _frame(out_keys, out_digests, group_cols)
                out_keys, out_digests = [], []
        if h is not None:
            yield _frame([current], [h.hexdigest()], group_cols)

    return prepared.mapInPandas(run, schema)


def _frame(keys: list[tuple], digests: list[str], group_cols: list[str]) -> pd.DataFrame:
    data = {c: [k[i] for k in keys] for i, c in enumerate(group_cols)}
    data["digest"] = digests
    return pd.DataFrame(data)
