"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of links ``(a, b)``.

    Each round first hangs a node's larger neighbours on its smallest one, then
    the smaller ones too, so chains shrink fast.  Rounds go on until no link
    changes; each is stored, which keeps plans short.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    by_node, state = Window.partitionBy("a"), None
    while (now := _state(links)) != state:
        state = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.withColumn("least", F.least(F.min("b").over(by_node), "a")).where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = larger.withColumn("least", F.min("b").over(by_node))
        hung = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(hung.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
