"""Placing rows in weighted shards by hash draws down a tree of regions and racks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlayers.llm.storage import numbered

#: A tree maps each node's name to its subtree, or to the weight of a shard.
Tree = dict[str, "Tree | float"]

EIGHT_SHARDS: Tree = {
    "west": {"rack0": {"0": 1.0, "1": 1.0}, "rack1": {"2": 1.0, "3": 1.0}},
    "east": {"rack2": {"4": 1.0, "5": 1.0}, "rack3": {"6": 1.0, "7": 1.0}},
}
#: A new shard in a region of its own takes rows from all others and moves none between them.
NINE_SHARDS: Tree = {**EIGHT_SHARDS, "north": {"rack4": {"8": 1.0}}}


def weight(node: Tree | float) -> float:
    """Total weight of the shards below a node."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """Name of the shard that ``key`` reaches in ``tree``.

    At each level every child draws ``-ln(u) / weight`` from a hash of the key
    and the child's path, and the smallest draw wins.  A changed weight moves
    keys only into or out of the subtree where it changed.  All keys that are
    null share one shard.
    """
    draws, below = [], []
    for name, node in tree.items():
        here = f"{path}/{name}"
        uniform = (F.pmod(F.xxhash64(key, F.lit(here)), F.lit(1 << 52)) + 0.5) / (1 << 52)
        draws.append(F.struct((-F.log(uniform) / weight(node)).alias("draw"), F.lit(name).alias("name")))
        below.append((name, place(key, node, here) if isinstance(node, dict) else F.lit(name)))
    if len(draws) == 1:
        return below[0][1]
    winner = F.array_min(F.array(*draws))["name"]
    chosen = F.when(winner == below[0][0], below[0][1])
    for name, column in below[1:]:
        chosen = chosen.when(winner == name, column)
    return chosen


def shard_rows(docs: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree = NINE_SHARDS) -> DataFrame:
    """Shard and slot of every document, and its shard once the tree has grown.

    Slots count from 0 in each shard without gaps.  Repeated rows each get a
    slot; a null text has size 1 and checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).cast("int").alias("shard"),
        place(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
    )
    return numbered(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
