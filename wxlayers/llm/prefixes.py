"""The trie of prefixes that conversations share, aggregated by rollups over their turns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlayers.functions.digest import ordered_digest
from wxlayers.llm.storage import stored

#: Numbers of conversations written into one piece of text before it is digested, at most.
NUMBERS_PER_PIECE = 4096


def turn_blocks(turns: DataFrame, width: int) -> DataFrame:
    """Every conversation's turns, ``width`` to a row: their names ``t1``, ``t2`` and on, null after the last.

    A turn is named by the bytes of its text and a digest of role and text.
    ``turns`` counts those of the whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)), 1, 16)
    whole = Window.partitionBy("conv_id")
    placed = turns.select(
        "conv_id",
        (F.row_number().over(whole.orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1).alias("at"),
        F.count("*").over(whole).alias("turns"),
        F.struct(F.octet_length(text).alias("bytes"), digest.alias("digest")).alias("name"),
    )
    rows = placed.groupBy("conv_id", "turns", F.floor(F.col("at") / width).alias("block"))
    rows = rows.agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("names"))
    return rows.select("conv_id", "turns", "block", *[F.get("names", F.lit(i))["name"].alias(f"t{i + 1}") for i in range(width)])


def rolled_up(rows: DataFrame, names: list[str], *figures: Column) -> DataFrame:
    """``figures`` over the ``rows`` below every prefix of ``names``, with its ``level`` and ``path``, per ``prior`` node."""
    level = len(names) - F.bit_count(F.grouping_id())
    found = rows.rollup("prior", *names).agg(level.cast("int").alias("level"), *figures)
    path = F.filter(F.array(*names), lambda t: t.isNotNull())
    # A row shorter than the prefix has no turn there, and the total over all prior nodes has level -1.
    return found.withColumn("path", path).where(F.size("path") == F.col("level"))


def prefix_nodes(members: DataFrame, names: list[str]) -> DataFrame:
    """The nodes of one block, with their members, last text's bytes, and whether some end here or go on."""
    same = members.groupBy("prior", "size", *names).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    nodes = rolled_up(
        same,
        names,
        F.sum("n").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.min(F.struct("size", "conv_id")).alias("shortest"),
        F.max("size").alias("longest"),
    )
    ending = F.when(F.col("shortest.size") == F.col("level"), F.col("shortest.conv_id"))
    last = F.when(F.col("level") > 0, F.try_element_at("path", F.col("level"))["bytes"]).otherwise(0)
    return nodes.select(
        "prior",
        "level",
        *names,
        "n_convs",
        "conv_id",
        ending.alias("first_end"),
        (F.col("longest") == F.col("level")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * last).alias("saved"),
    )


def pieces_of_ends(members: DataFrame, names: list[str]) -> DataFrame:
    """``numbers`` of the conversations that end together, ascending, in pieces; the smallest is their ``first_end``."""
    piece = F.floor(F.col("conv_id") / NUMBERS_PER_PIECE).alias("piece")
    numbers = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = members.where(F.col("size") <= len(names)).groupBy("prior", *names, piece)
    pieces = pieces.agg(numbers.alias("numbers"), F.min("conv_id").alias("low"))
    together = Window.partitionBy("prior", *names)
    return pieces.select(F.min("low").over(together).alias("first_end"), F.count("*").over(together).alias("pieces"), "piece", "numbers")


def digested(pieces: DataFrame) -> DataFrame:
    """``first_end`` and ``digest`` of the comma-joined numbers of all that end together.

    Only groups of several pieces are digested in order, piece by piece, so even
    the largest one is a short list by then.
    """
    small = pieces.where("pieces = 1").select("first_end", F.sha2("numbers", 256).alias("digest"))
    first = F.floor(F.col("first_end") / NUMBERS_PER_PIECE) == F.col("piece")
    text = F.when(first, F.col("numbers")).otherwise(F.concat(F.lit(","), "numbers"))
    large = pieces.where("pieces > 1").select("first_end", "piece", text.alias("text"))
    return small.unionAll(ordered_digest(large, ["first_end"], ["piece"], "text"))


def summed_subtrees(nodes: DataFrame, below: DataFrame | None, names: list[str]) -> DataFrame:
    """Every node with the figures of its subtree; ``below`` holds those of the next block by their prior node."""
    # Where a single conversation goes on after the block, one leaf follows.
    alone = ((F.col("level") == len(names)) & (F.col("n_convs") == 1) & (F.col("leaves") == 0)).cast("int")
    nodes = nodes.withColumns({"leaves": F.col("leaves") + alone, "children": alone})
    if below is not None:
        above = (F.col("level") == len(names)) & (F.col("conv_id") == F.col("node"))
        more = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved", "children")}
        nodes = nodes.join(below, above, "left").withColumns(more)
    # Of all nodes below a prefix, its own comes first by level and has the most members.
    found = rolled_up(
        nodes,
        names,
        F.max("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum("leaves").alias("leaves"),
        F.sum("saved").alias("saved"),
        F.min(F.struct("level", "first_end", "children")).alias("own"),
        F.array(*[F.count_if(F.col("level") == i + 1) for i in range(len(names))]).alias("on_level"),
    )
    children = F.coalesce(F.get("on_level", F.col("level")), "own.children")
    return found.select(
        "prior", "level", "path", "n_convs", "conv_id", "own.first_end", "leaves", "saved", children.alias("children")
    )


def chain_nodes(alone: DataFrame) -> DataFrame:
    """The nodes of conversations below the last node that they have in common with others."""
    depth = F.explode(F.sequence(F.col("shared") + 1, F.col("turns"))).alias("depth")
    ends = F.col("depth") == F.col("turns")
    return alone.select("conv_id", "turns", depth).select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        F.when(ends, 0).otherwise(1).alias("children"),
        F.lit(1).alias("leaves"),
        F.lit(0).alias("saved"),
        F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).alias("digest"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row for every distinct beginning of a conversation: the nodes of their trie, the textless root included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered
    by ``turn``, nulls first, then by role and text; null roles and texts count as
    empty.  Rows without a ``conv_id`` are left out, repeated ones are turns of
    their own.  ``conversations`` may name further ``conv_id`` that have no turns.
    Without any conversation there is no node, not even the root.

    A node is named by its ``depth`` and ``conv_id``, its smallest member.  It also
    has its parent's ``parent_conv_id``, ``n_convs`` members, ``n_children``,
    ``n_leaves`` in its subtree, ``saved_tokens``, the bytes of text that its
    subtree need not store again, and ``ends_sha256``, a digest of the ascending,
    comma-joined numbers of the conversations that end here.

    A rollup over columns of ``width`` turns finds all their prefixes together.
    Longer conversations go on in further blocks, each below its prior node;
    one that shares that node with no other has only its own turns below it.
    """
    names = [f"t{i + 1}" for i in range(width)]
    rows = stored(turn_blocks(turns.where("conv_id is not null"), width), "turn-blocks")
    members = rows.where("block = 0")
    if conversations is not None:
        others = conversations.select("conv_id").where("conv_id is not null").distinct()
        others = others.join(members, "conv_id", "left_anti").withColumn("turns", F.lit(0))
        members = members.unionByName(others, allowMissingColumns=True)
    members, blocks, pieces, chains = members.withColumn("prior", F.lit(0).cast("long")), [], [], []
    while True:
        start = len(blocks) * width
        members = members.withColumn("size", F.least(F.col("turns") - start, F.lit(width + 1)).cast("int"))
        nodes = prefix_nodes(members, names)
        blocks.append(stored(nodes.where("level > 0") if blocks else nodes, "trie-nodes"))
        pieces.append(pieces_of_ends(members, names))
        full = blocks[-1].where((F.col("level") == width) & (F.col("leaves") == 0))
        full = full.select("prior", *names, F.col("conv_id").alias("node"), "n_convs")
        longer = members.where(F.col("size") > width)
        longer = stored(longer.join(full, ["prior", *names]).select("conv_id", "turns", "node", "n_convs"), "longer-conversations")
        chains.append(longer.where("n_convs = 1").select("conv_id", "turns", F.lit(start + width).alias("shared")))
        shared = longer.where("n_convs > 1").select("conv_id", F.col("node").alias("prior"))
        if shared.isEmpty():
            break
        members = rows.where(F.col("block") == len(blocks)).join(shared, "conv_id")

    found, below = [], None
    for block in reversed(range(len(blocks))):
        sums = stored(summed_subtrees(blocks[block], below, names), "trie-subtrees")
        own_id = F.when(F.col("level") == 0, F.col("prior")).otherwise(F.col("conv_id")) if block else F.col("conv_id")
        level, path = (F.col("level") + 1).alias("level"), F.col("path").alias("start")
        parents = sums.select("prior", level, path, own_id.alias("parent_conv_id"))
        start = F.slice("path", 1, F.greatest(F.col("level") - 1, F.lit(0)))
        nodes = (sums.where("level > 0") if block else sums).withColumn("start", start)
        nodes = nodes.join(parents, ["prior", "level", "start"], "left").withColumn("depth", F.col("level") + block * width)
        found.append(nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "children", "leaves", "saved", "first_end"))
        below = sums.where("level = 0").select(
            F.col("prior").alias("node"), *[F.col(c).alias(f"more_{c}") for c in ("leaves", "saved", "children")]
        )
    nodes = reduce(DataFrame.unionAll, found).join(digested(reduce(DataFrame.unionAll, pieces)), "first_end", "left")
    nodes = nodes.drop("first_end").unionAll(reduce(DataFrame.unionAll, map(chain_nodes, chains)))
    return nodes.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.col("children").cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
