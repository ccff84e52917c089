"""Packing tokenised documents into sequences of a fixed capacity with minimum slack."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.storage import numbered
from wxlayers.llm.texts import measure_texts
from wxlayers.llm.tokens import ranked_tokens, token_ids

CAPACITY = 2048
END_OF_TEXT = 50256
DOCUMENT_END = 0


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, closed by id 0 and cut into pieces of at most ``capacity``.

    All pieces but the first are full.  Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids``, little-endian unsigned 32-bit integers.
    A null text counts as empty and gives one piece holding only id 0.
    """
    piece = T.StructType(
        [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(texts: list[str]) -> list:
        tokens, found = ranked_tokens(ranks_path, END_OF_TEXT), []
        for text in texts:
            ids = np.append(token_ids(tokens, text), DOCUMENT_END).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            pairs = zip(edges, edges[1:], strict=False)
            found.append([(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(pairs)])
        return [found]

    fields = T.StructType([T.StructField("pieces", T.ArrayType(piece))])
    return measure_texts(docs, F.col("doc_id"), fields, cut).select("doc_id", F.inline("pieces"))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths whose sum comes closest to ``room`` from below.

    Bit s of ``reached`` tells whether some combination has sum s.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            taken = min(group, left)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & mask
            left, group = left - taken, group * 2
    total, chosen = reached.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Fill bins one after another, each around the longest length left, as full as possible.

    Bins with the same content are planned together, so the work depends on
    the number of distinct lengths and not on how many pieces there are.
    Returns, for each length in each kind of bin: the length, the first and
    last number of its pieces used there, the first bin, pieces per bin, and
    the offset in the bin.
    """
    left, used = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0)
    plan, bins = [], 0
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if n > (k == longest) and k <= capacity - longest}
        content = fullest(others, capacity - longest)
        content[longest] = content.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in content.items()), 0
        for length, n in content.items():
            plan.append((length, used[length], used[length] + times * n - 1, bins, n, offset))
            offset += length * n
            used[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        bins += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    Only the number of pieces of each length, at most ``capacity`` figures,
    reaches Spark's driver, and the plan made from them has a similar bound.
    """
    rows = numbered(pieces, "length", "number")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        plan_bins(counts, capacity),
        "length long, first long, last long, first_bin long, per_bin long, first_offset long",
    )
    place = F.col("number") - F.col("first")
    return (
        rows.join(F.broadcast(plan), "length")
        .where(F.col("number").between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("first_bin") + F.floor(place / F.col("per_bin")))
        .withColumn("offset", F.col("first_offset") + place % F.col("per_bin") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
