"""Exact duplicates found by naming blocks of text with integers."""

from __future__ import annotations

import hashlib
from functools import partial, reduce

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.storage import stored
from wxlayers.llm.texts import measure_texts

BLOCK_BYTES = 4096
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _blocks(text: str) -> list[bytes]:
    """The text without white space, cut into blocks of fixed size; an empty text is one empty block."""
    data = text.encode().translate(None, WHITE_SPACE)
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""]


def _hash(block: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(block, seed) - (1 << 63)


def _outline(texts: list[str], seed: int) -> list[list]:
    blocks = [_blocks(t) for t in texts]
    return [
        [len(t) for t in texts],
        [hashlib.sha256(b"".join(x)).hexdigest() for x in blocks],
        [[_hash(b, seed) for b in x] for x in blocks],
    ]


def _contents(texts: list[str], seed: int) -> list[list]:
    return [[[(_hash(b, seed), b) for b in _blocks(t)] for t in texts]]


def _named(values: DataFrame, columns: list[str]) -> DataFrame:
    """A table giving every distinct combination of ``columns`` an integer ``name`` of its own, in sorted runs."""
    distinct = values.select(*columns).distinct().sortWithinPartitions(*columns)
    return stored(distinct.withColumn("name", F.monotonically_increasing_id()), "block-names")


def _named_blocks(docs: DataFrame, cut: DataFrame, seed: int) -> DataFrame | None:
    """Names by ``hash`` of the blocks that occur twice or more; None if two different blocks share a hash."""
    repeated = cut.groupBy("hash").count().where("count > 1").select("hash")
    block = T.StructType([T.StructField("hash", T.LongType()), T.StructField("block", T.BinaryType())])
    fields = T.StructType([T.StructField("blocks", T.ArrayType(block))])
    contents = measure_texts(docs, F.lit(0), fields, partial(_contents, seed=seed)).select(F.inline("blocks"))
    names = _named(contents.join(repeated, "hash", "left_semi"), ["block", "hash"]).select("hash", "name")
    return names if names.groupBy("hash").count().where("count > 1").isEmpty() else None


def name_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every row with an ``identity`` shared by the texts that match once white space is deleted, and by no others.

    Texts are cut into blocks of fixed size.  Blocks occurring twice or more
    are sorted by content and named with integers; then adjacent names are
    paired and the pairs named in turn, until each document has one name left.
    A document with a block found nowhere else equals no other and keeps a
    negative identity of its own.  Hashes only choose which blocks to compare;
    should different blocks share one, the naming starts again with a new seed.

    Returns ``row``, ``doc_id``, ``chars``, ``text_sha256`` and ``identity``.
    """
    fields = T.StructType(
        [
            T.StructField("chars", T.LongType()),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("hashes", T.ArrayType(T.LongType())),
        ]
    )
    outline = measure_texts(docs, F.col("doc_id"), fields, partial(_outline, seed=seed))
    rows = stored(outline.withColumn("row", F.monotonically_increasing_id()), "text-outlines")
    cut = rows.select("row", F.size("hashes").alias("blocks"), F.posexplode("hashes").alias("at", "hash"))
    names = _named_blocks(docs, cut, seed)
    if names is None:
        return name_documents(docs, seed + 1)

    found = cut.join(names, "hash")
    whole = found.groupBy("row", "blocks").count().where("count = blocks").select("row")
    left = stored(found.join(whole, "row", "left_semi").select("row", "blocks", "at", "name"), "named-blocks")
    identities, level = [], 0
    while not left.isEmpty():
        identities.append(left.where("blocks = 1").select("row", (F.col("name") * 64 + level).alias("identity")))
        pairs = (
            left.where("blocks > 1")
            .groupBy("row", F.ceil(F.col("blocks") / 2).alias("blocks"), F.floor(F.col("at") / 2).alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
            )
        )
        joined = pairs.join(_named(pairs, ["a", "b"]), ["a", "b"])
        left = stored(joined.select("row", "blocks", "at", "name"), "named-blocks")
        level += 1
    own = rows.select("row", "doc_id", "chars", "text_sha256")
    if not identities:
        return own.withColumn("identity", -F.col("row") - 1)
    shared = reduce(DataFrame.unionAll, identities)
    return own.join(shared, "row", "left").withColumn("identity", F.coalesce("identity", -F.col("row") - 1))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays: the longest original, then the smallest ``doc_id``.

    Texts are equal when identical after deleting ASCII white space; a null
    text counts as empty.  Every row is returned, repeated ones too, of which
    one stays.  ``doc_id`` may be of any type that can be ordered.
    """
    rows = name_documents(docs)
    first = F.min(F.struct((-F.col("chars")).alias("size"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("identity").agg(first.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "identity").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
