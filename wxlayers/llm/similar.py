"""Groups of near-duplicate texts, by an exact Jaccard join over word shingles.

Two texts can only be similar enough if they share a few shingles among the
first ones of each, in any fixed order of shingles.  Rare shingles come first
in that order, so few unrelated texts meet.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.components import components
from wxlayers.llm.storage import stored, stored_meanwhile
from wxlayers.llm.texts import measure_texts

#: Shingles counted together before the repeated ones are reported.
COUNTED_TOGETHER = 2_000_000
#: Shingles known to be frequent, at most; they come last in the order.
FREQUENT = 1 << 19
#: Single shingles that similar sets share among their first ones, at least.
SHARED = 3
#: What comparing two sets costs, in keys stored.
COMPARISON = 20
#: Numbers of 64 bits in the parity sketch of a set.
SKETCH = 8
#: Sets of a list that are compared at a time with as many others.
BLOCK = 128
#: Bits of the map that tells which texts are compared.
MAPPED = 1 << 25


@dataclass
class Join:
    """What makes two texts similar, and how their shingles are ordered and looked up."""

    words: int = 4
    percent: int = 85
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    partners: float = 0.0

    def shingles(self, text: str) -> np.ndarray:
        """Hashes of the distinct shingles, ascending; a shorter text is one shingle, one without words none."""
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(self.words, len(words))
        if not size:
            return hashes
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + len(mixed)]
        return np.unique(mixed ^ (mixed >> np.uint64(32)))

    def spare(self, size: int) -> int:
        """Shingles that a set of this size can lack in any similar set."""
        return size - -(-self.percent * size // 100)

    def is_light(self, size: int) -> bool:
        """Whether looking a set up by pairs of shingles costs less than scanning the lists of single ones.

        With s spare shingles that is (s + 1)(s + 2) / 2 pairs against s + 1
        lists, each holding the set itself and ``partners`` others to compare.
        """
        return self.spare(size) + 2 <= 2 * (1 + COMPARISON * self.partners)

    def keys(self, found: np.ndarray) -> tuple[list[int], list[int]]:
        """Keys under which similar sets meet, each with the place of its last shingle.

        A light set enumerates all pairs among its first shingles, as odd keys:
        similar light sets share at least one.  A heavy set gives single
        shingles, as even keys, and so does a light one that a heavy one may
        match: similar sets share ``SHARED`` of these.
        """
        size, spare = len(found), self.spare(len(found))
        if 100 * size < self.percent * (size + 1):
            return [], []  # only an equal set is similar
        last = self.frequent[np.searchsorted(self.frequent[:-1], found)] == found if len(self.frequent) else found < 0
        ordered = np.concatenate([found[~last], found[last]])[: spare + SHARED]
        keys, places = [], []
        if self.is_light(size):
            for second in range(1, min(spare + 2, size)):
                pairs = (ordered[:second] ^ np.uint64(0x94D049BB133111EB)) * np.uint64(3) + ordered[second]
                keys.append(pairs | np.uint64(1))
                places += [second] * second
        if not self.is_light(size * 100 // self.percent):
            keys.append(ordered & ~np.uint64(1))
            places += range(len(ordered))
        return np.concatenate(keys).view(np.int64).tolist(), places


def count_frequent(docs: DataFrame, join: Join) -> Join:
    """Add to ``join`` the shingles found in many texts, and how many partners a shingle has on average.

    Tasks report only shingles that they met in two texts or more, so little is
    shuffled.  The figures steer the order and the cost, never the result.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            keep = counts > 1
            columns = [np.append(hashes[keep].view(np.int64), 0), np.append(counts[keep], 0)]
            totals = np.append(np.zeros(keep.sum(), np.int64), counts.sum())
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, totals)], ["hash", "texts", "total"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(join.shingles(text.as_py() or ""))
                size += len(held[-1])
                if size > COUNTED_TOGETHER:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    found = docs.select("text").mapInArrow(count, "hash long, texts long, total long")
    counts = stored(found.groupBy("hash").agg(F.sum("texts").alias("texts"), F.sum("total").alias("total")), "shingles")
    top = counts.where("texts > 2").orderBy(F.desc("texts"), "hash").limit(FREQUENT).toPandas()
    frequent = np.sort(top["hash"].to_numpy(np.int64).view(np.uint64))
    scanned = F.when(F.col("texts") <= (int(top["texts"].min()) if len(top) else 2), F.col("texts").cast("double"))
    squares, total = counts.agg(F.sum(scanned * scanned), F.sum("total")).first()
    return Join(join.words, join.percent, frequent, (squares or 0.0) / max(1, total or 0))


def parities(found: np.ndarray) -> list[int]:
    """For each of ``64 * SKETCH`` buckets, one bit: whether an odd number of the shingles falls into it."""
    odd = np.bincount((found % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def few_differences(percent: int, left: str, right: str, total: Column) -> Column:
    """Whether two sets of ``total`` shingles together may be similar, by their sketches.

    Each shingle found in only one of them changes one bit, so at least as many
    shingles differ as bits do: no similar pair is lost.
    """
    bits = [F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(SKETCH)]
    return (100 + percent) * reduce(add, bits) <= (100 - percent) * total


def outline_sets(docs: DataFrame, join: Join) -> DataFrame:
    """``row``, ``doc_id``, set size ``n``, ``set_id``, ``sketch`` and lookup ``keys`` of every text."""

    def measure(texts: list[str]) -> list:
        sets = [join.shingles(t) for t in texts]
        keys, places = zip(*map(join.keys, sets), strict=True)
        return [[len(s) for s in sets], [set_id(s) for s in sets], keys, places, [parities(s) for s in sets]]

    fields = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("set_id", T.BinaryType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
            T.StructField("places", T.ArrayType(T.IntegerType())),
            T.StructField("sketch", T.ArrayType(T.LongType())),
        ]
    )
    found = measure_texts(docs, F.col("doc_id"), fields, measure)
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def set_id(found: np.ndarray) -> bytes | None:
    """A digest that names a set of shingles; none for the empty set."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def lists_of_sets(entries: DataFrame) -> DataFrame:
    """The lists of sets that meet under some key, each list once however many keys lead to it.

    Copies of a passage share all its shingles, so most lists repeat.  ``key``
    is then a digest of the members, ``weight`` says how many single shingles
    the keys stand for, ``place`` is the earliest in that set and ``size`` the
    length of the list.
    """
    by_key = Window.partitionBy("key")
    members = {"low": F.min("node"), "high": F.max("node"), "mix": F.bit_xor(F.xxhash64("node")), "size": F.count("*")}
    met = entries.withColumns({name: found.over(by_key) for name, found in members.items()}).where("low < high")
    weight = F.when(F.col("key") % 2 == 0, 1).otherwise(SHARED)
    return met.groupBy(F.xxhash64(*members).alias("list"), "node").agg(
        F.max("n").alias("n"), F.min("place").alias("place"), F.max("size").alias("size"), F.sum(weight).alias("weight")
    ).withColumnRenamed("list", "key")


def with_hubs(lists: DataFrame) -> DataFrame:
    """Pairs of a set and the hub of its list: the member that meets most other sets anywhere.

    Of many near copies, the least changed one meets most others and is similar
    to most of them.
    """
    reach = lists.groupBy("node").agg(F.sum(F.col("size") * F.col("weight")).alias("reach"))
    hubs = lists.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    pairs = lists.join(hubs, "key").where("node <> hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"), "weight")


def sharing_enough(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) that meet under a key for two shingles, or under enough keys for single ones."""
    shared = pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared"))
    return shared.where(F.col("shared") >= SHARED).select("a", "b")


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles have this Jaccard similarity."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def marked(rows: DataFrame, wanted: DataFrame, place: Column, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``place``, a number not below 0, is also that of a row in ``wanted``.

    Bit maps tell them, which every task can hold, so the other rows are dropped
    without a shuffle.  With ``how`` "left_anti" it is these others that stay.
    """
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    here = (bucket == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), here, how)


def likely_among(rows: DataFrame, wanted: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose value of ``column`` is in ``wanted`` too, and few others, by a map of fixed size."""
    return marked(rows, wanted, F.pmod(F.xxhash64(column), F.lit(MAPPED)), how)


def packed_sets(docs: DataFrame, wanted: DataFrame, join: Join) -> DataFrame:
    """``set_id`` and compressed text, which takes less room than its shingles, of the documents in ``wanted``, and few others."""

    def pack(texts: list[str]) -> list:
        return [[set_id(join.shingles(t)) for t in texts], [zlib.compress(t.encode()) for t in texts]]

    fields = T.StructType([T.StructField("set_id", T.BinaryType()), T.StructField("packed", T.BinaryType())])
    texts = likely_among(docs.select("doc_id", "text"), wanted, "doc_id")
    return likely_among(measure_texts(texts, F.col("doc_id"), fields, pack).drop("doc_id"), wanted, "set_id")


def confirmed(pairs: DataFrame, rows: DataFrame, docs: DataFrame, join: Join) -> DataFrame:
    """Those distinct ``pairs`` (a, b) of rows whose sets are similar enough by the texts themselves."""
    of_a = rows.select(F.col("row").alias("a"), F.col("n").alias("size"), F.col("sketch").alias("left"))
    of_b = rows.select(F.col("row").alias("b"), "n", F.col("sketch").alias("right"))
    alike = few_differences(join.percent, "left", "right", F.col("size") + F.col("n"))
    pairs = pairs.join(of_a, "a").join(of_b, "b").where(alike).select("a", "b")
    pairs = stored(pairs, "pairs-of-sets")
    members = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    wanted = stored(rows.join(members, "row", "left_semi").select("row", "set_id", "doc_id"), "sets-to-compare")
    for side in ("a", "b"):
        pairs = pairs.join(wanted.select(F.col("row").alias(side), F.col("set_id").alias(f"set_{side}")), side)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        # One set is often compared with many in turn.
        unpacked = lru_cache(64)(lambda packed: join.shingles(zlib.decompress(packed).decode()))
        both = zip(left, right, strict=True)
        return pa.array([are_similar(unpacked(a.as_py()), unpacked(b.as_py()), join.percent) for a, b in both], pa.bool_())

    with stored_meanwhile(packed_sets(docs, wanted, join), "texts-of-sets") as sets:
        sets = sets.groupBy("set_id").agg(F.any_value("packed").alias("packed"))
        left = sets.select(F.col("set_id").alias("set_a"), F.col("packed").alias("left"))
        right = sets.select(F.col("set_id").alias("set_b"), F.col("packed").alias("right"))
        found = pairs.join(left, "set_a").join(right, "set_b").where(similar("left", "right")).select("a", "b")
        return stored(found, "links-between-sets")


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent``; a component is named by the smallest
    ``doc_id`` reachable by links.  Equal sets are joined once.  Sets that meet
    under a key are first compared with the best connected one there, then with the
    next one in a shuffled order; only those that are then still in different
    components are all compared with one another, so a large group of copies
    costs no more than its size.  Texts without words link with nothing.  ``doc_id`` may be of any type that can be ordered.
    """
    join = count_frequent(docs, Join(words, percent))
    rows = outline_sets(docs, join)
    named = rows.where("set_id is not null")
    classes = named.groupBy("set_id").agg(F.min("row").alias("node"), F.min("doc_id").alias("smallest"))
    classes = stored(classes, "set-classes")
    distinct = marked(rows, classes.select(F.col("node").alias("row")), F.col("row"))
    first = stored(distinct.drop("keys", "places"), "distinct-sets")
    entries = distinct.select(F.inline(F.arrays_zip("keys", "places")), "n", F.col("row").alias("node"))
    met = stored(lists_of_sets(entries.withColumnsRenamed({"keys": "key", "places": "place"})), "sets-that-meet")

    links = confirmed(sharing_enough(with_hubs(met)), first, docs, join)
    sketches = first.select(F.col("row").alias("node"), "sketch")
    mixed = mixed_lists(met, components(links)).join(sketches, "node")
    mixed = stored(mixed, "sets-in-mixed-lists")
    links = links.unionAll(confirmed(next_in_list(mixed, percent), first, docs, join))
    mixed = stored(mixed_lists(mixed.drop("component"), components(links)), "sets-still-apart")
    links = links.unionAll(confirmed(sharing_enough(between_groups(mixed, percent)), first, docs, join))
    groups = components(links)

    joined = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_set = joined.join(names, "component").select("set_id", "component_id")
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def mixed_lists(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets that meet under a key with sets of other components, each with its ``component``."""
    entries = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return entries.join(mixed.where("low < high").select("key"), "key", "left_semi")


def next_in_list(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that follow one another under a key, in an order shuffled anew for each key.

    Sets in a large group of near copies thus meet many others at the cost of
    one row per key, which joins most of the group before all are compared.
    Sets so large that even unrelated ones pass by their sketches are left to
    the later comparison.
    """
    shuffled = Window.partitionBy("key").orderBy(F.xxhash64("key", "node"), "node")
    after = F.lead(F.struct("node", "component", "n", "sketch")).over(shuffled)
    pairs = mixed.withColumn("after", after).where("component <> after.component")
    total = F.col("n") + F.col("after.n")
    telling = 5 * (100 - percent) * total <= 2 * (100 + percent) * 64 * SKETCH
    near = telling & few_differences(percent, "sketch", "after.sketch", total)
    a, b = F.least("node", "after.node"), F.greatest("node", "after.node")
    return pairs.where(near).select(a.alias("a"), b.alias("b")).distinct()


def between_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that meet under a key, lie in different components and may still be similar.

    Each longer list is cut into blocks of about ``BLOCK`` sets, and blocks are
    compared with one another, so only pairs that pass become rows.
    """
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)).alias("block")
    member = F.collect_list(F.struct("node", "component", "n", "place", "weight", "sketch")).alias("sets")
    whole = entries.where(F.col("size") <= BLOCK).groupBy("key").agg(member)
    blocks = entries.where(F.col("size") > BLOCK).groupBy("key", block).agg(member)
    others = blocks.withColumnsRenamed({"block": "other", "sets": "others"})
    pairs = blocks.join(others, "key").where("block <= other").select("sets", "others", F.expr("block = other").alias("same"))
    pairs = pairs.unionAll(whole.select("sets", F.col("sets").alias("others"), F.lit(True).alias("same")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = members_of(batch.column(0)), members_of(batch.column(1))
            same = batch.column(2).to_pylist()
            found = [near_pairs(a, b, s, percent) for a, b, s in zip(left, right, same, strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "weight"])

    return pairs.mapInArrow(compare, "a long, b long, weight long")


def members_of(blocks: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """For each block, the fields of its sets as arrays, the sketches as a matrix."""
    *numbers, sketches = blocks.flatten().flatten()
    columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in numbers]
    columns.append(sketches.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, SKETCH))
    ends = np.cumsum(blocks.value_lengths().to_numpy(zero_copy_only=False))
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        yield [c[start:end] for c in columns]


def near_pairs(left: list[np.ndarray], right: list[np.ndarray], same: bool, percent: int) -> tuple[np.ndarray, ...]:
    """Nodes and weights of the pairs between two blocks of a list that may be similar.

    The sizes of two sets and the places of a shingle they share limit how much
    they have in common: no more than the shingles shared before, and what
    follows in either.  The first ``SHARED`` keys of similar sets pass.
    Their sketches tell most of the others apart.
    """
    node, component, n, place, weight, sketch = left
    nodes, components_, sizes, places, _, sketches = right
    total = n[:, None] + sizes
    most = np.minimum((n - place)[:, None], sizes - places) + SHARED - 1
    near = (component[:, None] != components_) & ((100 + percent) * most >= percent * total)
    near &= 100 * np.minimum(n[:, None], sizes) >= percent * np.maximum(n[:, None], sizes)
    if same:
        near &= node[:, None] < nodes
    i, j = near.nonzero()
    bits = np.bitwise_count(sketch[i] ^ sketches[j]).sum(axis=1, dtype=np.int64)
    alike = (100 + percent) * bits <= (100 - percent) * total[i, j]
    i, j = i[alike], j[alike]
    return np.minimum(node[i], nodes[j]), np.maximum(node[i], nodes[j]), weight[i]
