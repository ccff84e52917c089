"""Grouping the spelling variants of words, found one edit away with the help of Bloom filters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlayers.llm.storage import stored

#: The letters of words, a to z and U+00C0 to U+00FF; each is one byte in Latin-1.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Maps A-Z to a-z, keeps letters, and turns every other byte into a space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
#: Distinct words that a task counts together before it reports them.
COUNTED_TOGETHER = 500_000
#: Filters are kept for each length up to this one, which stands for all longer words too.
LONGEST = 64
#: Blocks of 64 bits that are broadcast at once, at most: 64 MB.
MOST_BLOCKS = 1 << 23
WORDS_PER_BLOCK = 2
WORDS_PER_TASK = 20_000
#: Edits that are looked up at once.
PROBED_TOGETHER = 1 << 20


def count_words(docs: DataFrame, letters: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``letters`` or more; null texts have none."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= letters]
            columns = [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(FOLDED).split())
                if len(counts) > COUNTED_TOGETHER:
                    yield report()
                    counts.clear()
        yield report()

    return docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, one for each given."""
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: What a letter adds to the hash of a word, times the weight of its place.
VALUES = scrambled(np.arange(256))


@dataclass
class LengthFilters:
    """A blocked Bloom filter for the words of each length: a word sets bits in one block only."""

    starts: dict[int, int]
    sizes: dict[int, int]
    blocks: np.ndarray

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word with such a hash, and its bits there."""
        mixed, shard = scrambled(hashes), min(length, LONGEST)
        bits = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18, 24):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return (mixed >> np.uint64(32)) * np.uint64(self.sizes[shard]) >> np.uint64(32), bits

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Which words may be in the vocabulary; never false for one that is."""
        shard = min(length, LONGEST)
        if shard not in self.sizes:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(length, hashes)
        return self.blocks[block + np.uint64(self.starts[shard])] & bits == bits


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places in the batch and letters of its words, all words of one length together."""
    words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        codes = np.frombuffer(b"".join([words[r] for r in rows]), np.uint8).reshape(-1, length)
        step = max(1, PROBED_TOGETHER // length)
        for i in range(0, len(rows), step):
            yield length, rows[i : i + step], codes[i : i + step]


def fill_filters(words: DataFrame, counts: dict[int, int]) -> LengthFilters:
    """Filters of the words whose lengths ``counts`` names, with how many there are of each."""
    share = min(1 / WORDS_PER_BLOCK, MOST_BLOCKS / sum(counts.values()))
    sizes = {length: int(n * share) + 1 for length, n in counts.items()}
    ends = np.cumsum(list(sizes.values())).tolist()
    filters = LengthFilters(dict(zip(sizes, [0, *ends], strict=False)), sizes, np.zeros(ends[-1], np.uint64))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in by_length(batch):
                hashes = (VALUES[codes] * scrambled(np.arange(length))).sum(1)
                block, bits = filters.place(length, hashes)
                at = block.astype(np.int64) + filters.starts[min(length, LONGEST)]
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["at", "bits"])

    mine = words.where(shard_of("word").isin(list(counts))).select("word")
    filled = mine.mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return filters


def shard_of(word: str) -> Column:
    """The length under which the filters hold a word."""
    return F.least(F.length(word), F.lit(LONGEST))


def edits(length: int, codes: np.ndarray, filters: LengthFilters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words, and what they become by deleting a letter or replacing it by a later one, if a filter holds that.

    Insertions and the other replacements are these edits seen from the other word.
    """
    weights = scrambled(np.arange(length))
    parts = VALUES[codes] * weights
    whole = parts.sum(1)
    before, moved = whole.copy(), np.zeros_like(whole)  # what follows the letter moves a place forward without it
    for i in reversed(range(length)):
        before -= parts[:, i]
        fresh = codes[:, i] != codes[:, i - 1] if i else np.ones(len(codes), bool)
        rows = np.flatnonzero(fresh & filters.holds(length - 1, before + moved))
        yield rows, np.delete(codes[rows], i, axis=1)
        moved += VALUES[codes[:, i]] * weights[i - 1]
        changed = (whole - parts[:, i])[:, None] + VALUES[LETTERS] * weights[i]
        later = LETTERS > codes[:, i, None]
        rows, letters = np.nonzero(later & filters.holds(length, changed))
        becomes = codes[rows]
        becomes[:, i] = LETTERS[letters]
        yield rows, becomes


def possible_neighbours(words: DataFrame, filters: LengthFilters) -> DataFrame:
    """``word``, ``n`` and ``other``: edits of vocabulary words that the filters take for words."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, codes in by_length(batch):
                for rows, becomes in edits(length, codes, shared.value):
                    if len(rows):
                        others = pa.array([w.tobytes().decode("latin-1") for w in becomes], pa.string())
                        mine = batch.take(pa.array(places[rows]))
                        yield pa.RecordBatch.from_arrays([*mine.columns, others], ["word", "n", "other"])

    lengths = {*filters.sizes, *(min(s + 1, LONGEST) for s in filters.sizes)}
    return words.where(shard_of("word").isin(list(lengths))).mapInArrow(probe, "word string, n long, other string")


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every two words one edit apart, both ways round.

    Only edits that pass a filter are shuffled, to be joined with the words
    themselves.  Filters for a few lengths at a time are broadcast, so their size
    is bounded; should one length alone exceed the bound, more edits pass.
    """
    found = words.groupBy(shard_of("word").alias("length")).count().orderBy("length").collect()
    runs: list[dict[int, int]] = []
    for length, n in found:
        if not runs or sum(runs[-1].values()) + n > MOST_BLOCKS * WORDS_PER_BLOCK:
            runs.append({})
        runs[-1][length] = n
    spread = words.repartition(sum(n for _, n in found) // WORDS_PER_TASK + 1, "word").select("word", "n")
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    if not runs:
        return words.join(known, F.col("word") == F.col("other"))
    one_way = [possible_neighbours(spread, fill_filters(words, run)) for run in runs]
    pairs = stored(reduce(DataFrame.unionAll, one_way).join(known, "other").select("word", "n", "other", "other_n"), "near-words")
    return pairs.unionAll(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word that has a form.

    Every round doubles the steps taken, and a form is several times as
    frequent as its word, so a few rounds reach the end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the more frequent spelling that it is probably a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of ``letters`` or more,
    found ``occurrences`` times or more.  A word's ``form`` is the most frequent
    word one inserted, deleted or replaced letter away (ties: the smallest), if
    it is at least ``ratio`` times as frequent; else null.  ``root`` is the last
    form reached by following forms, the word itself if it has none.  Also
    returns ``n``, ``n_near``, the number of words one edit away, and ``form_n``.
    Null and empty texts hold no words; repeated rows count each time.
    """
    words = stored(count_words(docs, letters).where(F.col("n") >= occurrences), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    near = neighbours(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    form, form_n = F.when(is_form, F.col("best.other")), F.when(is_form, -F.col("best.n"))
    near = stored(near.select("word", "n_near", form.alias("form"), form_n.alias("form_n")), "forms")
    roots = last_forms(near.where("form is not null"))
    root, n_near = F.coalesce("root", "word").alias("root"), F.coalesce("n_near", F.lit(0)).alias("n_near")
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", root, "n", n_near, "form_n")
