"""Running a Python measure over whole texts, a bounded slice of text at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_CHARS = 1 << 21


def slices(batch: pa.RecordBatch, column: int, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds about ``chars`` of text, or one long text."""
    start, total = 0, 0
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for i, size in enumerate(sizes):
        if total and total + size > chars:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def measure_texts(
    docs: DataFrame, keep: Column, fields: T.StructType, measure: Callable[[list[str]], list]
) -> DataFrame:
    """Column ``keep`` of every row with the ``fields`` that ``measure`` finds in its text.

    ``measure`` takes a list of texts (null counts as empty) and returns one
    sequence per field.
    """
    name = docs.select(keep).columns[0]
    kept = docs.select(keep.alias(name), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([kept.schema[0], *fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(fields)
        for batch in batches:
            for part in slices(batch, 1):
                found = measure(part.column(1).to_pylist())
                arrays = [pa.array(x, f.type) for x, f in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=schema.names)

    return kept.mapInArrow(run, schema)


class WordBook:
    """Remembers a byte code for each distinct word, so repeated words cost one lookup.

    ``encode`` turns a list of words into their codes.  Words are held in two
    generations of about ``limit`` each; those not met again are forgotten with
    the older one, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = 200_000):
        self.encode, self.limit, self.codes, self.older = encode, limit, {}, {}

    def learn(self, texts: Iterable[list]) -> None:
        """Add every word of ``texts``; call this before ``code`` on the same words."""
        if len(self.codes) > self.limit:
            self.codes, self.older = {}, self.codes
        missing = set().union(*texts).difference(self.codes)
        known = missing.intersection(self.older)
        self.codes.update((w, self.older[w]) for w in known)
        new = list(missing.difference(known))
        if new:
            self.codes.update(zip(new, self.encode(new), strict=True))

    def code(self, words: list) -> bytes:
        """The codes of ``words``, joined."""
        return b"".join(map(self.codes.__getitem__, words))


def ngram_buckets(word: bytes, sizes: tuple[int, ...], buckets: int) -> list[int]:
    """Buckets of a word's byte n-grams, its ends marked."""
    marked = b"<" + word + b">"
    return [zlib.crc32(marked[i : i + n]) % buckets for n in sizes for i in range(len(marked) - n + 1)]
