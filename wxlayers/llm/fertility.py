"""Filtering documents by how well a public vocabulary fits their text."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from wxlayers.llm.storage import stored
from wxlayers.llm.texts import WordBook, measure_texts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
HAS_WORD = re.compile(r"[^ \t-\r]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FITS = ("chars_per_token", "byte_share", "token_entropy")
#: Share of byte tokens that any text may have: in the shortest ones, a few characters outside the vocabulary.
FEW_BYTES = 0.1


class Vocabulary:
    """Pieces of whole texts by a public vocabulary with byte fallback."""

    def __init__(self, path: str):
        self.pieces = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.words = WordBook(self._encode)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.pieces.encode([w.decode() for w in words], num_threads=1)
        return [np.array(ids, "<u2" if len(self.is_byte) < 1 << 16 else "<u4").tobytes() for ids in found]

    def fit(self, words: list[bytes], chars: int) -> tuple[float, float, float]:
        """Characters per token, share of byte tokens, and entropy of the tokens in bits; zeros without words."""
        ids = np.frombuffer(self.words.code(words), "<u2" if len(self.is_byte) < 1 << 16 else "<u4")
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        return chars / len(ids), float(self.is_byte[ids].mean()), float(-(counts * np.log2(counts)).sum())


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, loaded once per Python process."""
    return Vocabulary(path)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs twice or more in the text."""
    if len(words) < 4:
        return 0
    numbers = dict(zip(words, range(len(words)), strict=True))
    at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = np.unique(at[:-1] * len(words) + at[1:], return_inverse=True)[1]
    _, window, counts = np.unique(pairs[:-1] * len(words) + at[2:], return_inverse=True, return_counts=True)
    again = counts[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if HAS_WORD.search(x)]
    return len(lines) - len(set(lines))


def measure_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Counts of words, symbols and repetition in every text, and how the vocabulary fits it, with its ``lang``."""

    def measure(texts: list[str]) -> list:
        pieces = vocabulary(vocabulary_path)
        words = [t.encode().split() for t in texts]
        pieces.words.learn(words)
        chars = [len(t) - sum(map(t.count, WHITE_SPACE)) for t in texts]
        fits = zip(*map(pieces.fit, words, chars), strict=True)
        return [
            [len(w) for w in words],
            chars,
            [sum(map(t.count, SYMBOLS)) for t in texts],
            [repeated_lines(t) for t in texts],
            [repeated_words(w) for w in words],
            *fits,
        ]

    fields = T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in FITS]
    )
    key = F.struct("doc_id", "lang").alias("key")
    return measure_texts(docs, key, fields, measure).select("key.*", *COUNTS, *FITS)


def fertility_filter(
    docs: DataFrame, vocabulary_path: str, labels: DataFrame | None = None, loss: float = 0.02, reach: float = 3.0
) -> DataFrame:
    """Judge every document: ``base_failed`` by length and repetition, ``kept`` by the vocabulary's fit as well.

    For each language, a measure's band reaches some multiple of the distance
    between its quartiles beyond them, over all documents of that language
    that pass the base rules.  Documents without a language share one band.  A
    null text has no words and fails.  A few characters outside the vocabulary
    reject no text: up to ``FEW_BYTES`` byte tokens are always allowed, and the
    band for characters per token leaves byte tokens out.

    That multiple is the one at which a share ``loss`` of the good documents is
    rejected for the characters per token or the entropy, going by ``labels``
    with ``doc_id`` and ``quality``; it is ``reach`` where fewer than 100 good
    ones are labelled.
    """
    measured = stored(measure_documents(docs, vocabulary_path), "vocabulary-fit")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("group", F.coalesce("lang", F.lit("")))
    measured = measured.withColumn("chars_per_piece", F.try_divide("chars_per_token", 1 - F.col("byte_share")))
    banded = ("chars_per_piece", "byte_share", "token_entropy")
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"{c}_quartiles") for c in banded]
    bands = measured.where(~F.col("base_failed")).groupBy("group").agg(*quartiles)

    def beyond(name: str) -> Column:
        low, high = (F.col(f"{name}_quartiles")[i] for i in (0, 1))
        return F.greatest(low - F.col(name), F.col(name) - high) / (high - low + 0.005 * high + 0.001)

    judged = measured.join(bands, "group", "left").withColumns({f"{c}_beyond": beyond(c) for c in banded})
    if labels is not None:
        good = judged.where(~F.col("base_failed")).join(labels.where("quality = 1"), "doc_id", "left_semi")
        farthest = F.greatest("chars_per_piece_beyond", "token_entropy_beyond")
        n, found = good.agg(F.count("*"), F.percentile_approx(farthest, 1 - loss, 10_000)).first()
        reach = max(0.0, found) if n >= 100 else reach
    few_bytes = (F.col("byte_share_beyond") <= reach) | (F.col("byte_share") <= FEW_BYTES)
    kept = ~F.col("base_failed") & few_bytes & (F.col("chars_per_piece_beyond") <= reach)
    kept &= F.col("token_entropy_beyond") <= reach
    return judged.select("doc_id", *COUNTS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), *FITS)
