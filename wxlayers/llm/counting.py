"""Counting the tokens of whole texts without merging words that the vocabulary holds whole."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wxlayers.llm.texts import WordBook, measure_texts


def whole_tokens(path: str) -> frozenset[str]:
    """The pre-tokens that the vocabulary is proved to encode as one token.

    A vocabulary may hold strings that its merges never reach, so each one that
    can end a word is merged once; those that come out as themselves are kept.
    """
    tokenizer = Tokenizer.from_file(path)
    end = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    merge, found = tokenizer.model.tokenize, []
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        word = token.removesuffix(end) if token.endswith(end) else ""
        if word and [t.id for t in merge(word)] == [number]:
            found.append(word)
    return frozenset(found)


class TokenCounter:
    """Counts tokens for vocabularies that drop white space between words."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer, self.whole = Tokenizer.from_file(path), whole
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordBook(self.sizes)

    def size(self, word: str) -> int:
        """Tokens of a text without ASCII white space: one for each whole pre-token, merges for the rest."""
        if any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return sum(1 if part in self.whole else len(self.tokenizer.model.tokenize(part)) for part, _ in parts)

    def sizes(self, words: list[bytes]) -> Iterator[bytes]:
        """The number of tokens of each word, as a little-endian 32-bit integer."""
        return (self.size(w.decode()).to_bytes(4, "little") for w in words)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  No token spans white space, so a text's count is the sum over its words."""
        words = [t.encode().split() for t in texts]
        self.words.learn(words)
        return [int(np.frombuffer(self.words.code(w), "<u4").sum(dtype=np.int64)) for w in words]


@cache
def token_counter(path: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per Python process, so that later tasks find its words known."""
    return TokenCounter(path, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and whether these are over ``limit``, for every row.

    A null or empty text has no bytes and no tokens.  Strings such as
    ``<|endoftext|>`` inside a text count as one token each, as the tokenizer
    has it.  Repeated rows are counted each.
    """
    whole = whole_tokens(tokenizer_path)

    def measure(texts: list[str]) -> list:
        return [[len(t.encode()) for t in texts], token_counter(tokenizer_path, whole).count(texts)]

    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return measure_texts(docs, F.col("doc_id"), fields, measure).withColumn("over_limit", F.col("n_tokens") > limit)
