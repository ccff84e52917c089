"""Encoding and decoding whole texts by BPE, reusing the work on passages that documents share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wxlayers.llm.texts import WordBook, measure_texts

SPACE = 32
WINDOW = 8
#: One space in this many ends a passage, on average.
SPACES_PER_CUT = 64


def passages(data: bytes) -> list[bytes]:
    """Cut UTF-8 text after spaces chosen by a hash of the window of bytes before them.

    The cuts depend only on nearby content, so a passage copied into another
    document is cut alike there, whatever surrounds it.
    """
    if len(data) <= WINDOW:
        return [data]
    codes = np.frombuffer(data, np.uint8)
    windows = np.ndarray(len(data) - WINDOW + 1, "<u8", data, strides=(1,))
    spaces = np.flatnonzero(codes[WINDOW:] == SPACE)
    hashes = windows[spaces] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    cuts = (spaces[hashes % SPACES_PER_CUT == 0] + WINDOW + 1).tolist()
    return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True) if a < b]


class PassageEncoder:
    """Encodes texts passage by passage, for vocabularies that drop white space between words.

    Each passage is encoded once while it is remembered, by the words it is
    made of, which are remembered too.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordBook(self.encode_whole, 150_000)
        self.seams = WordBook(self.encode_whole, 20_000)
        self.passages = WordBook(self.encode_words, 10_000)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spelled = [b" " + (token or "").encode() for token in tokens]

    def encode_whole(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text by the tokenizer itself."""
        for found in self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False):
            yield np.array(found.ids, "<u4").tobytes()

    def encode_words(self, found: list[bytes]) -> Iterator[bytes]:
        """Ids of each passage, joined from those of its words."""
        words = [p.split() for p in found]
        self.words.learn(words)
        return map(self.words.code, words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.

        Where two passages meet, the words on both sides are encoded together.
        If that gives other ids, the passages are merged and encoded again as
        one, until every join agrees.
        """
        cut = [passages(t.encode()) for t in texts]
        self.passages.learn(cut)
        ends = [[(p.rsplit(None, 1)[-1:] or [b""])[0] for p in parts[:-1]] for parts in cut]
        starts = [[(p.split(None, 1)[:1] or [b""])[0] for p in parts[1:]] for parts in cut]
        seams = [[a + b" " + b for a, b in zip(x, y, strict=True)] for x, y in zip(ends, starts, strict=True)]
        self.seams.learn(seams)
        self.words.learn([*ends, *starts])
        found = []
        for parts, lefts, rights, joins in zip(cut, ends, starts, seams, strict=True):
            whole = self.words.code(lefts), self.words.code(rights)
            agree = len(whole[0]) + len(whole[1]) == len(self.seams.code(joins)) and all(
                self.seams.codes[s] == self.words.codes[a] + self.words.codes[b]
                for s, a, b in zip(joins, lefts, rights, strict=True)
            )
            found.append(self.passages.code(parts) if agree else self.merged(parts, lefts, rights, joins))
        return found

    def merged(self, parts: list[bytes], lefts: list[bytes], rights: list[bytes], joins: list[bytes]) -> bytes:
        """Ids of a text after merging the passages whose joins change the ids."""
        runs = [parts[0]]
        for part, a, b, seam in zip(parts[1:], lefts, rights, joins, strict=True):
            if self.seams.codes[seam] == self.words.codes[a] + self.words.codes[b]:
                runs.append(part)
            else:
                runs[-1] += part
        return b"".join(self.encode_whole(runs))

    def decode(self, ids: bytes) -> bytes:
        """The text that the tokenizer decodes from ``ids``, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # then tokens are joined by spaces
            return b"".join(map(self.spelled.__getitem__, numbers))[1:]
        return self.tokenizer.decode(numbers, skip_special_tokens=False).encode()


@cache
def passage_encoder(path: str) -> PassageEncoder:
    """One encoder per Python process, so that later tasks find its passages known."""
    return PassageEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``ids`` of every text, as little-endian unsigned 32-bit integers, and the text ``decoded`` from them.

    A null text counts as empty and has no ids.
    """

    def measure(texts: list[str]) -> list:
        encoder = passage_encoder(tokenizer_path)
        ids = encoder.encode(texts)
        return [ids, [encoder.decode(x) for x in ids]]

    fields = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return measure_texts(docs, F.col("doc_id"), fields, measure)
