"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary cuts a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def ranked_tokens(path: str, end_of_text: int) -> tiktoken.Encoding:
    """The vocabulary in a file of ranked byte tokens, loaded once per Python process.

    ``<|endoftext|>`` stands for the id ``end_of_text`` wherever it occurs.
    """
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": end_of_text}
    return tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


#: White space so long that cutting it into words would exhaust the pattern's stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def token_ids(tokens: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text.

    Very long white space is one word on its own, but for its last character
    where text follows, so it is merged apart from the rest.
    """
    found, end = [], 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        found.append(tokens.encode_to_numpy(text[end : run.start()], allowed_special="all"))
        found.append(np.array(tokens._encode_single_piece(text[run.start() : stop]), np.uint32))
        end = stop
    return np.concatenate([*found, tokens.encode_to_numpy(text[end:], allowed_special="all")])
