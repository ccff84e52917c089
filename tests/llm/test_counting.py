import os
import random

from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_documents
from wxlayers.llm.counting import count_tokens, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_match_the_tokenizer(spark):
    rng, tokenizer = random.Random(5), Tokenizer.from_file(PATH)
    # Characters that normalising, lower-casing or merging treat specially, and special tokens.
    parts = [*"abcdestlr AB'19-<|>\n\t", "the ", "'ll", "É", "é", "ẖ", "İ", "Σ", " ", "字", "🙂", "\x1c"]
    parts += ["<|endoftext|>", "<|startoftext|>", "x" * 3000, " " * 100_000]
    docs = documents(spark, ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)])
    docs = docs.unionAll(odd_documents(spark))
    expected = []
    for r in docs.collect():
        tokens = len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
        expected.append((r["doc_id"], len((r["text"] or "").encode()), tokens, tokens > 2048))
    assert sorted(map(tuple, count_tokens(docs, PATH).collect()), key=str) == sorted(expected, key=str)


def test_only_strings_that_stay_whole_take_the_shortcut():
    whole, tokenizer = whole_tokens(PATH), Tokenizer.from_file(PATH)
    assert "the" in whole and "qqzx" not in whole
    words = sorted(w for w in whole if w.isascii() and w.isalpha())
    assert {len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)} == {1}


def test_an_empty_table(spark):
    assert count_tokens(documents(spark, []), PATH).count() == 0
