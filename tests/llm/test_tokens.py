import os
import random

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_documents
from wxlayers.llm.bpe import encode_documents, passage_encoder
from wxlayers.llm.packing import cut_documents, pack_pieces, plan_bins
from wxlayers.llm.tokens import ranked_tokens, token_ids

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Pieces of made-up text that tokenizers treat in different ways.
PARTS = ["The", "ing", " ", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "'s", "é", "é", "́", "12"]
PARTS += ["!?", "<|endoftext|>", "日本", "Σ", "İ", "😀", "​", "ſ", "²", "-"]


def texts_of_parts(count, rng):
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 400))) for _ in range(count)]


def test_round_trip_equals_the_tokenizer(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    docs = documents(spark, texts_of_parts(300, random.Random(5))).unionAll(odd_documents(spark))
    for row in encode_documents(docs.withColumnRenamed("doc_id", "n").selectExpr("text as doc_id", "text"), path).collect():
        ids = whole.encode(row["doc_id"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == whole.decode(ids, skip_special_tokens=False)


def test_passages_are_merged_where_a_join_changes_the_ids():
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encoder = passage_encoder(path)
    parts, lefts, rights, joins = [b"the cat", b"fish swims"], [b"cat"], [b"fish"], [b"catfish"]
    encoder.seams.learn([joins])
    encoder.words.learn([lefts, rights])
    ids = encoder.merged(parts, lefts, rights, joins)
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode("the catfish swims").ids


def test_packed_pieces_rebuild_every_document(spark):
    whole = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    rng = random.Random(6)
    texts = [" ".join(texts_of_parts(rng.choice([1, 1, 3, 20]), rng)) for _ in range(120)]
    docs = documents(spark, texts).unionAll(odd_documents(spark).where("doc_id = 1 or doc_id = 6").selectExpr("doc_id + 1000", "* except (doc_id)"))
    rows = pack_pieces(cut_documents(docs.repartition(3), f"{TOKENIZERS}/byte_bpe_50k.tiktoken")).collect()
    found, bins = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and r["start"] == len(found.setdefault(r["doc_id"], []))
        assert r["piece"] == 0 or r["length"] == 2048
        found[r["doc_id"]] += ids
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        assert found[r["doc_id"]] == [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    total = 0
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        total += end
    assert len(bins) <= total / 2048 + 2


def test_bins_are_as_few_as_possible():
    assert max(b + (last - first + 1) // n for _, first, last, b, n, _ in plan_bins({6: 3, 4: 2, 3: 1, 2: 1}, 10)) == 4
    rng = random.Random(2)
    counts = {length: rng.randint(1, 500) for length in range(1, 2049)}
    plan = plan_bins(counts)
    assert sum(last - first + 1 for _, first, last, *_ in plan) == sum(counts.values())
    used = max(b + (last - first + 1) // n for _, first, last, b, n, _ in plan)
    assert used <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1
    assert plan_bins({}) == []


def test_packing_an_empty_table(spark):
    pieces = cut_documents(documents(spark, []), f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    assert pack_pieces(pieces).count() == 0


def test_very_long_white_space_is_tokenised():
    whole = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ranked = ranked_tokens(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", 50256)
    for text in ("a" + " " * 1_100_000 + "b c", "\n" * 1_100_000, "x" + " \n" * 60_000 + "y" + "\t" * 100_000):
        assert token_ids(ranked, text).tolist() == whole.encode(text, add_special_tokens=False).ids
