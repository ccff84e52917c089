"""The operators applied to stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlayers.llm import bpe, counting, dedup, fertility, langid, packing, pii, sharding, similar, toxicity, urls
from wxlayers.llm.sampling import id_remainder
from wxlayers.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    """A public tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts and a digest of the personal data found by fixed patterns, and all spans found."""
    found = pii.find_personal_data(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(base) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.FIXED],
        F.sha2(pii.spelled(base), 256).alias("base_sha256"),
        pii.spelled(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    found = langid.identify(docs, langid.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def vocabulary_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are long, varied and ordinary enough for a public vocabulary."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return fertility.fertility_filter(docs, vocabulary_file("piece_bpe_32k.model"), labels)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    docs = read_table(spark, tables, "documents")
    pieces = packing.cut_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document among eight, and its shard among nine."""
    placed = sharding.shard_rows(read_table(spark, tables, "documents"))
    return placed.withColumn("law", F.lit("key"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar.similar_groups(read_table(spark, tables, "documents"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return dedup.exact_duplicates(read_table(spark, tables, "documents"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge_urls(read_table(spark, tables, "pages"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, tables, "documents")
    coded = bpe.encode_documents(docs, vocabulary_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds a context of 2048 tokens."""
    return counting.count_tokens(read_table(spark, tables, "documents"), vocabulary_file("word_bpe_49k.json"))
