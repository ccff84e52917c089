"""A pipeline that cleans documents and packs them for training, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlayers.llm import dedup, packing, pii, similar, toxicity
from wxlayers.llm.queries import vocabulary_file
from wxlayers.llm.storage import stored, with_row_key
from wxlayers.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, tables, "labels"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    return toxicity.score_texts(rows, model, "row").where("score < 0.5").select("row.*")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not among those ``dropped``; only rows that may be are shuffled to find out."""
    keys = dropped.withColumnRenamed("dropped", "key")
    likely = similar.likely_among(docs, keys, "key")
    kept = likely.join(dropped, likely["key"] == dropped["dropped"], "left_anti")
    return similar.likely_among(docs, keys, "key", "left_anti").unionAll(kept).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    rows = with_row_key(docs)
    found = dedup.exact_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    return _without(rows, stored(found.where("not kept").select(F.col("doc_id").alias("dropped")), "copies"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest ``doc_id``."""
    rows = with_row_key(docs)
    found = similar.similar_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), words=5, percent=80)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
    return _without(rows, stored(later, "near-copies"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
