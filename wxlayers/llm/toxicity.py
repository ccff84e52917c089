"""Scoring texts for toxicity by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.sampling import sample_per_class
from wxlayers.llm.texts import WordBook, measure_texts, ngram_buckets

BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)
#: Neutral n-grams added to each average, so that a few words alone prove little.
NEUTRAL = 300


def distinct_words(text: str) -> list[bytes]:
    """Lower-cased words, each once however often it is repeated."""
    return list(set(text.lower().encode().split()))


@dataclass
class SubwordModel:
    """The n-gram buckets in use with an embedding each, and a weight vector and bias per class."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """How far each bucket moves the score for class 1 against class 0; unused ones are neutral."""
        scores = np.zeros(BUCKETS, np.float32)
        scores[self.buckets] = self.embeddings @ (self.weights[1] - self.weights[0])
        return scores


def telling_buckets(documents: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """Buckets found in three documents or more whose frequency differs most between the classes."""
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    found = [np.concatenate([[], *(d for d, y in zip(documents, labels, strict=True) if y == k)]) for k in (0, 1)]
    clean, toxic = (np.bincount(f.astype(np.int64), minlength=BUCKETS) for f in found)
    share = (clean + toxic) / sizes.sum()
    spread = np.sqrt(share * (1 - share) * (1 / sizes).sum()) + 1e-9
    difference = np.where(clean + toxic < 3, 0, np.abs(toxic / sizes[1] - clean / sizes[0]) / spread)
    best = np.argsort(-difference, kind="stable")[:most]
    return best[difference[best] > 0]


def fit_subwords(
    documents: list[np.ndarray],
    shares: list[np.ndarray],
    labels: np.ndarray,
    most: int = 1024,
    width: int = 8,
    epochs: int = 30,
) -> SubwordModel:
    """Train embeddings and softmax weights together on documents given as shares of n-gram buckets.

    Adam steps over small batches; both classes weigh the same in the loss.
    """
    rng = np.random.default_rng(0)
    buckets = telling_buckets(documents, labels, most)
    at = np.full(BUCKETS, -1)
    at[buckets] = np.arange(len(buckets))
    x = np.zeros((len(labels), len(buckets)), np.float32)
    for row, found, share in zip(x, documents, shares, strict=True):
        used = at[found] >= 0
        row[at[found[used]]] = share[used]
    parameters = [rng.normal(0, 0.1, (len(buckets), width)), rng.normal(0, 0.5, (2, width)), np.zeros(2)]
    embeddings, weights, bias = parameters
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    class_weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    step = 0
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            vectors = x[batch] @ embeddings
            logits = vectors @ weights.T + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - np.eye(2)[labels[batch]]) * class_weight[labels[batch], None] / len(batch)
            gradients = [x[batch].T @ (error @ weights), error.T @ vectors, error.sum(0)]
            step += 1
            for value, g, m, s in zip(parameters, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                value -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return SubwordModel(buckets, embeddings, weights, bias)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> SubwordModel:
    """Fit the model on about ``per_class`` documents of either label, drawn by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic``.  Spark's driver receives each
    sampled document as shares of n-gram buckets, whose size is bounded.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_per_class(known, "toxic", "doc_id", per_class)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(found: list[str]) -> list:
        ids, shares = [], []
        for text in found:
            numbers = np.array([b for w in distinct_words(text) for b in ngram_buckets(w, SIZES, BUCKETS)], np.int64)
            distinct, counts = np.unique(numbers, return_counts=True)
            ids.append(distinct.astype("<u4").tobytes())
            shares.append((counts / (len(numbers) + NEUTRAL)).astype("<f4").tobytes())
        return [ids, shares]

    fields = T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("shares", T.BinaryType())])
    rows = measure_texts(texts, F.col("toxic"), fields, features).collect()
    rows.sort(key=lambda r: (r["toxic"], r["buckets"]))
    return fit_subwords(
        [np.frombuffer(r["buckets"], "<u4").astype(np.int64) for r in rows],
        [np.frombuffer(r["shares"], "<f4") for r in rows],
        np.array([r["toxic"] for r in rows], np.int64),
    )


def score_texts(docs: DataFrame, model: SubwordModel, keep: str = "doc_id") -> DataFrame:
    """Column ``keep`` of every row with ``score``, the chance that its whole text is toxic.

    Empty and null texts have the score of a text without evidence.
    """
    moves = model.bucket_scores()
    bias = float(model.bias[1] - model.bias[0])

    def encode(words: list[bytes]) -> list[bytes]:
        found = [ngram_buckets(w, SIZES, BUCKETS) for w in words]
        return [np.array([moves[b].sum(), len(b)], "<f4").tobytes() for b in found]

    book = WordBook(encode)

    def measure(texts: list[str]) -> list:
        words = [distinct_words(t) for t in texts]
        book.learn(words)
        sums = [np.frombuffer(book.code(w), "<f4").reshape(-1, 2).sum(0, dtype=float) for w in words]
        return [[float(1 / (1 + np.exp(-np.clip(bias + a / (n + NEUTRAL), -50, 50)))) for a, n in sums]]

    return measure_texts(docs, F.col(keep), T.StructType([T.StructField("score", T.DoubleType())]), measure)
