"""Score text quality with supervised subword embeddings.

Each word is described by hashes of itself and of its character n-grams.
Every hash has a learned vector; a document is the average of its vectors,
and a softmax over two classes reads its quality from that. The model is
fitted on a bounded sample of labelled texts by stochastic gradient
descent and then scores every text of the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, fold, labelled_texts, text_or_empty

BUCKETS = 1 << 17
DIMENSIONS = 16
#: Labelled texts used for fitting, and all their characters together: a bound on the driver's memory.
TRAINING_TEXTS = 5000
TRAINING_CHARACTERS = 60_000_000
EPOCHS = 4
RATE = 1.0
#: A worker forgets its words when it holds this many.
CACHED_WORDS = 300_000
#: The one feature that all pairs of a word and its own repetition share.
REPETITION = 0
REPETITION_WEIGHT = 8


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole words and of their character n-grams of 2 to 4 bytes, borders marked; and whose they are."""
    raw = [word.encode("utf-8", "surrogatepass") for word in words]
    lengths = np.array([len(word) + 2 for word in raw], np.int64)
    buffer = b"<" + b"><".join(raw) + b">\0\0\0"
    codes = np.ndarray((lengths.sum(),), "<u4", buffer, strides=(1,))
    owner = np.repeat(np.arange(len(raw)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    hashes, owners = [np.array([zlib.crc32(word) for word in raw], np.uint32)], [np.arange(len(raw))]
    for n in (2, 3, 4):
        inside = left >= n
        hashes.append((codes[inside] & np.uint32((1 << 8 * n) - 1)) * np.uint32(2654435761) ^ np.uint32(n * 0x3C6EF372))
        owners.append(owner[inside])
    mixed = np.concatenate(hashes)
    mixed ^= mixed >> np.uint32(15)
    return 1 + (mixed % np.uint32(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their shares, which add up to one."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    times = Counter(words)
    features, owners = word_features(list(times))
    repeated = REPETITION_WEIGHT * sum(map(eq, words, words[1:]))
    distinct, at = np.unique(np.append(features, REPETITION), return_inverse=True)
    counts = np.bincount(at, np.append(np.fromiter(times.values(), float)[owners], repeated))
    return distinct, (counts / counts.sum()).astype(np.float32)


def fit(samples: list[tuple[str, int]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn the vectors and the softmax; returns each feature's pull towards class 1 and the bias.

    A document's vector is an average, so the softmax reads it as the
    average of what its features say alone.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    described = [(*text_features(text), label) for text, label in samples]
    total, step = max(1, EPOCHS * len(described)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(described)):
            features, shares, label = described[i]
            rate, step = RATE * (1 - step / total), step + 1
            mean = shares @ vectors[features]
            odds = np.exp(mean @ output + bias - (mean @ output + bias).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            vectors[features] -= rate * np.outer(shares * len(shares) ** 0.5, back)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


class Scorer:
    """Scores texts with the learned pulls, remembering each word's sum."""

    def __init__(self, pulls: np.ndarray, bias: float):
        self.pulls, self.bias = pulls, bias
        self.words: dict[str, complex] = {}

    def score(self, text: str) -> float:
        """The probability of class 1; without any words, what the bias says."""
        words = text.split()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if new := list(set(words).difference(self.words)):
            features, owners = word_features(new)
            sums = np.bincount(owners, self.pulls[features]) + 1j * np.bincount(owners)
            self.words.update(zip(new, sums.tolist()))
        repeated = REPETITION_WEIGHT * sum(map(eq, words, words[1:]))
        both = sum(map(self.words.__getitem__, words), complex(repeated * self.pulls[REPETITION], repeated))
        return float(1 / (1 + np.exp(-(both.real / max(1.0, both.imag) + self.bias))))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """Score every whole text; fits only on labels outside the held-out fold.

    Returns one row per row of `docs`: doc_id, held_out, score (0 to 1,
    higher for label 1) and predicted. Null and empty texts get the score of
    a text without features. Repeated rows are scored alike, null IDs are
    not held out, an empty table gives no rows, and without labels every
    score is 0.5. Other columns are ignored.
    """
    spark = docs.sparkSession
    samples = labelled_texts(docs, labels, label, folds, held_out, TRAINING_TEXTS, TRAINING_CHARACTERS)
    shared = spark.sparkContext.broadcast(fit(samples))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value)
        for texts in batches:
            yield pa.array([scorer.score(text.as_py()) for text in texts], pa.float64())

    bound_text_batches(spark)
    held = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    scored = docs.select("doc_id", held.alias("held_out"), score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
