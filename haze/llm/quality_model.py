"""A text quality classifier on averaged subword embeddings.

Words and character n-grams hash to embedding vectors.  A document is the mean
of its vectors, and a softmax over two classes scores it.  Vectors and output
weights are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from haze.llm.samples import labelled_sample
from haze.llm.wordhash import BYTE_VALUES, SPACE, U, Words, mix, text_slices

BUCKETS = 1 << 17
THRESHOLD = 0.3
#: The bucket of a word that repeats the word before it.
REPEATED = 0


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets and texts of all words, repeated words and character n-grams.

    N-grams have three or four bytes of one word, with the space on either side.
    """
    words = Words(data, offsets)
    yield (words.hash % U(BUCKETS)).astype(np.int32), words.row
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    yield np.full(len(again), REPEATED, np.int32), words.row[again]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    space, values = SPACE[data], BYTE_VALUES[data]
    for n in (3, 4):
        if len(data) < n:
            continue
        size = len(data) - n + 1
        total = np.zeros(size, U)
        whole = row[:size] == row[n - 1:]
        for i in range(n):
            total = total * U(0x9E3779B97F4A7C13) + values[i:i + size]
            if 0 < i < n - 1:
                whole &= ~space[i:i + size]
        yield (mix(total[whole]) % U(BUCKETS)).astype(np.int32), row[:size][whole]


class QualityModel:
    """Embeddings folded with the output weights: one number a bucket, whose mean is the log odds."""

    def __init__(self, weight: np.ndarray, bias: float):
        self.weight, self.bias = weight.astype(np.float32), bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, max_rows: int = 3000, dims: int = 8, epochs: int = 4,
            rate: float = 2.0, seed: int = 5) -> "QualityModel":
        """Train on at most ``max_rows`` labelled documents; without labels every score is one half."""
        rows = labelled_sample(docs, labels, "quality", max_rows).toArrow()
        examples = []
        for chunk in rows["text"].chunks:
            for _, _, data, offsets in text_slices(chunk):
                buckets, row = (np.concatenate(x) for x in zip(*features(data, offsets)))
                order = np.argsort(row, kind="stable")
                for part in np.split(buckets[order], np.searchsorted(row[order], np.arange(1, len(offsets) - 1))):
                    ids, counts = np.unique(part, return_counts=True)
                    examples.append((ids, (counts / max(1, len(part))).astype(np.float32)))
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
        output = np.zeros((dims, 2), np.float32)
        bias = np.zeros(2, np.float32)
        classes = rows["label"].to_numpy()
        steps = epochs * len(examples)
        for step, at in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])):
            ids, share = examples[at]
            hidden = share @ vectors[ids]
            odds = np.exp(hidden @ output + bias - np.max(hidden @ output + bias))
            error = odds / odds.sum()
            error[int(classes[at] == 1)] -= 1
            error *= rate * (1 - step / steps)
            back = output @ error
            output -= np.outer(hidden, error)
            bias -= 0.1 * error
            vectors[ids] -= share[:, None] * back
        return cls(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))

    def apply(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` with ``score``, the probability of good quality.

        Only the text counts.  A null or empty text gets the score of no evidence;
        repeated rows get equal scores and an empty table gives an empty one.
        """
        kept = F.struct(*keep).alias("row")
        kind = docs.select(kept).schema["row"].dataType.simpleString()
        return docs.select(kept, "text").mapInArrow(self._scored, f"row {kind}, score double").select("row.*", "score")

    def _scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                total, count = np.zeros(end - begin), np.zeros(end - begin)
                for buckets, row in features(data, offsets):
                    total += np.bincount(row, self.weight[buckets], end - begin)
                    count += np.bincount(row, minlength=end - begin)
                odds = total / np.maximum(count, 1) + self.bias
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(begin, end - begin), pa.array(1 / (1 + np.exp(-odds)))], ["row", "score"])


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return QualityModel.fit(docs, labels.where(~held_out)).apply(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
