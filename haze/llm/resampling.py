"""Importance resampling of documents towards the word use of a target collection.

Words fall into a fixed number of buckets.  How much more often the target uses a
bucket than the documents do is its gain, and the mean gain of a document's words
is its weight.  Adding Gumbel noise to the weights and keeping the highest sums
draws documents without replacement, in proportion to their weights' exponentials.

The sums are ranked by parallel sorting by regular sampling.  Every locally sorted
run gives evenly spaced keys, which cut the key space into segments.  Segments are
exchanged and merged locally, and the counts of the segments before give exact ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from haze.llm.steps import saved
from haze.llm.wordhash import text_slices

BUCKETS = 10_000
MIN_WORDS, PERCENT, SEED = 20, 10, 2024
#: Keys that every sorted run gives to choose the segments' borders.
RUN_SAMPLES = 64
SEGMENT_ROWS = 500_000

#: A-Z become lower case; other ASCII characters than letters and digits separate words.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[65:91] += 32
WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


def features(data: np.ndarray, offsets: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text, and the text and bucket of each run of 1 to ``run_words`` words."""
    plain = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                             pa.py_buffer(WORD_BYTES[data]))
    parts = pc.split_pattern(plain, " ")
    words, row = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    solid = pc.binary_length(words).to_numpy() > 0
    words, row = words.filter(pa.array(solid)), row[solid]
    rows, buckets = [], []
    for n in range(1, run_words + 1):
        inside = row[n - 1:] == row[:len(row) - n + 1]
        runs = words if n == 1 else pc.binary_join_element_wise(
            *[words.slice(i, len(inside)) for i in range(n)], pa.scalar(" ", words.type)).filter(pa.array(inside))
        coded = runs.dictionary_encode()
        bucket = np.array([zlib.crc32(w.encode()) % BUCKETS for w in coded.dictionary.to_pylist()], np.int64)
        rows.append(row[:len(inside)][inside])
        buckets.append(bucket[coded.indices.to_numpy()])
    return np.bincount(row, minlength=len(offsets) - 1), np.concatenate(rows), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, run_words: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                total += np.bincount(features(data, offsets, run_words)[2], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target to that in the documents, rounded down."""
    s_all, t_all = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, keep: tuple[str, ...], gain: np.ndarray, run_words: int) -> DataFrame:
    """Rows with their number of words and features and their weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                words, row, bucket = features(data, offsets, run_words)
                n = np.bincount(row, minlength=end - begin)
                total = np.zeros(end - begin, np.int64)
                np.add.at(total, row, gain[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch[name].slice(begin, end - begin) for name in ("row", "id")]
                    + [pa.array(x) for x in (words, n, total // np.maximum(n, 1))],
                    ["row", "id", "n_words", "n_features", "weight"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise that depends on the seed and the id only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def sort_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Columns that ascend with the order of the draw: highest score, smallest id (null first), row number."""
    return np.stack([-1 - batch["score"].to_numpy(), pc.fill_null(batch["id"], -2**63).to_numpy(),
                     batch["number"].to_numpy()])


def regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a task's run and give evenly spaced keys of it, each with the rows it stands for."""
    keys = [sort_keys(batch) for batch in batches]
    if sum(k.shape[1] for k in keys):
        run = np.concatenate(keys, axis=1)
        run = run[:, np.lexsort(run[::-1])]
        at = np.unique(np.linspace(0, run.shape[1] - 1, RUN_SAMPLES).astype(np.int64))
        yield pa.RecordBatch.from_arrays([*map(pa.array, run[:, at]), pa.array(np.diff(at, append=run.shape[1]))],
                                         ["a", "b", "c", "n"])


def segments(keys: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many borders are not above each key."""
    both = np.concatenate((borders, keys), axis=1)
    order = np.lexsort(both[::-1])
    below = np.empty(both.shape[1], np.int32)
    below[order] = np.cumsum(order < borders.shape[1])
    return below[borders.shape[1]:]


def ranked(rows: DataFrame, wanted: int, total: int) -> DataFrame:
    """The ``wanted`` first of ``total`` rows by score, id and number, with their ranks from 1."""
    order = ("id", "score", "number")
    samples = sorted(rows.select(*order).mapInArrow(regular_samples, "a long, b long, c long, n long").collect())
    pieces = -(-total // SEGMENT_ROWS) * 16
    passed, borders = 0, []
    for *key, n in samples:
        if passed >= (len(borders) + 1) * total / pieces:
            borders.append(key)
        passed += n
    borders = np.array(borders, np.int64).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("segment", pa.array(segments(sort_keys(batch), borders)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(place, f"{fields}, segment int")
    # Segments behind the last wanted row need no exchange.
    before, starts = 0, []
    for row in placed.groupBy("segment").count().orderBy("segment").collect():
        if before < wanted:
            starts.append((row.segment, before))
        before += row["count"]
    starts = rows.sparkSession.createDataFrame(starts, "segment int, before long")
    merged = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_first("id"), "number")
    return (placed.join(F.broadcast(starts), "segment")
            .withColumn("rank", F.col("before") + F.row_number().over(merged)).where(F.col("rank") <= wanted))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             run_words: int = 1, seed: int = SEED, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Draw ``percent`` of the documents so that their words resemble those of ``target``.

    Only documents with ``min_words`` words or more can be drawn.  Returns for every
    document the columns ``keep``, ``n_features``, ``weight``, ``score`` and ``rank``
    (1 for the highest score, ties to the smaller id; null if not drawn).  Null and
    blank texts have no features and weight 0.  Repeated rows can each be drawn; null
    ids share their noise and come first in a tie.  Without a target text all words
    count by their rarity; an empty table of documents gives an empty result.
    """
    gain = gains(bucket_counts(docs, run_words), bucket_counts(target, run_words))
    rows = weighed(docs, keep, gain, run_words).withColumns(
        {"score": F.col("weight") + gumbel(F.col("id"), seed), "number": F.monotonically_increasing_id()})
    rows = saved(rows, "weighed-documents")
    able = F.col("n_words") >= min_words
    total = rows.where(able).count()
    out = lambda df, rank: df.select("row.*", "n_features", "weight", "score", rank.alias("rank"))
    wanted = percent * total // 100
    if not wanted:
        return out(rows, F.lit(None).cast("long"))
    drawn = saved(ranked(rows.where(able).select("id", "score", "number"), wanted, total).select("number", "rank"), "ranks")
    return out(rows.join(drawn, "number", "left"), F.col("rank"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn towards the word use of the benchmark texts, with their ranks."""
    return resample(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
