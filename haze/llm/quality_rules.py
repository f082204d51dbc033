"""Quality rules: plain limits, and isolation forests over rule statistics.

Documents that fail a limit go at once.  The others are judged together: trees
split the statistics at random, and a document that few splits separate from
the rest is unusual.  Labelled documents tell how unusual is too unusual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from haze.llm.steps import saved
from haze.llm.wordhash import BYTE_VALUES, Spans, Words, lists, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LOW_SHARE = 0.01
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Ratios that one forest judges together: among many, a text that is unusual in one alone would not stand out.
GROUPS = [[0, 1, 2], [3], [4], [5], [6]]
N_RATIOS = 7
TREES, TREE_ROWS = 200, 256
SCORE_STEPS = 1 << 16
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within rows: whether each occurs more than once, and whether it occurred before."""
    order = np.lexsort((hashes, rows))
    same = np.zeros(len(rows) + 1, bool)
    same[1:-1] = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    several, before = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    several[order], before[order] = same[1:] | same[:-1], same[:-1]
    return several, before


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts of COUNTS for every text, and the ratios that the forests see.

    These are symbols, characters and repeated words a word, repeated lines a line, capitals
    and marks a character, and the logarithm of the number of words.
    """
    words = Words(data, offsets)
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    letters = (data & 0xC0) != 0x80
    solid = np.zeros(len(data) + 1, np.int32)
    solid[words.start] = 1
    np.add.at(solid, words.end, -1)
    solid = np.cumsum(solid[:-1]) > 0

    begin = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    begin = begin[begin < len(data)]
    end = np.append(begin, len(data))[1:]
    end = np.where((end > begin) & (data[end - 1] == 10), end - 1, end) if len(end) else end
    filled = np.searchsorted(words.start, begin) < np.searchsorted(words.start, end)
    begin, end = begin[filled], end[filled]
    line_row = np.searchsorted(offsets, begin, "right") - 1
    _, seen = repeated(line_row, Spans(BYTE_VALUES[data])(begin, end))

    at, grams = words.grams(3)
    several, _ = repeated(words.row[at], grams)
    cover = np.zeros(len(words.hash) + 3, bool)
    for step in range(3):
        cover[at[several] + step] = True
    n = len(offsets) - 1
    counts = np.stack([np.diff(words.first), per_text(letters & solid), per_text(SYMBOLS[data]),
                       np.bincount(line_row[seen], minlength=n),
                       np.bincount(words.row[cover[:len(words.row)]], minlength=n)], axis=1).astype(np.int64)
    upper = per_text((data >= 65) & (data <= 90))
    marks = per_text((data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 122) & (data < 127))
    size = np.maximum(counts[:, :2], 1)
    lines = np.maximum(np.bincount(line_row, minlength=n), 1)
    ratios = np.stack([counts[:, 2] / size[:, 0], upper / size[:, 1], marks / size[:, 1], counts[:, 3] / lines,
                       counts[:, 4] / size[:, 0], counts[:, 1] / size[:, 0], np.log(size[:, 0])], axis=1)
    return counts, ratios


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def labelled_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and ratios of the documents that pass the plain limits."""
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch["text"]):
            counts, ratios = statistics(data, offsets)
            passed = ~base_failed(counts)
            first = np.arange(passed.sum() + 1) * N_RATIOS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, end - begin).filter(pa.array(passed)),
                 lists(ratios[passed].ravel(), first, pa.float64())], ["doc_id", "ratios"])


def matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_RATIOS)


class IsolationForest:
    """Complete binary trees in arrays: split feature, split value, and the path length at each end."""

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(2, min(sample, len(rows))))))
        size = 2 ** (self.depth + 1)
        self.feature = np.zeros((trees, size), np.int64)
        self.value = np.full((trees, size), np.inf)
        self.length = np.zeros((trees, size))
        for tree in range(trees):
            nodes = [(1, 0, rows[rng.permutation(len(rows))[:sample]])]
            while nodes:
                node, depth, part = nodes.pop()
                spread = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) else []
                if depth == self.depth or not len(spread):
                    self.length[tree, node] = depth + self.rest(len(part))
                    continue
                feature = rng.choice(spread)
                value = rng.uniform(part[:, feature].min(), part[:, feature].max())
                self.feature[tree, node], self.value[tree, node] = feature, value
                left = part[:, feature] <= value
                nodes += [(2 * node, depth + 1, part[left]), (2 * node + 1, depth + 1, part[~left])]
                self.length[tree, node] = -1
        self.usual = self.rest(min(sample, len(rows)))

    @staticmethod
    def rest(n: int) -> float:
        """Mean depth that ``n`` rows would need to be told apart."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is more unusual."""
        total = np.zeros(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                inner = length[node] < 0
                right = rows[np.arange(len(rows)), feature[node]] > value[node]
                node = np.where(inner, 2 * node + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.length) / max(self.usual, 1e-9))

    def steps(self, rows: np.ndarray) -> np.ndarray:
        """Scores as whole numbers up to ``SCORE_STEPS``, so that any number of documents has few different ones."""
        return np.floor(self.scores(rows) * SCORE_STEPS).astype(np.int64)


class QualityRules:
    """Fitted forests, each with its ratios and the highest score that a kept document may have."""

    def __init__(self, forests: list[tuple[list[int], IsolationForest, float]]):
        self.forests = forests

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, good_cost: float = 10) -> "QualityRules":
        """Fit on all labelled documents within the plain limits.

        The limits reject as many low-quality documents as possible, where a rejected
        good one costs ``good_cost`` times as much.  A forest that would reject none with
        profit is left out.  Without labels only the plain limits hold.
        """
        judged = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna().groupBy("doc_id").agg(
            (F.max("label") == 1).alias("good"))
        texts = docs.select("doc_id", "text").dropna()
        kind = texts.schema["doc_id"].dataType.simpleString()
        rows = saved(texts.mapInArrow(labelled_ratios, f"doc_id {kind}, ratios array<double>").join(judged, "doc_id"),
                     "rule-ratios")
        # Every tree sees a few rows of its own, drawn from all documents.  Unusual rows stand apart only
        # while they are few, so low quality is thinned out for the trees.
        drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "ratios")
        good = drawn.where("good").select("ratios").limit(TREES * TREE_ROWS).toArrow()
        low = drawn.where("not good").select("ratios").limit(max(8, int(len(good) * LOW_SHARE))).toArrow()
        seen = np.concatenate([matrix(chunk) for part in (good, low) for chunk in part["ratios"].chunks]
                              or [np.zeros((0, N_RATIOS))])
        if not len(seen):
            return cls([])
        trees = [IsolationForest(seen[:, group], trees=TREES if len(group) > 1 else 50) for group in GROUPS]

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ratios = matrix(batch["ratios"])
                yield pa.RecordBatch.from_arrays(
                    [batch["good"], *[pa.array(forest.steps(ratios[:, group])) for group, forest in zip(GROUPS, trees)]],
                    ["good", *[f"s{i}" for i in range(len(GROUPS))]])

        left = saved(rows.select("good", "ratios").mapInArrow(
            scored, "good boolean, " + ", ".join(f"s{i} long" for i in range(len(GROUPS)))), "rule-scores")
        forests = []
        for i, (group, forest) in enumerate(zip(GROUPS, trees)):
            gains = left.groupBy(f"s{i}").agg(F.sum(F.when(F.col("good"), -good_cost).otherwise(1.0)).alias("gain"))
            found = sorted(map(tuple, gains.collect()), reverse=True)
            total = np.cumsum([gain for _, gain in found])
            if not len(total) or total.max() <= 0:
                continue
            best = int(np.argmax(total))
            below = found[best + 1][0] if best + 1 < len(found) else 0
            forests.append((group, forest, (found[best][0] + below) / 2))
            left = left.where(F.col(f"s{i}") <= forests[-1][2])
        return cls(forests)

    def apply(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """Statistics and verdict for every document, beside the columns ``keep``.

        A null or blank text has no words and fails.  Repeated rows get equal
        verdicts; an empty table gives an empty one.
        """
        kept = F.struct(*keep).alias("row")
        kind = docs.select(kept).schema["row"].dataType.simpleString()
        out = docs.select(kept, "text").mapInArrow(
            self._judged, f"row {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")
        return out.select("row.*", *COUNTS, "base_failed", "kept")

    def _judged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                counts, ratios = statistics(data, offsets)
                failed = base_failed(counts)
                kept = ~failed
                for group, forest, limit in self.forests:
                    kept[kept] = forest.steps(ratios[kept][:, group]) <= limit
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(begin, end - begin), *map(pa.array, counts.T.copy()), pa.array(failed),
                     pa.array(kept)], ["row", *COUNTS, "base_failed", "kept"])


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return QualityRules.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet")).apply(docs)
