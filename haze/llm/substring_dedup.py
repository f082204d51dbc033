"""Removal of long word sequences that occur more than once in a collection.

A sparse De Bruijn graph over words finds them.  Its nodes are short k-mers,
chosen in every text by the smallest hash among neighbours, so that two equal
windows hold the same nodes.  Its edges are the words between nodes, with the
windows that start there.  Joins mark nodes and edges that occur repeatedly;
consecutive repeated edges compact into one long repeated span, without a
look at its single windows.  Only where paths branch or end are the windows
themselves hashed and compared, under their source coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from haze.llm.steps import saved
from haze.llm.wordhash import SECOND, Spans, Words, lists, text_slices

WINDOW_WORDS = 35
NODE_WORDS = 12


def sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling the reach."""
    reach = 1
    while reach < width and len(values):
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


class Graph:
    """Nodes and edges of the texts in one slice.

    ``node`` holds word positions; edge i holds the windows that start after
    node i - 1 and not after node i, from ``low[i]`` to ``high[i]``.
    """

    def __init__(self, words: Words, window: int, node_words: int):
        self.words, self.window, self.reach = words, window, window - node_words + 1
        at, grams = words.grams(node_words)
        value = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
        value[at] = grams
        starts = np.arange(max(0, len(words.hash) - window + 1))
        inside = words.row[starts] == words.row[starts + window - 1]
        self.starts = starts[inside]
        self.value = value
        self.least = sliding(value, self.reach, np.minimum)[:len(starts)]
        least = np.zeros(len(words.hash) + self.reach - 1, np.uint64)
        if len(starts):
            least[self.reach - 1:self.reach - 1 + len(starts)] = np.where(inside, self.least, 0)
        largest = sliding(least, self.reach, np.maximum) if len(value) else value
        self.node = np.flatnonzero(largest[:len(value)] == value) if len(starts) else starts
        self.node = self.node[value[self.node] != np.iinfo(np.uint64).max]
        self.node_hash = value[self.node]
        row = words.row[self.node]
        self.first = np.searchsorted(row, np.arange(len(words.first)))
        self.low = words.first[row]
        follows = np.flatnonzero(row[1:] == row[:-1]) + 1
        self.low[follows] = self.node[follows - 1] + 1
        self.high = np.minimum(self.node, words.first[row + 1] - window)
        filled = self.high >= self.low
        self.edge_hash = np.zeros(len(self.node), np.uint64)
        self.edge_hash[filled] = Spans(words.hash)(self.low[filled], self.high[filled] + window)

    def windows_of(self, edges: np.ndarray) -> np.ndarray:
        """Whether a window that belongs to one of ``edges`` starts at each word."""
        edges = edges[self.high[edges] >= self.low[edges]]
        change = np.zeros(len(self.words.hash) + 1, np.int32)
        np.add.at(change, self.low[edges], 1)
        np.add.at(change, self.high[edges] + 1, -1)
        return np.cumsum(change[:-1]) > 0

    def known(self, repeated_nodes: np.ndarray) -> np.ndarray:
        """Whether the node that the window at each word chose occurs repeatedly.

        Equal windows choose equal nodes; their other nodes may depend on words outside.
        """
        value = np.full(len(self.value), np.iinfo(np.uint64).max, np.uint64)
        value[self.node[repeated_nodes]] = self.node_hash[repeated_nodes]
        good = np.zeros(len(value), bool)
        good[self.starts] = sliding(value, self.reach, np.minimum)[self.starts] == self.least[self.starts]
        return good


def marked(column: pa.Array, begin: int, end: int, first: np.ndarray) -> np.ndarray:
    """Positions within a slice from per-text lists of positions."""
    part = column.slice(begin, end - begin)
    counts = np.array([0 if x is None else x for x in part.value_lengths().to_pylist()], np.int64)
    return part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(first[:end - begin], counts)


def graph_rows(window: int, node_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                graph = Graph(Words(data, offsets), window, node_words)
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].slice(begin, end - begin),
                     lists(graph.node_hash.view(np.int64), graph.first, pa.int64()),
                     lists(graph.edge_hash.view(np.int64), graph.first, pa.int64())],
                    ["row_key", "node", "edge"])
    return run


def branch_windows(window: int, node_words: int) -> Callable:
    """Hashes of windows that no repeated edge settles, and those of one source of each repeated edge."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                graph = Graph(words, window, node_words)
                nodes, edges, sources = (marked(batch[name], begin, end, graph.first)
                                         for name in ("nodes", "edges", "sources"))
                unsettled = graph.known(nodes) & ~graph.windows_of(edges)
                at = np.flatnonzero(unsettled | graph.windows_of(sources))
                row = words.row[at]
                keys = batch["row_key"].to_numpy(zero_copy_only=False)[begin:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row]), pa.array((at - words.first[row]).astype(np.int32)),
                     pa.array(Spans(words.hash)(at, at + window).view(np.int64)),
                     pa.array(Spans(words.hash, SECOND)(at, at + window).view(np.int64).astype(np.int32)),
                     pa.array(unsettled[at])],
                    ["row_key", "start", "hash", "check", "unsettled"])
    return run


def cut(window: int, node_words: int) -> Callable:
    """Texts without the words of repeated windows; other bytes stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                graph = Graph(words, window, node_words)
                starts = graph.windows_of(marked(batch["edges"], begin, end, graph.first))
                starts[marked(batch["starts"], begin, end, words.first)] = True
                change = np.zeros(len(starts) + window + 1, np.int32)
                at = np.flatnonzero(starts)
                change[at] += 1
                change[at + window] -= 1
                removed = np.cumsum(change)[:len(starts)] > 0
                # A removed word goes with the space up to the next word of its text.
                until = np.append(words.start[1:], len(data))
                until = np.minimum(until, offsets[words.row + 1])
                edits = np.zeros(len(data) + 1, np.int32)
                edits[words.start[removed]] += 1
                np.add.at(edits, until[removed], -1)
                keep = np.cumsum(edits[:-1]) == 0
                lengths = np.concatenate(([0], np.cumsum(keep)))[offsets]
                texts = pa.LargeStringArray.from_buffers(
                    end - begin, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[keep].tobytes()))
                counts = np.concatenate(([0], np.cumsum(removed)))[words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(begin, end - begin), texts.cast(pa.string()),
                     pa.array(np.diff(words.first)), pa.array(np.diff(counts))],
                    ["row", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, node_words: int = NODE_WORDS,
                             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every word that a repeated window of ``window`` words covers.

    Words are runs of characters other than ASCII white space.  A window counts
    as repeated if its words also start anywhere else, in the same text or in
    another one; all its occurrences go.  Windows are judged on the input.

    ``docs`` needs ``doc_id`` and ``text``.  Returns the columns ``keep``, the
    remaining ``text``, ``n_words`` of the input and ``n_removed``.  A null text
    counts as empty and an empty table gives an empty one.  Repeated rows repeat
    each other's windows.  Other columns of the input have no effect.
    """
    rows = docs.select(F.struct(*keep).alias("row"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = rows.select("row_key", "text")
    graph = saved(texts.mapInArrow(graph_rows(window, node_words),
                                   "row_key long, node array<long>, edge array<long>"), "word-graph")
    nodes = saved(graph.select(F.explode("node").alias("node")).groupBy("node").count()
                  .where("count > 1").select("node"), "repeated-nodes")
    visits = saved(graph.select("row_key", F.posexplode(F.arrays_zip("node", "edge")).alias("at", "part"))
                   .select("row_key", "at", F.col("part.node").alias("node"), F.col("part.edge").alias("edge"))
                   .join(nodes, "node", "left_semi").select("row_key", "at", "edge"), "repeated-visits")
    edges = saved(visits.where("edge <> 0").groupBy("edge")
                  .agg(F.count("*").alias("n"), F.min(F.struct("row_key", "at")).alias("source"))
                  .where("n > 1").select("edge", "source"), "repeated-edges")
    is_source = F.col("source") == F.struct("row_key", "at")
    paths = saved(visits.join(edges, "edge", "left").groupBy("row_key").agg(
        F.collect_set("at").alias("nodes"),
        F.collect_set(F.when(F.col("source").isNotNull(), F.col("at"))).alias("edges"),
        F.collect_set(F.when(is_source, F.col("at"))).alias("sources")), "repeated-paths")
    windows = saved(texts.join(paths, "row_key").mapInArrow(
        branch_windows(window, node_words),
        "row_key long, start int, hash long, check int, unsettled boolean"), "branch-windows")
    repeated = saved(windows.groupBy("hash", "check").agg(F.count("*").alias("n"), F.max("unsettled").alias("open"))
                     .where("n > 1 and open").select("hash", "check"), "repeated-windows")
    starts = (windows.where("unsettled").join(repeated, ["hash", "check"], "left_semi")
              .groupBy("row_key").agg(F.collect_set("start").alias("starts")))
    spans = saved(paths.select("row_key", "edges").join(starts, "row_key", "left"), "repeated-spans")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.join(spans, "row_key", "left").mapInArrow(
        cut(window, node_words), f"row {kind}, text string, n_words long, n_removed long").select(
        "row.*", "text", "n_words", "n_removed")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size, number of removed words and a digest of the words that stay."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
