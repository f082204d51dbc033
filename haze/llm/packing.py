"""Packing of documents into token sequences of a fixed length with related neighbours.

Documents become token ids once.  Those with a common informative term then move to
one shard.  Each task builds a BM25 index over a shard and fills the window of each seed document with the unused
documents that match it best.  All distinct terms of a document count, also where
only its end is left to be placed.  Term statistics cover all documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tokenizers import Tokenizer

from haze.llm.steps import saved

WINDOW = 1024
SEPARATOR = 0
#: The index of a shard holds about so many tokens.
SHARD_TOKENS = 2_000_000
#: Terms in more than this share of a shard's documents are scored by a matrix product.
COMMON = 0.1
SEEDS_AT_ONCE = 32
K1, B = 1.2, 0.75
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoding(spec_text: str) -> tiktoken.Encoding:
    """The fastest encoder for a byte-level vocabulary, given its tokenizer's JSON text."""
    spec = json.loads(spec_text)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The vocabulary spells bytes as characters: printable ones as themselves, others from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("given", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, spec_text: str, text: str) -> np.ndarray:
    """Ids of a text.  Very long runs of white space exceed the fast encoder's stack, but not the other's."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(Tokenizer.from_str(spec_text).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized(spec_text: str) -> Callable:
    """Ids of every text, with the separator at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(spec_text)
        end = np.array([SEPARATOR], np.uint32).tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                ids = [encode(encoder, spec_text, t or "").tobytes() + end for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(ids, pa.binary())], ["row", "ids"])
    return run


def holders(size: int) -> Callable:
    """How many documents of a task hold each token id, with their number in front."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen = np.zeros(size + 1, bool)
                seen[np.frombuffer(ids.as_buffer(), np.uint32) + 1] = True
                seen[0] = True
                total += seen
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])
    return run


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [np.frombuffer(x, np.int64) for batch in batches for x in batch["counts"].to_pylist()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([np.sum(rows, axis=0).tobytes()])], ["counts"])


def summed(tokens: DataFrame, count: Callable, size: int) -> np.ndarray:
    """The sum of the ``size`` counts that ``count`` gives for each task."""
    rows = (tokens.select("ids").mapInArrow(count, "counts binary").repartition(8)
            .mapInArrow(add_up, "counts binary").collect())
    return np.sum([np.frombuffer(r.counts, np.int64) for r in rows] or [np.zeros(size, np.int64)], axis=0)


class Shard:
    """Parts of documents that wait for a window, and a BM25 index over the whole documents.

    The scores of terms that many documents hold lie in a full matrix, those of others in postings.
    """

    def __init__(self, parts: list[tuple], weight: np.ndarray):
        self.parts, self.free = parts, np.ones(len(parts), bool)
        size = np.array([total for _, _, _, total, _ in parts])
        self.begin = np.cumsum([0] + [len(terms) for *_, (terms, _) in parts])
        self.term = np.concatenate([terms for *_, (terms, _) in parts]).astype(np.int64)
        count = np.concatenate([counts for *_, (_, counts) in parts])
        part = np.repeat(np.arange(len(parts)), np.diff(self.begin))
        score = weight[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[part] / size.mean()))

        common = np.flatnonzero(np.bincount(self.term, minlength=len(weight)) > COMMON * len(parts))
        self.column = np.full(len(weight), -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[self.term] >= 0
        self.matrix = np.zeros((len(common), len(parts)), np.float32)
        self.matrix[self.column[self.term[dense]], part[dense]] = score[dense]
        self.sums: dict[int, np.ndarray] = {}

        order = np.flatnonzero(~dense)
        order = order[np.argsort(self.term[order], kind="stable")]
        self.found, self.score = part[order], score[order]
        self.low = np.searchsorted(self.term[order], np.arange(len(weight) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every part for all distinct terms of the seed's document."""
        if seed not in self.sums:
            # One product serves the seeds that come next.
            seeds = seed + np.flatnonzero(self.free[seed + 1:seed + 1 + 4 * SEEDS_AT_ONCE])[:SEEDS_AT_ONCE - 1] + 1
            seeds = [seed, *seeds.tolist()]
            asked = np.zeros((len(seeds), len(self.matrix)), np.float32)
            for i, at in enumerate(seeds):
                columns = self.column[self.term[self.begin[at]:self.begin[at + 1]]]
                asked[i, columns[columns >= 0]] = 1
            self.sums = dict(zip(seeds, asked @ self.matrix))
        terms = self.term[self.begin[seed]:self.begin[seed + 1]]
        spans = [slice(self.low[t], self.low[t + 1]) for t in terms[self.low[terms] < self.low[terms + 1]]]
        if not spans:
            return self.sums[seed].astype(float)
        return self.sums[seed] + np.bincount(np.concatenate([self.found[s] for s in spans]),
                                             np.concatenate([self.score[s] for s in spans]), len(self.parts))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused parts, best match first; those without a common term follow in their order."""
        score = self.scores(seed)
        score[~self.free] = -1
        while score[at := int(np.argmax(score))] >= 0:
            score[at] = -1
            yield at


def load(total: int, terms: int, window: int) -> int:
    """What a document adds to the size of a shard: its tokens after the last full window, or
    its distinct terms if they are more.  Nothing is left of a document that fills whole windows."""
    return max(total % window, terms) if total % window else 0


def term_ranks(held: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """An order of all terms; the first one in a document is the document's key.

    It is a weighted min-hash: the more terms two documents share, and the rarer these
    are, the likelier is a common key.  Terms of a single document relate it to no other
    and come last.
    """
    draw = np.random.default_rng(7).exponential(size=len(weight)) / np.maximum(weight, 1e-6) ** 2
    ranks = np.empty(len(weight), np.int64)
    ranks[np.lexsort((draw, held < 2))] = np.arange(len(weight))
    return ranks


def keys(ids: list[np.ndarray], ranks: np.ndarray) -> np.ndarray:
    """The rank of every document's key."""
    return np.minimum.reduceat(ranks[np.concatenate(ids)], np.cumsum([0] + [len(x) for x in ids[:-1]]))


def key_loads(ranks: np.ndarray, window: int) -> Callable:
    """The sum of all documents' loads by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ranks), np.int64)
        for batch in batches:
            if batch.num_rows:
                ids = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["ids"]]
                np.add.at(total, keys(ids, ranks), [load(len(x), len(np.unique(x)), window) for x in ids])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])
    return run


def shard_numbers(loads: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The first shard of every key, its number of shards, and the number of all shards.

    Small keys share a shard; one above the limit is divided among several of its own.
    """
    first, several = np.zeros(len(loads), np.int64), np.maximum(1, -(-loads // limit))
    shard, held = 0, 0
    for key in np.flatnonzero(loads):
        if held and held + loads[key] > limit:
            shard, held = shard + 1, 0
        first[key], held = shard, held + loads[key]
        if several[key] > 1:
            shard, held = shard + several[key], 0
    return first, several, int(shard + (held > 0)) or 1


def placed(ranks: np.ndarray, first: np.ndarray, several: np.ndarray) -> Callable:
    """Every document with its shard and its place there, which depend on nothing but its row and tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key = keys([np.frombuffer(x.as_buffer(), np.uint32) for x in batch["ids"]], ranks)
            place = np.array([int.from_bytes(blake2b(repr(row.as_py()).encode("utf-8", "replace") + ids.as_py(),
                                                     digest_size=7).digest(), "big")
                              for row, ids in zip(batch["row"], batch["ids"])], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((first[key] + place % several[key]).astype(np.int32)), pa.array(place), batch["row"],
                 batch["ids"]], ["shard", "place", "row", "ids"])
    return run


def packed(window: int, weight: np.ndarray, limit: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def put(pieces: list[tuple]) -> None:
            """Write one sequence."""
            nonlocal number
            offset = 0
            for row, start, ids, total, _ in pieces:
                out.append((row, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number += 1

        def fill(parts: list[tuple], last: bool) -> list[tuple]:
            """Pack what fills whole windows and return the rest; the last rest is packed too."""
            if not parts:
                return []
            shard = Shard(parts, weight)
            for seed in range(len(parts)):
                if not shard.free[seed]:
                    continue
                shard.free[seed] = False
                chosen, room = [shard.parts[seed]], window - len(shard.parts[seed][2])
                for at in shard.neighbours(seed) if room else ():
                    row, start, ids, total, terms = shard.parts[at]
                    chosen.append((row, start, ids[:room], total, terms))
                    if len(ids) > room:
                        shard.parts[at] = (row, start + room, ids[room:], total, terms)
                    else:
                        shard.free[at] = False
                    room -= min(room, len(ids))
                    if not room:
                        break
                if not room:
                    put(chosen)
                elif not last:
                    return chosen
                else:
                    halves(chosen, window - room)
            return []

        def halves(pieces: list[tuple], left: int) -> None:
            """Sequences whose lengths are powers of two need no padding."""
            while left:
                room = size = 1 << (left.bit_length() - 1)
                chosen = []
                while room:
                    row, start, ids, total, terms = pieces.pop(0)
                    chosen.append((row, start, ids[:room], total, terms))
                    if len(ids) > room:
                        pieces.insert(0, (row, start + room, ids[room:], total, terms))
                    room -= min(room, len(ids))
                put(chosen)
                left -= size

        def written(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            for low in range(0, len(out), 2000):
                columns = list(zip(*out[low:low + 2000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.as_py() for r in columns[0]], kind), *(pa.array(c, pa.int64()) for c in columns[1:3]),
                     pa.array(columns[3], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[4:])],
                    ["row", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            out.clear()

        waiting: list[tuple] = []
        held = 0
        kind = None
        for batch in batches:
            kind = batch["row"].type
            for row, ids in zip(batch["row"], batch["ids"]):
                ids = np.frombuffer(ids.as_py(), np.uint32)
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    put([(row, start, ids[start:start + window], len(ids), None)])
                if whole < len(ids):
                    waiting.append((row, whole, ids[whole:].copy(), len(ids), np.unique(ids, return_counts=True)))
                    held += load(len(ids), len(waiting[-1][4][0]), window)
                # Only very many equal rows make a shard so large.
                if held >= 2 * limit:
                    waiting, held = fill(waiting, last=False), 0
                if len(out) >= 2000:
                    yield from written(kind)
        fill(waiting, last=True)
        if out:
            yield from written(kind)
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW,
                   keep: tuple[str, ...] = ("doc_id",), shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens.

    ``tokenizer_json`` is the JSON text of a byte-level BPE tokenizer.  Every
    document ends with token 0; a null text is that token alone.  Documents are
    cut where a window ends, and every token lies in exactly one piece.  The last
    tokens of a shard form sequences whose lengths are powers of two.

    A window is filled from one shard of about ``shard_tokens`` tokens.  Related documents
    mostly, but not always, share a shard.  The result does not depend on how the
    rows of ``docs`` are divided or ordered.

    Returns a row for every piece: the columns ``keep``, ``start`` in the document,
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Repeated rows are packed each; an empty table
    gives an empty one.
    """
    kept = F.struct(*keep).alias("row")
    kind = docs.select(kept).schema["row"].dataType.simpleString()
    tokens = saved(docs.select(kept, "text").mapInArrow(tokenized(tokenizer_json), f"row {kind}, ids binary"), "tokens")
    spec = json.loads(tokenizer_json)
    size = 1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    total = summed(tokens, holders(size), size + 1)
    weight = np.log1p((total[0] - total[1:] + 0.5) / (total[1:] + 0.5)).astype(np.float32)
    ranks = term_ranks(total[1:], weight)
    first, several, shards = shard_numbers(summed(tokens, key_loads(ranks, window), size), shard_tokens)
    moved = tokens.mapInArrow(placed(ranks, first, several), f"shard int, place long, row {kind}, ids binary")
    moved = moved.repartitionById(shards, "shard").sortWithinPartitions("place").select("row", "ids")
    return moved.mapInArrow(packed(window, weight, shard_tokens), f"row {kind}, start long, length long, ids binary, "
                            "doc_tokens long, sequence_id long, offset long").select(
        "row.*", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def read_tokenizer(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)) as file:
        return file.read()


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    out = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), read_tokenizer())
    return out.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
