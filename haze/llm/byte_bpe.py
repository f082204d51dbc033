"""Byte-level byte-pair encoding of whole texts by given ranks, and decoding back.

Every piece of a text keeps a segment tree over its byte positions.  A leaf holds
the rank of the pair that starts there, a node the leftmost smallest rank below
it.  The root names the next merge, which changes three leaves and the nodes
above them.  Short pieces are encoded together, a column of one array each.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

#: How the vocabulary's authors split text: contractions, words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that does not begin a piece, because white space stands on both sides of it.
INNER_SPACE = regex.compile(r"\s (?!\S)")
#: Bytes of the longest pieces that are encoded together.
SHORT = 64
#: Chunks of text that a Python process remembers before it starts anew.
REMEMBERED = 400_000
NEVER = 1 << 40


class Merges:
    """Ranks of all pairs of tokens that merge into a token, in a hash table of arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(len(pairs)).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NEVER, np.int64)
        keys = left << 32 | right
        slots = self.slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = rank[placed]
            keys, rank, slots = keys[~placed], rank[~placed], (slots[~placed] + 1) & (1 << self.bits) - 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the id of the merged token; ``NEVER`` if it does not merge."""
        keys = left << 32 | right
        slots = self.slot(keys)
        found, at = self.keys[slots], np.arange(len(keys))
        out = np.where(found == keys, self.ranks[slots], NEVER)
        at = np.flatnonzero((found != keys) & (found >= 0))
        while len(at):
            slots[at] = (slots[at] + 1) & (1 << self.bits) - 1
            found = self.keys[slots[at]]
            hit = found == keys[at]
            out[at[hit]] = self.ranks[slots[at[hit]]]
            at = at[~hit & (found >= 0)]
        return out

    @functools.cached_property
    def table(self) -> dict[int, int]:
        """The same ranks for single pairs."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.ranks[used].tolist()))


def encode_together(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Ids of short pieces, four bytes each; every piece has a row of each array.

    The bytes stand between two places without a token, so that every token has neighbours.
    """
    n, size = len(pieces), np.array([len(p) for p in pieces])
    width = 1 << int(size.max() + 1).bit_length()
    bits = width.bit_length() - 1
    text = np.frombuffer(b"".join(p.ljust(width - 2, b"\0") for p in pieces), np.uint8).reshape(n, width - 2)
    place = np.arange(width)
    token = np.full((n, width), -1, np.int64)
    token[:, 1:-1] = np.where(place[:-2] < size[:, None], merges.byte[text], -1)
    after, before = np.tile(place + 1, n), np.tile(place - 1, n)
    tree = np.full((n, 2 * width), NEVER << bits, np.int64)
    row, at = np.nonzero(token[:, 1:] >= 0)
    row, at = row[at > 0], at[at > 0]
    tree[row, width + at] = (merges.rank(token[row, at], token[row, at + 1]) << bits) + at
    for level in range(bits - 1, -1, -1):
        nodes = slice(1 << level, 2 << level)
        below = tree[:, 2 << level:4 << level]
        np.minimum(below[:, ::2], below[:, 1::2], out=tree[:, nodes])
    token, tree = token.ravel(), tree.ravel()
    row = np.arange(n)
    while True:
        best = tree[row * 2 * width + 1]
        row = row[best < NEVER << bits]
        if not len(row):
            break
        best = best[best < NEVER << bits]
        first, root = row * width, row * 2 * width
        at, merged = best & width - 1, best >> bits
        gone = after[first + at]
        right, left = after[first + gone], before[first + at]
        token[first + at], token[first + gone] = merged, -1
        after[first + at], before[first + right] = right, at
        tree[root + width + gone] = NEVER << bits
        tree[root + width + at] = (merges.rank(merged, token[first + right]) << bits) + at
        tree[root + width + left] = (merges.rank(token[first + left], merged) << bits) + left
        for node in (width + gone, width + at, width + left):
            for _ in range(bits):
                node = node >> 1
                pair = root + 2 * node
                tree[root + node] = np.minimum(tree[pair], tree[pair + 1])
    kept = token.reshape(n, width) >= 0
    packed, ends = token[kept.ravel()].astype("<u4").tobytes(), (np.cumsum(kept.sum(axis=1)) * 4).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def encode_alone(piece: bytes, merges: Merges) -> bytes:
    """Ids of one long piece, with the same tree in a list."""
    size = len(piece)
    width = 1 << int(size + 1).bit_length()
    bits, ranks, never = width.bit_length() - 1, merges.table, NEVER << width.bit_length() - 1
    token = [-1, *merges.byte[np.frombuffer(piece, np.uint8)].tolist(), -1]
    after, before = list(range(1, size + 3)), list(range(-1, size + 1))
    leaf = lambda p: ((ranks.get(token[p] << 32 | token[after[p]], NEVER) << bits) + p) if token[p] >= 0 else never
    tree = [never] * width + [never, *map(leaf, range(1, size + 1))] + [never] * (width - size - 1)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < never:
        at, merged = tree[1] & width - 1, tree[1] >> bits
        gone = after[at]
        right = after[gone]
        token[at], token[gone], after[at], before[right] = merged, -1, right, at
        for place in (gone, at, before[at]):
            node, value = width + place, leaf(place)
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least
    return np.array([t for t in token if t >= 0], "<u4").tobytes()


class ByteEncoder:
    """Encodes texts and decodes ids with one vocabulary.

    ``ranks`` maps the bytes of every token to its id; all single bytes are tokens.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.merges, self.split = ranks, Merges(ranks), regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct pieces.  A piece that is a token as a whole needs no merges."""
        out = {p: self.ranks[p].to_bytes(4, "little") for p in pieces if p in self.ranks}
        groups: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece not in out:
                if len(piece) <= SHORT:
                    groups.setdefault((len(piece) + 1).bit_length(), []).append(piece)
                else:
                    out[piece] = encode_alone(piece, self.merges)
        for group in groups.values():
            for low in range(0, len(group), 8192):
                part = group[low:low + 8192]
                out.update(zip(part, encode_together(part, self.merges)))
        return out

    def encode_new(self, texts: list[str]) -> list[bytes]:
        found = [[p.encode() for p in self.split.findall(text)] for text in texts]
        ids = self.encode_pieces(list({p for pieces in found for p in pieces}))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, four bytes each.

        A space with a letter or mark on either side begins a piece.  Other texts are
        cut at such spaces, and each chunk is encoded only once.  The first chunk of
        a text, which has no space before it, is known by a space behind it.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        plain = [not INNER_SPACE.search(text) for text in texts]
        chunks = [text.split(" ") if cut else [] for text, cut in zip(texts, plain)]
        for parts in chunks:
            if parts:
                parts[0] += " "
        new = list(set().union(*chunks).difference(self.known))
        self.known.update(zip(new, self.encode_new([c[:-1] if c[-1:] == " " else " " + c for c in new])))
        return [b"".join(map(self.known.__getitem__, parts)) if cut else self.encode_new([text])[0]
                for text, cut, parts in zip(texts, plain, chunks)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(1)
def encoder_of(rank_lines: bytes, pattern: str) -> ByteEncoder:
    """The encoder of a process, which keeps what it has learnt for later tasks."""
    pairs = map(bytes.split, rank_lines.splitlines())
    return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def encode_decode_bytes(docs: DataFrame, rank_lines: bytes, pattern: str = PATTERN,
                        keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``rank_lines`` has a line for each token: its bytes in base64 and its rank, which
    is its id.  ``pattern`` splits a text into pieces that are encoded separately.
    Returns the columns ``keep``, ``n_tokens``, ``ids`` (binary, little-endian unsigned
    32-bit integers) and ``decoded`` (binary).  A null text counts as empty and gives no
    ids; repeated rows give equal results and an empty table gives an empty one.
    Columns of ``keep`` may have any other name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(rank_lines, pattern)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                ids = encoder.encode([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.binary())], ["row", "n_tokens", "ids", "decoded"])

    kept = F.struct(*keep).alias("row")
    kind = docs.select(kept).schema["row"].dataType.simpleString()
    out = docs.select(kept, "text").mapInArrow(run, f"row {kind}, n_tokens long, ids binary, decoded binary")
    return out.select("row.*", "n_tokens", "ids", "decoded")


def byte_token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        out = encode_decode_bytes(spark.read.parquet(f"{base_dir}/documents.parquet"), file.read())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
