"""Byte-pair encoding of whole texts with a given vocabulary, and decoding back.

White space always ends a token, so texts are encoded piece by piece and each
distinct piece mostly only once a process.  Long unsplit pieces form a tree: leaves are
encoded in one parallel batch, then neighbours are joined by re-encoding a
growing window around the seam until it agrees with both sides.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

LEAF_CHARS = 256
#: Pieces that a process remembers before it starts anew.
REMEMBERED = 150_000


class TreeEncoder:
    """Encodes one unsplit word by halves.

    A row of tokens encodes its text exactly if every pair of neighbours is what
    their joined text encodes to; the seams are checked for that.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        self.last = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.suffix or None))

    def spell(self, parts: list[str], ends: bool) -> list[str]:
        """Tokens of the joined text of ``parts``; ``ends``: it is the end of the word."""
        text = "".join(parts)
        if ends and self.suffix:
            text = text.removesuffix(self.suffix)
        return (self.last if ends else self.inner).encode(text).tokens

    def join(self, left: list[str], right: list[str], ends: bool) -> list[str]:
        reach = 1
        while True:
            a, b = left[-reach:], right[:reach]
            whole = reach >= len(right)
            middle = self.spell(a + b, ends and whole)
            kept_left, kept_right = left[:len(left) - len(a)], right[len(b):]
            agrees = lambda x, y, end: self.spell([x, y], end) == [x, y]
            if ((not kept_left or agrees(kept_left[-1], middle[0], ends and whole and len(middle) == 1))
                    and (not kept_right or agrees(middle[-1], kept_right[0], ends and len(kept_right) == 1))):
                return kept_left + middle + kept_right
            reach *= 2

    def encode(self, word: str) -> list[str]:
        leaves = [word[i:i + LEAF_CHARS] for i in range(0, len(word), LEAF_CHARS)]
        rows = [x.tokens for x in self.inner.encode_batch(leaves[:-1])] + [self.last.encode(leaves[-1]).tokens]
        while len(rows) > 1:
            pairs = [rows[i:i + 2] for i in range(0, len(rows), 2)]
            rows = [self.join(*pair, ends=i == len(pairs) - 1) if len(pair) == 2 else pair[0]
                    for i, pair in enumerate(pairs)]
        return rows[0]


class Pieces:
    """Ids and tokens, both joined by spaces, of every piece of text seen so far."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        self.tokenizer = Tokenizer.from_str(spec_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tree = TreeEncoder(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        letters = [chr(i) for i in range(256) if chr(i).isalpha()]
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): spelled.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.simple = re.compile("[" + "".join(letters) + "]+")
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.numbers = [str(i) for i in range(len(self.names))]
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}

    def encode(self, piece: str) -> list[int]:
        """Ids of one piece, by the tree for its long words."""
        if len(piece) <= LEAF_CHARS or self.special.search(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        plain = self.tokenizer.normalizer.normalize_str(piece)
        vocab = self.tree.inner.token_to_id
        return [vocab(token) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
                for token in (self.tree.encode(word) if len(word) > LEAF_CHARS else self.tree.last.encode(word).tokens)]

    def learn(self, pieces: set[str]) -> None:
        """Encode the new ones among ``pieces``.

        Short words of Latin letters need neither normalization nor splitting, and
        stops and commas after them are tokens of their own.
        """
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.tokens.clear()
        new = [p for p in pieces if p not in self.ids]
        stems = {p: p.rstrip(".,") for p in new}
        simple = [w for w in {*stems.values()} if len(w) <= LEAF_CHARS and self.simple.fullmatch(w)]
        found = self.tree.last.encode_batch_fast([w.translate(self.letters) for w in simple])
        words = dict(zip(simple, (x.ids for x in found)))
        names, numbers = self.names, self.numbers
        ends: dict[str, list[int]] = {"": []}
        for piece, stem in stems.items():
            if stem in words:
                end = piece[len(stem):]
                if end not in ends:
                    ends[end] = self.encode(end)
                ids = words[stem] + ends[end]
            else:
                ids = self.encode(piece)
            self.ids[piece] = " ".join([numbers[i] for i in ids])
            self.tokens[piece] = " ".join([names[i] for i in ids])


@lru_cache(maxsize=1)
def known_pieces(spec_text: str) -> Pieces:
    """The pieces of this process for a tokenizer: built once, since every task would leave some of its memory behind."""
    return Pieces(spec_text)


def spaced(pieces: list[str], names: dict[str, str]) -> str:
    """The names of ``pieces`` joined by single spaces; pieces without tokens leave none."""
    text = " ".join(map(names.__getitem__, pieces))
    return " ".join(text.split()) if "  " in text or text[:1] == " " or text[-1:] == " " else text


def encode_decode(docs: DataFrame, tokenizer_json: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``tokenizer_json`` is the JSON text of a word-level BPE tokenizer that drops
    white space and has no decoder, so that decoding joins tokens by spaces.
    Returns the columns ``keep``, ``n_tokens``, ``ids`` (decimal, joined by spaces)
    and ``decoded``.  A null text counts as empty and gives no ids; repeated rows
    give equal results and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_pieces(tokenizer_json)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [(t or "").replace("\n", " ").split(" ") for t in part["text"].to_pylist()]
                known.learn(set().union(*texts))
                ids = [spaced(pieces, known.ids) for pieces in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()),
                     pa.array(ids, pa.string()),
                     pa.array([spaced(pieces, known.tokens) for pieces in texts], pa.string())],
                    ["row", "n_tokens", "ids", "decoded"])

    kept = F.struct(*keep).alias("row")
    kind = docs.select(kept).schema["row"].dataType.simpleString()
    out = docs.select(kept, "text").mapInArrow(run, f"row {kind}, n_tokens long, ids string, decoded string")
    return out.select("row.*", "n_tokens", "ids", "decoded")


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        out = encode_decode(spark.read.parquet(f"{base_dir}/documents.parquet"), file.read())
    return out.select("doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
