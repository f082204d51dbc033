"""Byte-level encoding against the tiktoken library, on invented texts with odd characters."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from haze.llm.byte_bpe import PATTERN, encode_decode_bytes, encoder_of

PARTS = ["a", "b", "th", "e", " ", "  ", "\n", "\t", " \n", "'s", "é", "漢", "0", "12", ".", "!!", " ", "　",
         "😀", "\x1c", "\x00", "\x85", "ing", "́", "İ"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def library(rank_lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    long = ["".join(rng.choices("abcdefgh", k=n)) for n in (63, 64, 65, 5000)]
    return texts + long + ["ab" * 3000, "漢字" * 300, " " * 3000, "a" * 3001, " ", " a", "a ", "a  ", "<|endoftext|>"]


def test_ids_equal_the_library(ranks):
    texts, other = made_texts(), library(ranks)
    encoder = encoder_of(ranks, PATTERN)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), repr(text)
        assert encoder.decode(ids).decode() == text


def test_rows_keep_their_columns(spark, ranks):
    rows = [(1, None, "x", 7), (2, "", "y", None), (3, "one two", None, 1), (3, "one two", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens long")
    found = encode_decode_bytes(docs, ranks, keep=("doc_id", "ids", "n_tokens")).toDF(
        "doc_id", "kept", "old", "n", "codes", "decoded").collect()
    assert [(r.doc_id, r.old, r.kept, r.decoded.decode()) for r in found] == [(i, n, k, t or "") for i, t, k, n in rows]
    assert found[0].n == 0 and found[2].codes == found[3].codes and found[2].n * 4 == len(found[2].codes)
    assert encode_decode_bytes(docs.limit(0), ranks).count() == 0
