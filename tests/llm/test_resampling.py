"""Importance resampling against plain Python, on invented texts with odd rows among them."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from haze.llm import resampling
from haze.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def buckets(text, run_words):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                        for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]


def expected_draw(docs, target, run_words, percent=10, min_words=20, seed=2024):
    all_docs = [buckets(text, run_words) for _, text, *_ in docs]
    s, t = collections.Counter(b for _, d in all_docs for b in d), collections.Counter(
        b for _, text in target for b in buckets(text, run_words)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for (doc_id, *_), (n_words, found) in zip(docs, all_docs):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, weight + noise, n_words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return collections.Counter((*r[:4], ranks.get(id(r))) for r in rows)


def made_rows():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeÉ漢XYZ0-_", k=rng.randint(1, 6))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([3, 19, 20, 25, 80, 400]))) for i in range(400)]
    docs += [docs[5]] * 60 + [(None, docs[9][1])] * 40 + [(900, None), (901, ""), (902, " \n\t"), (903, " " * 30)]
    return docs, [(i, text(30)) for i in range(20)] + [(50, None)]


@pytest.mark.parametrize("run_words, segment_rows", [(1, 500_000), (2, 200)])
def test_draw_matches_plain_python(spark, monkeypatch, run_words, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    docs, target = made_rows()
    found = resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                     spark.createDataFrame(target, "item_id long, text string"), run_words=run_words)
    assert collections.Counter(map(tuple, found.collect())) == expected_draw(docs, target, run_words)


def test_clashing_columns_and_empty_tables(spark):
    docs, target = made_rows()
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        {"score": F.lit("x"), "id": F.lit(1), "number": F.lit(2), "row": F.lit(3)})
    target = spark.createDataFrame(target, "item_id long, text string")
    found = resample(docs, target, keep=tuple(docs.columns))
    assert found.count() == docs.count() and found.columns[:6] == docs.columns
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).where("rank is not null").count() > 0
