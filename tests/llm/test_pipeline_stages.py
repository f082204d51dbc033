"""Every stage of the corpus pipeline on odd rows: nulls, repeats, blanks, clashing columns, empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from haze.session import scratch_path

CLASHES = ["kept", "n_words", "score", "component_id", "n_removed", "document", "row", "own_id", "shard"]


@pytest.fixture(scope="module")
def folder(spark):
    """Invented texts; symbols mark those of low quality."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=rng.randint(80, 200))
        rows.append((i, " ".join(text if i % 5 else [w + "#$" for w in text]), int(i % 5 > 0)))
    rows += [(500, rows[1][1] + " more", 1), (501, "", 0), (502, None, 0), (None, rows[2][1], None), rows[3]]
    path = scratch_path(spark, "stages")
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    made.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]).write.parquet(f"{path}/labels.parquet")
    made.select("doc_id", "text", F.char_length("text").cast("int").alias("n_chars"),
                *[F.lit("x").alias(c) for c in CLASHES]).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_rows_and_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    if name == "packing":
        assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        return
    assert found.columns == docs.columns and found.dtypes == docs.dtypes
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    good = {i for i in range(200) if i % 5}
    if name in ("quality rules", "quality classifier"):
        assert len(ids & good) > 0.9 * len(good) and len(ids - good - {500, None}) <= 4
    elif name == "near copies":
        assert 500 not in ids and good <= ids and found.where("doc_id = 3").count() == 1
    else:
        assert found.count() == docs.count() and found.where("doc_id = 500").first().text == "more"
        assert found.where("n_chars <> char_length(text)").count() == 0
    assert stage(spark, docs.limit(0), folder).count() == 0
