"""Clean and pack a document collection for training, in five durable stages.

Each stage is a function of the session, the documents so far and the folder of
the tables.  ``run`` writes every stage's result before the next one reads it, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from haze.llm.ngram_join import ngram_components
from haze.llm.packing import pack_documents, read_tokenizer
from haze.llm.quality_model import THRESHOLD, QualityModel
from haze.llm.quality_rules import QualityRules
from haze.llm.steps import saved
from haze.llm.substring_dedup import remove_repeated_passages


def held(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, ``document``, so that no column's name can clash with a step's own."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")


def follow_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents within the limits and not unusual in their statistics.

    Null and blank texts are too short and go.  Repeated rows share their verdict, and an
    empty table stays empty.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return QualityRules.fit(docs, labels).apply(held(docs), ("document",)).where("kept").select("document.*")


def score_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier takes for good.

    Null texts count as empty.  Repeated rows share their score, and an empty table stays empty.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = QualityModel.fit(docs, labels).apply(held(docs), ("document",))
    return scored.where(F.col("score") >= THRESHOLD).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Null and blank texts are copies of nothing.  Of repeated rows one stays, and an empty
    table stays empty.
    """
    grouped = ngram_components(held(docs).select("*", F.col("doc_id").alias("own")), keep=("document", "own"))
    return grouped.where(F.col("own").eqNullSafe(F.col("component_id"))).select("document.*").dropDuplicates(
        ["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    Null texts stay null or become empty, repeated rows lose the same passages, and an empty
    table stays empty.
    """
    cut = remove_repeated_passages(held(docs), keep=("document",))
    row = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(row.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents in full token windows."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", score_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
