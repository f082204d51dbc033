"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``label``; rows without either are left out.
    Returns text and label.  Only the picked ids, whose number is bounded, are
    broadcast, so that other texts never leave their tasks.
    """
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").dropna().join(F.broadcast(picked), "doc_id")
            .select("text", "label").limit(max_rows))
