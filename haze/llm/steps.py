"""Durable intermediate tables for jobs of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haze.session import scratch_path

#: Shuffle files go once a step is written, and whole texts reach Python in small batches: a batch is held
#: several times, by Spark and by Python, for every task that runs.
#: Tables are packed tightly, because those of several steps lie on disk at once.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def saved(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then depend on files that every executor sees, not on the
    shuffle files of executors that may be gone.  The step's own shuffle files
    are freed as soon as the table is written.  Each value of the columns ``folders``,
    which stand last, gets a folder of its own.
    """
    spark = df.sparkSession
    path = f"{scratch_path(spark, purpose)}/table"
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path, partitionBy=list(folders) or None)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
