"""Taking delivered CSV files into the stored readings, each file once.

The lines arrive as a stream.  Every micro-batch writes folders named by its batch id,
so a batch that is replayed after a stop rewrites its own folders:

- ``lines``: lines that no earlier batch brought;
- ``readings`` and ``quarantine``: the parsed files that these lines belong to;
- ``ledger``: what each of these files brought, written last.

A file whose lines arrive in several batches is parsed again as a whole, and its
newest ledger row says which of its readings count.  Rows of a batch without a ledger
are therefore never seen, and a file delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.session import scratch_path
from haze.sources.csv_drops import parse_csv_lines, quarantine_csv_lines, split_fields, strip_line, unquote
from haze.sources.tables import table_path
from haze.streaming.feed import delta_path, feed_stream, run_stream

LINE = ["file_name", "line_no"]
BAND_NAME = r"^AOD_(\d+)nm$"


def header_bands(lines: DataFrame) -> DataFrame:
    """The wavelengths that each file's header (its line 1) names, ascending."""
    names = F.transform(split_fields(strip_line(F.col("line"))), unquote)
    bands = F.transform(F.filter(names, lambda n: n.rlike(BAND_NAME)),
                        lambda n: F.regexp_extract(n, BAND_NAME, 1).try_cast("int"))
    return lines.where(F.col("line_no") == 1).select("file_name", F.sort_array(bands).alias("bands"))


class CsvIntake:
    """Stored readings, quarantined lines and the ledger under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def stored(self, name: str, before: int | None = None) -> DataFrame:
        """All rows of one table with their ``batch_id``; ``before`` leaves out that batch and later ones."""
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = delta_path(f"{self.root}/{name}", batch_id)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE, "line").dropDuplicates(LINE)
        if batch_id > 0:
            lines = lines.join(self.stored("lines", batch_id), LINE, "left_anti")
        lines = self.write(lines, "lines", batch_id)
        if batch_id > 0:
            earlier = self.stored("lines", batch_id).join(lines.select("file_name").distinct(), "file_name", "left_semi")
            lines = lines.unionByName(earlier.drop("batch_id"))
        loaded = self.write(parse_csv_lines(lines), "readings", batch_id)
        refused = self.write(quarantine_csv_lines(lines), "quarantine", batch_id)
        self.write(self.entries(lines, loaded, refused), "ledger", batch_id)

    @staticmethod
    def entries(lines: DataFrame, loaded: DataFrame, refused: DataFrame) -> DataFrame:
        """One ledger row for each file with a header, counted from what was stored."""
        loads = loaded.groupBy("file_name").agg(F.count("*").alias("n_loaded"), F.min("Date").alias("first_date"),
                                                F.max("Date").alias("last_date"))
        refusals = refused.groupBy("file_name").agg(F.count("*").alias("n_quarantined"))
        count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
        return (header_bands(lines).join(loads, "file_name", "left").join(refusals, "file_name", "left")
                .select("file_name", (count("n_loaded") + count("n_quarantined")).alias("n_lines"),
                        count("n_loaded").alias("n_loaded"), count("n_quarantined").alias("n_quarantined"),
                        "bands", "first_date", "last_date"))

    def run(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Take in everything that has arrived at ``path`` since the last run, then stop."""
        run_stream(feed_stream(self.spark, path, max_files_per_trigger), f"{self.root}/_checkpoint", self.take)

    def newest(self) -> DataFrame:
        return self.stored("ledger").groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))

    def ledger(self) -> DataFrame:
        return self.stored("ledger").join(self.newest(), ["file_name", "batch_id"]).drop("batch_id")

    def readings(self) -> DataFrame:
        """Typed readings of all files taken in."""
        return self.stored("readings").join(self.newest(), ["file_name", "batch_id"], "left_semi").drop("batch_id")

    def quarantine(self) -> DataFrame:
        """Lines that did not load, with the reason."""
        return self.stored("quarantine").join(self.newest(), ["file_name", "batch_id"], "left_semi").drop("batch_id")


def csv_drop_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in all delivered CSV files and return the ledger of what each one brought."""
    intake = CsvIntake(spark, scratch_path(spark, "csv-intake"))
    intake.run(table_path(base_dir, "csv_drops"))
    return intake.ledger()
