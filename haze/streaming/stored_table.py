"""A stored table whose parts are replaced in place.

Rows lie in folders by part, one folder for each time a part was written.  A manifest
names the folders that make up the table.  A change writes the touched parts to new
folders and then a new manifest, as one file.  Readers take the newest manifest, so they
see the table before or after a change but never half of one, and the files of other
parts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
MANIFEST = "part string, written int, version int"


class StoredTable:
    """A table under ``root``.  One writer at a time; readers need no lock."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def manifest(self) -> dict[str, int]:
        """For each part the version that wrote it; one row a part, however many rows the table has."""
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest").collect()
        newest = max(r.version for r in rows)
        return {r.part: r.written for r in rows if r.version == newest and r.part is not None}

    def version(self) -> int:
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest").agg(F.max("version")).first()[0]

    def folder(self, part: str, written: int) -> str:
        return f"{self.root}/parts/v{written}/{PART}={part}"

    def write(self, rows: DataFrame, version: int) -> list[str]:
        """Write the rows, which have a column ``_part``, and return their parts; large parts become several files."""
        path = f"{self.root}/parts/v{version}"
        rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(path)
        return [r[0] for r in self.spark.read.schema(rows.schema).parquet(path).select(PART).distinct().collect()]

    def publish(self, parts: dict[str, int], version: int) -> None:
        # A version without any part still needs a row to be found by.
        rows = [(part, written, version) for part, written in parts.items()] or [(None, None, version)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def create(self, rows: DataFrame) -> None:
        """Store the first version of the table."""
        self.publish({part: 0 for part in self.write(rows, 0)}, 0)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts, without the part column."""
        found = self.manifest()
        folders = [self.folder(p, v) for p, v in found.items() if parts is None or p in parts]
        schema = self.spark.read.parquet(self.folder(*next(iter(found.items())))).schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, touched: list[str]) -> None:
        """Make ``rows`` the whole content of the touched parts."""
        version = self.version() + 1
        kept = {p: v for p, v in self.manifest().items() if p not in touched}
        self.publish(kept | {part: version for part in self.write(rows, version)}, version)
