"""Shards of bounded size by extendible hashing, with expressions of Spark only.

A directory maps the first bits of a row's hash to a shard.  Every shard starts
as the whole table; one that exceeds its limit splits on the next bit, and only
that one, until all fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from haze.llm.steps import saved

SHARD_BYTES = 32 << 20
BITS, BITS_AT_ONCE = 128, 8


def hash_bits(doc_id: Column) -> Column:
    """The bits that find a document's shard: 64 of its id, then 64 that differ between rows of one id."""
    binary = lambda c: F.lpad(F.conv(F.hex(c), 16, 2), 64, "0")
    return F.concat(binary(F.xxhash64(doc_id)), binary(F.xxhash64(F.monotonically_increasing_id())))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write documents as shards whose texts have at most ``limit`` bytes in UTF-8.

    Every shard is a folder with a file.  Returns the rows of these files: the columns
    ``keep``, ``text``, ``n_bytes``, ``shard`` (the bits of its directory entry as text,
    empty for an undivided table) and ``shard_bytes``.  A document is in the shard whose
    name begins the bits of its id, however the table is partitioned.  Only rows that
    repeat an id, or have none, divide by further bits.  Null texts have no bytes.
    A single text above the limit gets a shard of its own hash.  ``docs`` is read twice
    and must give its rows in the same order, as stored tables do.
    """
    docs = docs.select(F.struct(*keep).alias("row"), "text", hash_bits(F.col("doc_id")).alias("bits"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = saved(docs.select("n_bytes", "bits"), "hashed-rows")
    # Byte counts by hash prefix; prefixes that are still too large are counted again with more bits.
    entries, open_rows, depth = [], rows, 0
    total = rows.agg(F.sum("n_bytes").alias("b")).first().b or 0
    if total <= limit:
        return written(docs.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(total).cast("long")}))
    while depth < BITS:
        reach = depth + BITS_AT_ONCE
        cells = open_rows.groupBy(F.substring("bits", 1, reach).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        levels = F.explode(F.sequence(F.lit(depth + 1), F.lit(reach))).alias("depth")
        nodes = cells.select("*", levels).groupBy(
            "depth", F.expr("substring(cell, 1, depth)").alias("shard")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows"))
        nodes = saved(nodes, "directory-nodes")
        # An entry fits while its parent does not; a parent above this step's levels is known to be too large.
        fits = (F.col("shard_bytes") <= limit) | (F.col("n_rows") == 1)
        parents = nodes.where(~fits).select(F.col("shard").alias("parent"))
        leaves = nodes.where(fits).withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
        entries.append(leaves.where(F.col("depth") == depth + 1).select("depth", "shard", "shard_bytes").union(
            leaves.join(parents, "parent", "left_semi").select("depth", "shard", "shard_bytes")))
        large = nodes.where(~fits & (F.col("depth") == reach)).select("shard")
        if large.isEmpty():
            break
        open_rows = open_rows.join(large, F.substring("bits", 1, reach) == F.col("shard"), "left_semi")
        depth = reach
    directory = saved(reduce(DataFrame.union, entries), "directory")
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    keyed = docs.withColumn("shard", F.explode(F.array(*[F.substring("bits", 1, d) for d in sorted(depths)])))
    return written(keyed.join(directory.drop("depth"), "shard"))


def written(rows: DataFrame) -> DataFrame:
    """Write each shard's rows to a folder of its own and read all of them."""
    rows = rows.select("row", "text", "n_bytes", "shard", "shard_bytes", F.concat(F.lit("s"), "shard").alias("folder"))
    return saved(rows.repartition("folder"), "shards", "folder").select(
        "row.*", "text", "n_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, with the sizes of the texts that its files hold."""
    stored = assign_shards(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    return stored.join(stored.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "n_bytes", "shard", "shard_bytes")
