"""Surrogate keys: gap-free numbering without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_small(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number the rows of a small, already-aggregated table 1..n by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def dense_index(df: DataFrame, order: list[Column], buckets: list[Column], name: str,
                start: int = 1) -> DataFrame:
    """Number all rows start..start+N-1 by ``order``, without gaps.

    ``buckets`` must be expressions whose lexicographic order agrees with
    ``order`` (for instance a prefix of it, or a coarsened prefix such as a
    block of a row index).  Each bucket is counted, the small table of counts
    is prefix-summed, and every row gets its bucket's offset plus its rank
    inside the bucket.  Only one bucket is sorted per task, so the work
    spreads over the cluster however large the table is.
    """
    bcols = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bcols)])
    counts = keyed.groupBy(*bcols).count()
    before = Window.orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bcols, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*bcols).orderBy(*order))
    out = keyed.join(offsets, bcols).withColumn(
        name, (F.col("_offset") + rank + F.lit(start - 1)).cast("bigint"))
    return out.drop(*bcols, "_offset")


def running_starts(df: DataFrame, counts: list[Column], buckets: list[Column], order: Column, name: str) -> DataFrame:
    """Add an array: for each of ``counts``, how many items lie before the row's own.

    Every row stands for several series of items, ``counts[i]`` items in series i.  All items of a
    series come before those of the next, and inside a series rows follow each other by
    ``buckets`` and then by ``order``.  Rows are shuffled once, however many items they stand for.
    """
    bcols = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bcols)])
    totals = keyed.groupBy(*bcols).agg(F.array(*[F.sum(c).cast("bigint") for c in counts]).alias("_totals"))
    before = Window.orderBy("_series", *bcols).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*bcols, F.posexplode("_totals").alias("_series", "_n")).select(
        *bcols, "_series", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    starts = starts.groupBy(*bcols).agg(F.sort_array(F.collect_list(F.struct("_series", "_start")))["_start"].alias("_starts0"))
    earlier = Window.partitionBy(*bcols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.array(*[F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in counts])
    return keyed.withColumn("_inside", inside).join(starts, bcols).withColumn(
        name, F.zip_with("_starts0", "_inside", lambda a, b: a + b)).drop(*bcols, "_starts0", "_inside")
