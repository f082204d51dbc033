"""Incremental processing of the reading feed with Structured Streaming.

Every pipeline reads the feed as a file stream and drops repeated delivery
records with the stateful ``dropDuplicates('seq')``, whose state lives in the
query's checkpoint, so a record delivered again, however late and across
restarts, counts once.

Keyed results are kept as merge-on-read tables: each micro-batch writes one
immutable delta folder named by its batch id (a replayed batch rewrites the
same folder with the same rows), and readers resolve each key to its latest
version across deltas.  Nothing is rewritten in place, so a stop at any
point, even mid-write, cannot lose or double-apply a record.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.functions.clean import clean_number, is_finite, parse_date
from haze.session import scratch_path
from haze.sources.tables import table_path
from haze.streaming.stored_table import PART, StoredTable

SITE, DATE_TEXT, INSTRUMENT = "AERONET_Site", "Date_dd_mm_yyyy", "AERONET_Instrument_Number"
KEY = ["_k_site", "_k_date", "_k_instrument"]
SECONDS_PER_DAY = 86400.0


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file is given as a one-file glob."""
    local = path.replace("file:", "", 1)
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, with the schema taken from the stored files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def unique_records(stream: DataFrame) -> DataFrame:
    """Delivery records once each, remembered in the streaming state across restarts."""
    return stream.dropDuplicates(["seq"])


def with_key(df: DataFrame) -> DataFrame:
    """Adds the reading key (site, parsed date, instrument); the date is null for keyless records."""
    return df.withColumns({"_k_site": F.col(SITE), "_k_date": parse_date(F.col(DATE_TEXT)),
                           "_k_instrument": F.col(INSTRUMENT)})


def version_order() -> Column:
    return F.struct("received_at", "seq")


def lag_days(date: Column) -> Column:
    """Days from midnight UTC of ``date`` to the arrival."""
    return F.unix_micros(F.col("received_at")) / F.lit(SECONDS_PER_DAY * 1e6) - F.unix_date(date)


def utc_month(moment: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / F.lit(SECONDS_PER_DAY * 1e6)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def latest_before(records: DataFrame, date: str, name: str) -> DataFrame:
    """Add the latest ``date`` among the records that precede each one in version order.

    Records are sorted within the hour they arrived in; only one row an hour
    passes through the window that carries the maximum from hour to hour.
    """
    records = records.withColumn("_hour", F.floor(F.unix_micros("received_at") / F.lit(3.6e9)))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = records.groupBy("_hour").agg(F.max(date).alias("_most")).select(
        F.col("_hour").alias("_h"), F.max("_most").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_hour").orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return (records.join(hours, F.col("_hour").eqNullSafe(F.col("_h")))
            .withColumn(name, F.greatest(F.max(date).over(inside), "_carried")).drop("_hour", "_h", "_carried"))


def run_stream(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
               sink_path: str | None = None) -> None:
    """Process everything available, in micro-batches, then stop; resumes from ``checkpoint``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink_path)
    query.awaitTermination()


def delta_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def latest_per_key(records: DataFrame) -> DataFrame:
    """The greatest version (received_at, seq) of each key, null key parts equal."""
    best = F.max_by(F.struct(*records.columns), version_order())
    return records.groupBy(*KEY).agg(best.alias("r")).select("r.*")


# ------------------------------------------------------------------ jobs

def dedup_feed(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Stream unique delivery records into a Parquet sink (exactly once) and read them back."""
    records = unique_records(feed_stream(spark, feed_path))
    run_stream(records, f"{out_dir}/_checkpoint", sink_path=f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery record once, however often and late it was delivered again."""
    return dedup_feed(spark, table_path(base_dir, "aod_feed"), scratch_path(spark, "feed_dedup"))


class LatestVersionTable:
    """Latest version of each (site, date, instrument) reading, upserted from the feed.

    Each micro-batch writes its own latest version per key as a delta; keyless
    records go to a separate folder.  ``read`` resolves keys across deltas.
    """

    def __init__(self, spark: SparkSession, root: str, stop_in_batch: int | None = None):
        self.spark, self.root = spark, root
        self.versions, self.unkeyed = f"{root}/versions", f"{root}/unkeyed"
        self.stop_in_batch = stop_in_batch
        self.schema = None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keyed = with_key(batch)
        latest = latest_per_key(keyed.where(F.col("_k_date").isNotNull()))
        if self.stop_in_batch is not None and batch_id == self.stop_in_batch:
            latest.limit(1).write.mode("overwrite").parquet(delta_path(self.versions, batch_id))
            self.stop_in_batch = None
            raise RuntimeError(f"stream stopped while writing batch {batch_id}")
        latest.write.mode("overwrite").parquet(delta_path(self.versions, batch_id))
        keyed.where(F.col("_k_date").isNull()).drop(*KEY).write.mode("overwrite").parquet(
            delta_path(self.unkeyed, batch_id))

    def update(self, feed_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = unique_records(feed_stream(self.spark, feed_path, max_files_per_trigger))
        self.schema = with_key(stream).schema
        run_stream(stream, f"{self.root}/_checkpoint", handler=self.apply)

    def read(self) -> DataFrame:
        deltas = self.spark.read.parquet(self.versions).drop("batch_id")
        return latest_per_key(deltas).drop(*KEY)


def feed_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every keyed reading in the feed, whatever the arrival order."""
    table = LatestVersionTable(spark, scratch_path(spark, "feed_latest"))
    table.update(table_path(base_dir, "aod_feed"))
    return table.read()


def feed_resume_after_stop(spark: SparkSession, base_dir: str, stops: int = 1) -> DataFrame:
    """The latest-version upsert, stopped mid-write and restarted until the feed is consumed."""
    root = scratch_path(spark, "feed_resume")
    feed = table_path(base_dir, "aod_feed")
    for attempt in range(stops + 1):
        table = LatestVersionTable(spark, root, stop_in_batch=0 if attempt < stops else None)
        try:
            table.update(feed)
            break
        except Exception as exc:
            if "stream stopped" not in str(exc):
                raise
    return LatestVersionTable(spark, root).read()


def merge_into_daily(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily rows whose key has a streamed version are replaced by it; others stay as they are.

    A column ``source`` tells 'daily' and 'feed' rows apart; rows that have one keep it.
    """
    if "source" not in daily.columns:
        daily = daily.withColumn("source", F.lit("daily"))
    keys = with_key(latest).select(*[F.col(k).alias(f"_m{k}") for k in KEY]).distinct()
    d = with_key(daily)
    match = (d["_k_site"].eqNullSafe(keys["_m_k_site"]) & (d["_k_date"] == keys["_m_k_date"])
             & d["_k_instrument"].eqNullSafe(keys["_m_k_instrument"]))
    kept = d.join(keys, match, "left_anti").select(*daily.columns)
    return kept.unionByName(latest.withColumn("source", F.lit("feed")).select(*daily.columns))


def month_part() -> Column:
    """The month of a reading's date; readings without a date share a part of their own."""
    return F.coalesce(F.date_format(parse_date(F.col(DATE_TEXT)), "yyyy-MM"), F.lit("undated"))


def store_daily(spark: SparkSession, root: str, daily: DataFrame) -> StoredTable:
    """Store the wide daily readings by month."""
    table = StoredTable(spark, root)
    table.create(daily.withColumns({"source": F.lit("daily"), PART: month_part()}))
    return table


def merge_in_place(table: StoredTable, latest: DataFrame) -> list[str]:
    """Merge the latest versions into the stored readings; returns the months that were rewritten."""
    touched = [r[0] for r in latest.select(month_part()).distinct().collect()]
    merged = merge_into_daily(table.read(touched), latest)
    table.replace(merged.withColumn(PART, month_part()), touched)
    return touched


def feed_merge_into_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored wide readings after the streamed latest versions were merged in place."""
    root = scratch_path(spark, "feed_merge")
    versions = LatestVersionTable(spark, f"{root}/latest")
    versions.update(table_path(base_dir, "aod_feed"))
    table = store_daily(spark, f"{root}/daily", spark.read.parquet(table_path(base_dir, "aod_daily")))
    merge_in_place(table, versions.read())
    return table.read()


def late_arrivals(records: DataFrame, max_lag_days: float = 30.0) -> DataFrame:
    d = parse_date(F.col(DATE_TEXT))
    out = records.select("seq", F.col(SITE).alias("AERONET_Site"), d.alias("Date"), "received_at",
                         "Data_Quality_Level", lag_days(d).alias("lag_days"))
    return out.where(F.col("Date").isNotNull() & (F.col("lag_days") > F.lit(max_lag_days)))


def feed_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery records arriving more than 30 days after their measurement date."""
    out = scratch_path(spark, "feed_late")
    stream = late_arrivals(unique_records(feed_stream(spark, table_path(base_dir, "aod_feed"))))
    run_stream(stream, f"{out}/_checkpoint", sink_path=f"{out}/late")
    return spark.read.parquet(f"{out}/late")


def feed_arrival_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivery lag statistics, combined from per-batch partial aggregates."""
    out = scratch_path(spark, "feed_lag")
    partials = f"{out}/partials"

    def apply(batch: DataFrame, batch_id: int) -> None:
        d = parse_date(F.col(DATE_TEXT))
        rows = batch.select(utc_month(F.col("received_at")).alias("month_start"),
                            lag_days(d).alias("lag")).where(F.col("lag").isNotNull())
        rows.groupBy("month_start").agg(
            F.count("*").alias("n"), F.sum("lag").alias("s"), F.max("lag").alias("mx"),
            F.sum((F.col("lag") > 30).cast("long")).alias("late")).write.mode("overwrite").parquet(
            delta_path(partials, batch_id))

    run_stream(unique_records(feed_stream(spark, table_path(base_dir, "aod_feed"))), f"{out}/_checkpoint", apply)
    parts = spark.read.parquet(partials)
    return parts.groupBy("month_start").agg(
        F.sum("n").cast("bigint").alias("n_records"), (F.sum("s") / F.sum("n")).alias("mean_lag_days"),
        F.max("mx").alias("max_lag_days"), F.sum("late").cast("bigint").alias("n_late"))


def feed_high_aod_alerts(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """One alert per site and day: the earliest record (by version) with 500 nm AOD above 2.0."""
    out = scratch_path(spark, "feed_alerts")
    deltas = f"{out}/alerts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        a500 = clean_number(batch, "AOD_500nm")
        rows = batch.select(F.col(SITE).alias("AERONET_Site"), parse_date(F.col(DATE_TEXT)).alias("Date"),
                            "seq", "received_at", a500.alias("AOD_500nm"))
        rows = rows.where(F.col("AERONET_Site").isNotNull() & F.col("Date").isNotNull()
                          & is_finite(F.col("AOD_500nm")) & (F.col("AOD_500nm") > F.lit(threshold)))
        first = rows.groupBy("AERONET_Site", "Date").agg(
            F.min(F.struct("received_at", "seq", "AOD_500nm")).alias("a"))
        first.select("AERONET_Site", "Date", "a.*").write.mode("overwrite").parquet(delta_path(deltas, batch_id))

    run_stream(unique_records(feed_stream(spark, table_path(base_dir, "aod_feed"))), f"{out}/_checkpoint", apply)
    alerts = spark.read.parquet(deltas).groupBy("AERONET_Site", "Date").agg(
        F.min(F.struct("received_at", "seq", "AOD_500nm")).alias("a"))
    return alerts.select("AERONET_Site", "Date", "a.seq", "a.received_at", "a.AOD_500nm")


def feed_quality_upgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys first delivered at level 1.5 and later at level 2.0, with the upgrade delay."""
    records = with_key(dedup_feed(spark, table_path(base_dir, "aod_feed"), scratch_path(spark, "feed_upgrades")))
    keyed = records.where(F.col("_k_date").isNotNull())
    lev15 = keyed.where(F.col("Data_Quality_Level") == "lev15").groupBy(*KEY).agg(
        F.min(version_order()).alias("first15"))
    lev20 = keyed.where(F.col("Data_Quality_Level") == "lev20").select(
        *[F.col(k).alias(f"_u{k}") for k in KEY], version_order().alias("v20"))
    cond = [lev20[f"_u{k}"].eqNullSafe(lev15[k]) for k in KEY]
    both = lev15.join(lev20, cond[0] & cond[1] & cond[2]).where(F.col("v20") > F.col("first15"))
    up = both.groupBy(*KEY).agg(F.min("first15").alias("f"), F.min("v20").alias("u"))
    return up.select(F.col("_k_site").alias("AERONET_Site"), F.col("_k_date").alias("Date"),
                     F.col("_k_instrument").alias("AERONET_Instrument_Number"),
                     F.col("f.received_at").alias("first_lev15_at"), F.col("u.received_at").alias("upgraded_at"),
                     ((F.unix_micros(F.col("u.received_at")) - F.unix_micros(F.col("f.received_at")))
                      / F.lit(SECONDS_PER_DAY * 1e6)).alias("delay_days"))


def feed_daily_mean_watermarked(spark: SparkSession, base_dir: str, allowed_days: int = 30) -> DataFrame:
    """Daily mean 500 nm AOD per site, dropping records more than 30 days behind the latest date seen.

    A record is judged against the latest measurement date among keyed records
    that precede it in (received_at, seq) order: the running maximum inside
    the micro-batch, combined with the maximum carried from earlier batches
    (a one-value state written per batch).  Accepted records are folded into
    per-batch partial sums that are combined on read.
    """
    out = scratch_path(spark, "feed_watermark")
    partials, marks = f"{out}/partials", f"{out}/marks"

    def carried(batch_id: int):
        try:
            prev = spark.read.parquet(marks).where(F.col("batch_id") < batch_id)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        return prev.agg(F.max("max_date")).first()[0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = with_key(batch).where(F.col("_k_date").isNotNull())
        start = carried(batch_id)
        judged = latest_before(keyed, "_k_date", "_prior").withColumn(
            "_prior", F.greatest("_prior", F.lit(start).cast("date"))).persist()
        late = F.datediff(F.col("_prior"), F.col("_k_date")) > F.lit(allowed_days)
        accepted = judged.where(~F.coalesce(late, F.lit(False)))
        a500 = clean_number(batch, "AOD_500nm")
        rows = accepted.select(F.col(SITE).alias("AERONET_Site"), F.col("_k_date").alias("Date"), a500.alias("v"))
        rows = rows.where(F.col("AERONET_Site").isNotNull() & is_finite(F.col("v")))
        rows.groupBy("AERONET_Site", "Date").agg(F.count("*").alias("n"), F.sum("v").alias("s")).write.mode(
            "overwrite").parquet(delta_path(partials, batch_id))
        mark = judged.agg(F.max("_k_date").alias("m")).first()["m"]
        best = max([d for d in (mark, start) if d is not None], default=None)
        spark.createDataFrame([(best,)], "max_date date").write.mode("overwrite").parquet(delta_path(marks, batch_id))
        judged.unpersist()

    run_stream(unique_records(feed_stream(spark, table_path(base_dir, "aod_feed"))), f"{out}/_checkpoint", apply)
    parts = spark.read.parquet(partials)
    return parts.groupBy("AERONET_Site", "Date").agg(
        F.sum("n").cast("bigint").alias("n_records"), (F.sum("s") / F.sum("n")).alias("mean_aod500"))
