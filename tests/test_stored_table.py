"""In-place changes of stored tables, key checks and file selection, on made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from haze.plans.quality import key_violations, repeated_keys
from haze.session import scratch_path
from haze.streaming.feed import merge_in_place, store_daily
from haze.streaming.stored_table import StoredTable

SCHEMA = "AERONET_Site string, Date_dd_mm_yyyy string, AERONET_Instrument_Number int, AOD_500nm double"
DAILY = [("A", "1:1:2020", 1, 0.1), ("A", "1:1:2020", 1, 0.1), ("A", "2:1:2020", 1, 0.2), ("A", "1:2:2020", 1, 0.3),
         (None, "1:3:2020", 2, 0.4), ("B", "99:1:2020", 1, 0.5)]
FEED = [("A", "01:01:2020", 1, 1.1), ("C", "5:1:2020", 3, 1.2), (None, "01:03:2020", 2, 1.3)]


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, found in os.walk(root) for f in found if f.endswith(".parquet")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def feed(spark, found):
    return spark.createDataFrame([(*r, i, dt.datetime(2021, 1, 1)) for i, r in enumerate(found)],
                                 SCHEMA + ", seq long, received_at timestamp")


def test_merge_rewrites_only_touched_months(spark):
    root = scratch_path(spark, "merge-test")
    table = store_daily(spark, root, spark.createDataFrame(DAILY, SCHEMA))
    before, reader = files(f"{root}/parts"), table.read()
    assert sorted(merge_in_place(table, feed(spark, FEED))) == ["2020-01", "2020-03"]
    expected = [(*r, "daily") for r in DAILY[2:4] + DAILY[5:]] + [(*r, "feed") for r in FEED]
    assert rows(table.read()) == sorted(expected, key=repr)
    assert before.items() <= files(f"{root}/parts").items()
    # Who began to read before the merge still sees the table as it was.
    assert rows(reader) == sorted([(*r, "daily") for r in DAILY], key=repr)
    merge_in_place(table, feed(spark, [("C", "5:1:2020", 3, 2.2)]))
    assert ("C", "5:1:2020", 3, 2.2, "feed") in rows(table.read()) and table.read().count() == len(expected)


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, monkeypatch):
    table = store_daily(spark, scratch_path(spark, "merge-test"), spark.createDataFrame(DAILY, SCHEMA))
    before = rows(table.read())
    with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
        stop.setattr(StoredTable, "publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        merge_in_place(table, feed(spark, FEED))
    assert rows(table.read()) == before
    merge_in_place(table, feed(spark, FEED))
    assert table.read().where("source = 'feed'").count() == len(FEED)


def test_repeated_and_null_keys_are_found(spark):
    keys = spark.range(1, 100_001).select(F.col("id").alias("k"))
    assert key_violations(keys, "k").first().violations == 0
    broken = keys.union(spark.createDataFrame([(5,), (70_000,), (70_000,), (None,)], "k long"))
    assert rows(repeated_keys(broken, "k")) == [(5, 2), (70_000, 3)]
    assert key_violations(broken, "k").first().violations == 6
