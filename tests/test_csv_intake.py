"""CSV intake: several deliveries, stops in the middle and after a batch, repeats.  All file contents are made up."""

import datetime as dt

import pytest

from haze.session import scratch_path
from haze.sources.csv_drops import csv_ingest, csv_quarantine, parse_csv_lines, quarantine_csv_lines
from haze.streaming.csv_intake import CsvIntake, csv_drop_intake

SCHEMA = "file_name string, line_no bigint, line string"
HEADER = "AERONET_Site,Date(dd:mm:yyyy),AOD_870nm,AOD_500nm,N[AOD_500nm],XAOD_440nm"


def numbered(name, lines, first=1):
    return [(name, i, line) for i, line in enumerate(lines, first)]


A = numbered("a.csv", [HEADER, "North,1:3:2020,0.1,0.2,5,1", "North,31:02:2020,0.1,0.2,5,1", "", "short,1:1:2020"])
B = numbered("b.csv", ["﻿AERONET_Site,Date(dd:mm:yyyy),AOD_1020nm\r", "South,02:03:2021,0.5\r"])
B_REST = numbered("b.csv", ["South,05:03:2021,0.6\r", "\r"], 3)
DELIVERIES = [A, B, B_REST + A, numbered("empty.csv", [HEADER]), numbered("headless.csv", ["South,1:1:2020,1"], 2)]
LEDGER = {
    "a.csv": (4, 2, 2, [500, 870], dt.date(2020, 3, 1), dt.date(2020, 3, 1)),
    "b.csv": (3, 2, 1, [1020], dt.date(2021, 3, 2), dt.date(2021, 3, 5)),
    "empty.csv": (0, 0, 0, [500, 870], None, None),
}


def rows(df):
    return sorted(map(repr, df.collect()))


def deliver(spark, path, rows_):
    spark.createDataFrame(rows_, SCHEMA).coalesce(1).write.mode("append").parquet(path)


class Stopping(CsvIntake):
    """Stops once while it writes one of the tables of one batch, or after the batch's last write."""

    def __init__(self, spark, root, table, batch, before):
        super().__init__(spark, root)
        self.stop = table, batch, before

    def write(self, rows_, name, batch_id):
        hit = self.stop[:2] == (name, batch_id)
        written = super().write(rows_.limit(1) if hit and self.stop[2] else rows_, name, batch_id)
        if hit:
            raise RuntimeError("stopped")
        return written


@pytest.mark.parametrize("table, batch, before", [("lines", 0, True), ("readings", 2, True), ("ledger", 1, False)])
def test_restart_neither_loses_nor_repeats(spark, table, batch, before):
    root = scratch_path(spark, "intake-test")
    drops = f"{root}/drops"
    for delivery in DELIVERIES:
        deliver(spark, drops, delivery)
    with pytest.raises(Exception, match="stopped"):
        Stopping(spark, f"{root}/out", table, batch, before).run(drops, max_files_per_trigger=1)
    intake = CsvIntake(spark, f"{root}/out")
    intake.run(drops, max_files_per_trigger=1)
    assert {r.file_name: tuple(r)[1:] for r in intake.ledger().collect()} == LEDGER
    everything = spark.createDataFrame(sorted({r for d in DELIVERIES for r in d}), SCHEMA)
    assert rows(intake.readings()) == rows(parse_csv_lines(everything))
    assert rows(intake.quarantine()) == rows(quarantine_csv_lines(everything))


def test_files_delivered_again_change_nothing(spark):
    root = scratch_path(spark, "intake-test")
    intake, drops = CsvIntake(spark, f"{root}/out"), f"{root}/drops"
    deliver(spark, drops, A + B + B_REST)
    intake.run(drops)
    before = rows(intake.ledger()), rows(intake.readings())
    intake.run(drops)
    deliver(spark, drops, A)
    intake.run(drops)
    assert (rows(intake.ledger()), rows(intake.readings())) == before
    assert intake.stored("readings").where("batch_id > 0").count() == 0


def test_ledger_adds_up_over_the_tables(spark, small_dir):
    ledger = csv_drop_intake(spark, small_dir).collect()
    assert sum(r.n_loaded for r in ledger) == csv_ingest(spark, small_dir).count()
    assert sum(r.n_quarantined for r in ledger) == csv_quarantine(spark, small_dir).count()
