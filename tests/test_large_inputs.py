"""Star tables and site networks on inputs whose size used to matter."""

import contextlib
import io
import math
import random

from pyspark.sql import functions as F

from haze.operators.keys import running_starts
from haze.plans.inputs import load_star
from haze.plans.star import site_tuples


def plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_running_starts_number_series_of_items(spark):
    rows = [(f, r, (r * 7 + len(f)) % 3, r % 2) for f in ("a", "bb") for r in range(50)]
    df = spark.createDataFrame(rows, "file string, row long, x int, y int").repartition(4)
    got = {(r.file, r.row): list(r.starts) for r in running_starts(
        df, [F.col("x"), F.col("y")], [F.col("file"), F.floor(F.col("row") / 8)], F.col("row"), "starts").collect()}
    want, n = {}, 0
    for series in (2, 3):
        for row in sorted(rows):
            want.setdefault(row[:2], []).append(n)
            n += row[series]
    assert got == want


def test_facts_are_not_shuffled_after_the_reshape(spark, small_dir):
    text = plan(load_star(spark, small_dir, with_shapes=False).fact)
    # Steps are printed from the last to the first: windows and sorts stand below the reshape of the readings.
    assert "Window" not in text[:text.index("inline(")]


def test_first_appearance_needs_no_sort_of_readings(spark, small_dir):
    text = plan(site_tuples(load_star(spark, small_dir, with_shapes=False).valid))
    assert "SortAggregate" not in text[text.rindex("HashAggregate"):]


def kilometres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))
