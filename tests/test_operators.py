"""Gap-free keys, box summaries and distance joins against brute-force versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from haze.operators.keys import dense_index


def test_dense_index_matches_sorted_numbering(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(5), rnd.choice(["f1", "f2"]), rnd.randrange(1000), rnd.randrange(3)) for _ in range(3000)]
    rows = list({(a, b, c, d): None for a, b, c, d in rows})
    df = spark.createDataFrame(rows, "band int, file string, row long, site int")
    out = dense_index(df, [F.col("band"), F.col("file"), F.col("row"), F.col("site")],
                      [F.col("band"), F.col("file"), F.floor(F.col("row") / 64)], "id").collect()
    got = {(r.band, r.file, r.row, r.site): r.id for r in out}
    expected = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert got == expected


def _box_brute_force(values):
    v = np.sort(np.array(values, dtype=float))
    q1, med, q3 = (float(np.quantile(v, p, method="linear")) for p in (0.25, 0.5, 0.75))
    iqr = q3 - q1
    lo = min(min(x for x in v if x >= q1 - 1.5 * iqr), q1)
    hi = max(max(x for x in v if x <= q3 + 1.5 * iqr), q3)
    out = int(sum(1 for x in v if x < lo or x > hi))
    return len(v), q1, med, q3, lo, hi, out


def _points(rnd, n):
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(n)]
    pts += [(89.9, 10.0), (89.95, -170.0), (-89.99, 0.0), (0.0, 179.9), (0.0, -179.9), (10.0, 180.0),
            (10.0, -180.0), (45.0, 7.0), (45.0, 7.0)]
    return pts
