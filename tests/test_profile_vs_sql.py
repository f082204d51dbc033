"""Profiling, quality and time-series jobs against independent SQL over the same tables."""

import pytest

from haze.plans import analytics, profile_sql, quality
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def test_approx_distinct_within_bound(spark):
    base = data_dir("odd")
    exact = {r[0]: r[1] for r in duck(base).sql(profile_sql.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    got = {r.Year: r.approx_sites for r in analytics.approx_distinct_sites_by_year(spark, base).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.1 * n


def test_approx_quantile_ranks(spark):
    from haze.plans.inputs import load_star
    base = data_dir("odd")
    star = load_star(spark, base)
    values = {}
    for r in analytics.facts_with_continent(star).collect():
        values.setdefault(r.Continent, []).append(r.AOD_Value)
    got = analytics.approx_aod_quantiles_by_continent(spark, base).collect()
    for r in got:
        vs = sorted(values[r.Continent])
        n = len(vs)
        assert r.n == n
        for p, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), (r.p05, r.p25, r.p50, r.p75, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
