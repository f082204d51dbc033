"""The star build and its analyses against independent SQL over the same tables."""

import pytest

from haze.plans import analytics, analytics_sql, star_jobs, star_sql
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (star_jobs.aod_long, star_sql.LONG_READINGS_SQL),
    (star_jobs.star_dim_wavelength, star_sql.DIM_WAVELENGTH_SQL),
    (star_jobs.star_dim_date, star_sql.DIM_DATE_SQL),
    (star_jobs.site_country_assign, star_sql.SITE_LOCATIONS_SQL),
    (analytics.aod_by_year, analytics_sql.MEAN_AOD_BY_YEAR_SQL),
    (analytics.aod_vs_angstrom, analytics_sql.AOD_VS_ANGSTROM_SQL),
    (analytics.aod_by_continent, analytics_sql.AOD_BY_CONTINENT_SQL),
    (analytics.aod_continent_box, analytics_sql.AOD_CONTINENT_BOX_SQL),
    (analytics.angstrom_by_wavelength, analytics_sql.ANGSTROM_BY_WAVELENGTH_SQL),
    (analytics.angstrom_wavelength_mean_sd, analytics_sql.ANGSTROM_MEAN_SD_SQL),
    (analytics.aod_by_year_continent, analytics_sql.AOD_BY_YEAR_CONTINENT_SQL),
    (analytics.particle_share_by_continent, analytics_sql.PARTICLE_SHARE_SQL),
    (analytics.aod_by_band_year, analytics_sql.AOD_BY_BAND_YEAR_SQL),
    (analytics.country_year_summary, analytics_sql.COUNTRY_YEAR_SQL),
    (analytics.spectral_profile_by_continent, analytics_sql.SPECTRAL_PROFILE_SQL),
    (analytics.aod_year_over_year, analytics_sql.YEAR_OVER_YEAR_SQL),
    (analytics.aod_seasonal_cycle_by_continent, analytics_sql.SEASONAL_CYCLE_SQL),
]


CORE = {"aod_long", "star_dim_wavelength", "star_dim_date", "aod_by_year", "aod_continent_box"}
MATRIX = [("odd", job, sql) for job, sql in CASES] + [("sf0.001", job, sql) for job, sql in CASES
                                                       if job.__name__ in CORE]


@pytest.mark.parametrize("scale,job,sql", MATRIX, ids=[f"{s}-{j.__name__}" for s, j, _ in MATRIX])
def test_job_matches_sql(spark, scale, job, sql):
    from tests.conftest import data_dir
    base = data_dir(scale)
    expected = duck(base).sql(sql).df()
    actual = job(spark, base).toPandas()
    assert_same_rows(actual, expected, list(expected.columns))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reject_reasons(spark, scale):
    from tests.conftest import data_dir
    base = data_dir(scale)
    expected = duck(base).sql(star_sql.REJECT_REASONS_SQL).df()
    actual = star_jobs.star_rejects(spark, base).groupBy("reason").count().withColumnRenamed("count", "n").toPandas()
    assert_same_rows(actual, expected, ["reason", "n"])
