"""Loads and analyses keep their work in proportion to the wide rows."""

from pyspark.sql import functions as F

from haze.plans.classifier import spectral_features
from haze.plans.inputs import load_star, load_wide
from haze.plans.quality import sites_without_country


def test_features_have_no_nested_loops(spark, small_dir):
    """A filter on the slope repeats its expression, which once held a loop over all bands for each band."""
    features = spectral_features(load_wide(spark, small_dir, with_order=False)).where(F.col("slope").isNotNull())
    assert "lambdafunction" not in features._jdf.queryExecution().optimizedPlan().toString()


def test_sites_without_country_count_readings_by_name(spark, small_dir):
    found = sites_without_country(spark, small_dir)
    assert "id_wavelength" not in found._jdf.queryExecution().optimizedPlan().toString()
    facts = {r.id_site: r["count"] for r in load_star(spark, small_dir).facts.groupBy("id_site").count().collect()}
    assert {r.id_site: r.n_facts for r in found.collect()} == {
        r.id_site: facts.get(r.id_site, 0) for r in found.select("id_site").collect()}
