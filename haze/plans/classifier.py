"""Predicting particle type for readings that lack an Ångström exponent.

Readings with a finite 440-870 nm exponent are labelled fine, coarse or mixed
by the usual thresholds.  Features come from the spectrum alone: the
log-log spectral slope over all valid bands, the log of the mean AOD, the
number of bands, and water vapour.  A random forest from Spark MLlib is
trained on a deterministic hash-based split and scored on the held-out part;
the model then labels every reading without an exponent.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.classify import particle_type
from haze.functions.clean import clean_number, column_types, is_finite, parse_date
from haze.plans.inputs import load_wide
from haze.session import stored
from haze.sources.daily import DailyColumns, band_columns

FEATURES = ["slope", "log_mean_aod", "n_bands", "water", "water_missing"]


def spectral_features(wide: DataFrame, cols: DailyColumns = DailyColumns()) -> DataFrame:
    """Per wide row: identifiers, label (if any) and spectral features over valid bands."""
    types = column_types(wide)
    bands = [(f"_v{pos}", f"_y{pos}", name, math.log(wl)) for pos, name, wl in band_columns(list(types))]
    total = lambda cells: reduce(add, [F.coalesce(c, F.lit(0.0)) for c in cells], F.lit(0.0))
    ae = clean_number(wide, cols.ae)
    water = clean_number(wide, cols.water)
    df = wide.select(F.col(cols.site).alias("AERONET_Site"), parse_date(F.col(cols.date)).alias("Date"),
                     F.col(cols.instrument).alias("AERONET_Instrument_Number"),
                     F.when(is_finite(ae), particle_type(ae)).alias("label_text"),
                     F.when(is_finite(water), water).alias("_water"),
                     *[clean_number(types, name).alias(v) for v, _, name, _ in bands])
    df = df.withColumns({v: F.when(is_finite(F.col(v)) & (F.col(v) > 0), F.col(v)) for v, *_ in bands})
    df = df.withColumns({y: F.log(v) for v, y, *_ in bands})
    df = df.withColumn("_n", F.nullif(total(F.when(F.col(v).isNotNull(), 1.0) for v, *_ in bands), F.lit(0.0)))
    df = df.withColumns({"_mx": total(F.when(F.col(v).isNotNull(), x) for v, _, _, x in bands) / F.col("_n"),
                         "_my": total(F.col(y) for _, y, *_ in bands) / F.col("_n")})
    # A missing band has a null y and adds nothing to either sum.
    from_mean = [(F.when(F.col(y).isNotNull(), F.lit(x) - F.col("_mx")), F.col(y) - F.col("_my")) for _, y, _, x in bands]
    return df.select("AERONET_Site", "Date", "AERONET_Instrument_Number", "label_text",
                     F.try_divide(total(x * y for x, y in from_mean), total(x * x for x, _ in from_mean)).alias("slope"),
                     F.log(total(F.col(v) for v, *_ in bands) / F.col("_n")).alias("log_mean_aod"),
                     F.col("_n").alias("n_bands"), F.coalesce(F.col("_water"), F.lit(0.0)).alias("water"),
                     F.col("_water").isNull().cast("double").alias("water_missing"))


def split_flag(df: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Deterministic hold-out flag from a hash of the reading's identity."""
    h = F.pmod(F.xxhash64("AERONET_Site", "Date", "AERONET_Instrument_Number", "slope", "water"), F.lit(100))
    return df.withColumn("holdout", h < F.lit(holdout_percent))


def particle_pipeline(trees: int = 40, depth: int = 6, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label",
                                    featuresCol="features")
    return Pipeline(stages=[indexer, assembler, forest])


def train_particle_model(features: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on the training part of labelled readings; return the model and held-out accuracy."""
    labelled = split_flag(features.where(F.col("label_text").isNotNull())).persist()
    model = particle_pipeline().fit(labelled.where(~F.col("holdout")))
    scored = model.transform(labelled.where(F.col("holdout")))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    labelled.unpersist()
    return model, accuracy


def predict_particle_type(model: PipelineModel, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    scored = to_text.transform(model.transform(features.withColumn("label_text", F.lit(labels[0]))))
    return scored.select("AERONET_Site", "Date", "AERONET_Instrument_Number", "predicted_type",
                         F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def predict_missing_types(features: DataFrame) -> DataFrame:
    """Learn from the labelled readings and label the others; fewer than two bands give a null type.

    The features are stored first: training, scoring and prediction read them many times.
    """
    features = stored(features, "spectral-features")
    fits = F.col("slope").isNotNull()
    model, _ = train_particle_model(features.where(fits))
    unlabelled = features.where(F.col("label_text").isNull())
    return predict_particle_type(model, unlabelled.where(fits)).unionByName(
        unlabelled.where(~fits).select("AERONET_Site", "Date", "AERONET_Instrument_Number"), allowMissingColumns=True)


def particle_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted particle type of every reading without an exponent, with model confidence."""
    return predict_missing_types(spectral_features(load_wide(spark, base_dir, with_order=False)))
