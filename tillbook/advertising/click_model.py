"""CTR model that scores creatives before launch from their format, call to action and text."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.advertising.creatives import build_creative_scorecards
from tillbook.functions.money import safe_divide
from tillbook.functions.statistics import clamp
from tillbook.functions.text import prefix_features, words
from tillbook.operators.features import build_feature_hasher
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources

CUTOFF_DATE = date(2025, 7, 1)

# Below this many impressions, CTR is dominated by sampling noise.
MIN_IMPRESSIONS = 1000

# Calibrates the L1 penalty: a feature present in this fraction of creatives needs an effect of
# one standard error (assuming pure noise) to be selected. Rarer features need a larger effect.
PRIOR_RELATIVE_EFFECT = 0.1


def creative_ctr_model(
    spark: SparkSession, source: Source, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Train on creatives first active before the cutoff date and predict CTR for the rest.

    Fits a lasso regression on the format, call to action, and title and body tokens. Most
    tokens are not predictive, and L1 regularization shrinks their coefficients to zero.
    """
    examples = materialize(
        build_creative_examples(Sources.of(spark, source)), "creatives"
    )
    is_train = F.col("first_active") < F.lit(cut_off)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    label = F.col("actual_ctr")
    count, mean, stddev = train_df.agg(
        F.count("*"), F.avg(label), F.stddev_pop(label)
    ).collect()[0]
    if stddev:
        hasher = build_feature_hasher("features")
        reg_param = stddev * math.sqrt(
            PRIOR_RELATIVE_EFFECT * (1 - PRIOR_RELATIVE_EFFECT) / count
        )
        lasso = LinearRegression(
            labelCol="actual_ctr",
            regParam=reg_param,
            elasticNetParam=1.0,
            standardization=False,
        )
        predictions = lasso.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
    else:
        predictions = test_df.withColumn("prediction", F.lit(mean or 0.0))
    predicted_ctr = clamp("prediction", 0.0, 100.0)
    return predictions.select(
        "creative_id", label, predicted_ctr.alias("predicted_ctr")
    )


def build_creative_examples(sources: Sources) -> DataFrame:
    """Return features (`traits`) and labels (`actual_ctr`) for creatives with enough impressions."""
    attributes = ("creative_type", "cta_type", "creative_title", "creative_body")
    creatives = build_creative_scorecards(sources, *attributes).dropna(
        subset="first_active"
    )
    return creatives.filter(F.col("impressions") >= MIN_IMPRESSIONS).select(
        "creative_id",
        "first_active",
        safe_divide(100 * F.col("clicks"), "impressions").alias("actual_ctr"),
        _build_features().alias("traits"),
    )


def _build_features() -> Column:
    return F.concat(
        prefix_features("format", F.array("creative_type")),
        prefix_features("button", F.array("cta_type")),
        prefix_features("title", words("creative_title")),
        prefix_features("body", words("creative_body")),
    )
