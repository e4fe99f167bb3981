"""Predict the refund probability of new storefront orders from historical refunds."""

import string
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import divide_if_positive, zero_if_null
from tillbook.functions.statistics import clamp
from tillbook.functions.text import prefix_features
from tillbook.operators.features import build_feature_hasher
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import storefront

CUTOFF_DATE = date(2025, 7, 1)

# Prior standard deviation of a feature's effect (e.g. a SKU, code or page) on the log-odds.
PRIOR_EFFECT_SIZE = 0.3


def refund_risk_model(
    spark: SparkSession, source: Source, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Train on orders before `cut_off` and score the refund `risk` of the remaining orders.

    The model is a logistic regression on features available at order time: order value,
    discount, SKUs, discount code families and traffic source.
    """
    examples = materialize(build_order_examples(Sources.of(spark, source)), "orders")
    is_train = F.col("order_date") < F.lit(cut_off)
    train_df = examples.filter(is_train)
    scoring_df = examples.filter(~is_train)

    order_count, refunded_count = train_df.agg(
        F.count("*"), F.count_if("refunded")
    ).collect()[0]
    if 0 < refunded_count < order_count:
        risk = vector_to_array(F.col("probability"))[1]
        predictions = (
            _train_model(train_df, order_count)
            .transform(scoring_df)
            .withColumn("risk", risk)
        )
    else:
        # Fall back to a smoothed base rate when the training set is empty or has only one class.
        predictions = scoring_df.withColumn(
            "risk", F.lit((refunded_count + 1) / (order_count + 2))
        )
    return predictions.select("order_id", "order_date", "refunded", "risk")


def build_order_examples(sources: Sources) -> DataFrame:
    """Return the features and `refunded` label for each dated order that was ever paid."""
    raw_orders = storefront.get_ever_paid_orders(sources["raw_orders"]).dropna(
        subset="created_at"
    )
    skus = storefront.order_elements("sku")["sku"].alias("skus")
    orders = storefront.parse_orders(
        raw_orders, skus, "customer_id", "discount_codes", "landing_site"
    )
    features = orders.select(
        "order_id", "order_date", _build_features().alias("traits")
    )
    refunds = (
        sources["raw_refunds"]
        .select("order_id", F.lit(True).alias("refunded"))
        .distinct()
    )
    return features.join(refunds, "order_id", "left").fillna({"refunded": False})


def _build_features() -> Column:
    codes = storefront.discount_codes()
    # Strip digits to group personalized discount codes, which differ only by number.
    code_families = F.transform(
        codes, lambda code: F.translate(code, string.digits, "")
    )
    discount_rate = clamp(
        zero_if_null(divide_if_positive("discounts", "gross_revenue")), 0.0, 1.0
    )
    return F.concat(
        _thermometer_encode("value", F.log2(F.greatest("gross_revenue", F.lit(1)))),
        _thermometer_encode(
            "lines", F.log2(F.greatest(F.array_size("skus"), F.lit(1)))
        ),
        _thermometer_encode("discount", 10 * discount_rate),
        prefix_features("sku", F.col("skus")),
        prefix_features("code", code_families),
        prefix_features("page", F.array(F.substring_index("landing_site", "?", 1))),
        prefix_features("from", F.array(storefront.landing_parameter("utm_source"))),
        prefix_features("guest", F.array(F.when(F.isnull("customer_id"), "yes"))),
    )


def _thermometer_encode(prefix: str, level: Column) -> Column:
    """Emit one feature per integer from 0 to `level`, so similar levels share most features."""
    return prefix_features(
        prefix, F.sequence(F.lit(0), F.floor(level)).cast("array<string>")
    )


def _train_model(train_df: DataFrame, order_count: int) -> PipelineModel:
    reg_param = 1 / (order_count * PRIOR_EFFECT_SIZE**2)
    stages = [
        build_feature_hasher("features"),
        LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("refunded").cast("double"))
    )
