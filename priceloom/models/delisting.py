"""Predict delisting risk, the closest proxy for a sale available in snapshot data.

The model is a logistic regression on point-in-time features. Features are bucketed, so training
rows can be aggregated into weighted groups before the iterative fit. Each group is labelled with
its delisting rate, because large weights on binary labels would make the fit diverge.

The date range bounds the number of buckets, so they are one-hot encoded. Categories are free text
with unbounded cardinality, so each contributes a smoothed log-odds offset from a lookup table.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.analysis.items import (
    INACTIVE_AFTER_DAYS,
    days_before_latest,
    is_inactive_after,
    item_history_window,
)
from priceloom.functions import measures
from priceloom.models.traits import log2_bucket, categorical_tokens
from priceloom.operators.salting import Lookup
from priceloom.schemas import DOUBLE, LISTING_KEY
from priceloom.sources.scratch import materialize

_BUCKETED_FEATURES = ("sightings", "age", "absence", "price_move", "free_shipping")
# Prior weight, in rows, of the market-wide rate when smoothing a category's rate.
_SMOOTHING = 50


def with_features_and_label(
    listings: DataFrame, horizon_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Return each row's key, point-in-time features and `is_gone` label (delisted afterwards)."""
    window = item_history_window()
    snapshot_date = F.col("snapshot_date")
    return listings.select(
        *LISTING_KEY,
        is_inactive_after(horizon_days).alias("is_gone"),
        log2_bucket(F.row_number().over(window)).alias("sightings"),
        log2_bucket(F.datediff(snapshot_date, "item_creation_date") + 1).alias("age"),
        log2_bucket(F.datediff(snapshot_date, F.lag(snapshot_date).over(window))).alias(
            "absence"
        ),
        F.signum(F.col("price") - F.first("price").over(window)).alias("price_move"),
        measures.ships_free().alias("free_shipping"),
        "category",
    )


def delisting_risk(
    listings: DataFrame, horizon_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Return predicted and actual outcomes for the most recent rows with a known outcome.

    Training data ends three horizons before the latest date to prevent leakage: every training
    label is final before the first scored day.
    """
    features_df = with_features_and_label(listings, horizon_days).withColumn(
        "days_ago", days_before_latest(listings)
    )
    is_train = F.col("days_ago") >= 3 * horizon_days
    is_test = F.col("days_ago").between(horizon_days, 2 * horizon_days - 1)

    # Only test rows keep their key, so one pass over the item histories builds both splits.
    key_cols = (F.when(is_test, F.col(name)).alias(name) for name in LISTING_KEY)
    grouped = features_df.filter(is_train | is_test).groupBy(
        *key_cols, *_BUCKETED_FEATURES, "category"
    )
    delisting_rate = measures.rate(F.col("is_gone")).alias("label")
    weighted_df = materialize(grouped.agg(delisting_rate, F.count("*").alias("weight")))
    test_df = weighted_df.filter(F.isnotnull("item_id")).withColumn(
        "is_gone", F.col("label") == 1
    )
    train_df = materialize(weighted_df.filter(F.isnull("item_id")).hint("rebalance"))

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        probability = F.lit(min_label).cast(DOUBLE)
    else:
        offsets = Lookup(_compute_category_offsets(train_df))
        train_df, test_df = (
            offsets.join(df, ["category"], "item_id", "left").fillna({"shift": 0.0})
            for df in (train_df, test_df)
        )
        test_df = _fit(materialize(train_df)).transform(_with_features(test_df))
        probability = F.col("prediction")
    return test_df.select(
        *LISTING_KEY, "is_gone", probability.alias("gone_probability")
    )


def _compute_category_offsets(train_df: DataFrame) -> DataFrame:
    """Compute `shift`, each category's smoothed log odds of delisting minus the market's."""

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    delisted_count = F.sum(F.col("label") * F.col("weight"))
    total_count = F.sum("weight")
    prior = F.lit(train_df.agg(delisted_count / total_count).first()[0])
    posterior = (delisted_count + _SMOOTHING * prior) / (total_count + _SMOOTHING)
    return train_df.groupBy("category").agg(
        (log_odds(posterior) - log_odds(prior)).alias("shift")
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    vectorizer = CountVectorizer(inputCol="traits", outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        offsetCol="shift",
        regParam=0.01,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(_with_features(train_df))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "traits",
        categorical_tokens(**{name: F.col(name) for name in _BUCKETED_FEATURES}),
    )
