"""Hedonic price model in which each title word and attribute has a learned price multiplier.

A ridge regression on log price is fitted twice. Residuals from the first fit identify outliers,
such as placeholder prices and misplaced decimal points, which are downweighted in the second.
Rare words are kept: all words are hashed into a sparse vector sized to the vocabulary.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.analysis.items import days_before_latest, get_earliest_snapshots
from priceloom.functions import measures
from priceloom.functions.text import title_words
from priceloom.models.ridge import fit_sharded
from priceloom.models.traits import categorical_tokens
from priceloom.schemas import DOUBLE
from priceloom.sources.scratch import materialize

FEATURE_COLUMNS = (
    "listing_title",
    "category",
    "item_condition",
    "seller_location",
    "shipping_cost",
)
NEW_WITHIN_DAYS = 14

# Eight features per word keep hash collisions rare. The model is a single vector, so its length is
# capped: beyond a million words collisions increase, but no word is dropped.
_FEATURES_PER_WORD, _MOST_FEATURES = 8, 2**23
# Up to 1 MB, collecting the gradient on each iteration is cheaper than shuffling it.
_MAX_COLLECTED_FEATURES = 2**17
_ITERATIONS = 40
_RIDGE_PENALTY = 0.5
_OUTLIER_FACTOR = 5
_LOWEST_PRICE, _HIGHEST_PRICE = 0.01, 1e15


def get_first_snapshots(listings: DataFrame) -> DataFrame:
    """Return each item's first snapshot if its price is positive, so training sees it only once."""
    return get_earliest_snapshots(listings, "price", *FEATURE_COLUMNS).filter(
        F.col("price") > 0
    )


def train(offers: DataFrame) -> PipelineModel | None:
    """Fit the model to `offers`, whose prices must be positive. Return None for empty input."""
    train_df = materialize(
        _with_features(offers).select("traits", F.log("price").alias("label"))
    )
    count = train_df.count()
    if not count:
        return None
    (vocab_size,) = (
        train_df.select(F.explode("traits")).agg(F.approx_count_distinct("col")).first()
    )
    num_features = min(_FEATURES_PER_WORD * vocab_size + 4096, _MOST_FEATURES)
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY / count,
        standardization=False,
        solver="l-bfgs",
        maxIter=_ITERATIONS,
    )

    def fit(df: DataFrame) -> LinearRegressionModel:
        is_small_model = num_features <= _MAX_COLLECTED_FEATURES
        return (
            regression.fit(df)
            if is_small_model
            else fit_sharded(regression, df, num_features)
        )

    features_df = hasher.transform(train_df)
    abs_residual = F.abs(F.col("label") - F.col("prediction"))
    weight = F.when(abs_residual <= math.log(_OUTLIER_FACTOR), 1.0).otherwise(0.01)
    weighted_df = fit(features_df).transform(features_df).withColumn("weight", weight)
    regression.setWeightCol("weight")
    return PipelineModel([hasher, fit(weighted_df.drop("prediction"))])


def with_fair_price(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `fair_price`, predicted from `FEATURE_COLUMNS` only, or null if `model` is None."""
    if model is None:
        return df.withColumn("fair_price", F.lit(None).cast(DOUBLE))
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(_LOWEST_PRICE)), F.lit(_HIGHEST_PRICE)
    )
    return model.transform(_with_features(df)).select(
        *df.columns, estimate.alias("fair_price")
    )


def price_new_items(
    listings: DataFrame, model_path: str, new_within_days: int = NEW_WITHIN_DAYS
) -> DataFrame:
    """Train on older items, save the model to a new path, and predict prices for new items."""
    is_new = days_before_latest(listings) < new_within_days
    offers = materialize(get_first_snapshots(listings).withColumn("is_new", is_new))
    model = train(offers.filter(~F.col("is_new")))
    if model:
        model.save(model_path)
    return with_fair_price(offers.filter("is_new"), model).select(
        "item_id", "price", "fair_price"
    )


def _with_features(df: DataFrame) -> DataFrame:
    attribute_tokens = categorical_tokens(
        category=F.col("category"),
        condition=F.col("item_condition"),
        location=F.col("seller_location"),
        free_shipping=measures.ships_free(),
    )
    return df.withColumn(
        "traits", F.concat(title_words(F.col("listing_title")), attribute_tokens)
    )
