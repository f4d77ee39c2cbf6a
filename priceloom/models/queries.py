"""Named reports that run each model on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.models import (
    asking_price,
    delisting,
    demand,
    fair_price,
    price_index,
    segments,
    title_category,
)
from priceloom.sources.datasets import read_listings
from priceloom.sources.scratch import create_scratch_folder


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the budget and premium price segments for each category."""
    return segments.price_segments(read_listings(spark, data_dir))


def item_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-wide price index that controls for item fixed effects."""
    return price_index.item_adjusted_index(read_listings(spark, data_dir))


def fair_price_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the fair price model, then price items first seen in the last two weeks."""
    model_path = (
        model_path or (create_scratch_folder(spark, "model") / "fair_price").path
    )
    return fair_price.price_new_items(read_listings(spark, data_dir), model_path)


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each new or uncategorized item from its title."""
    return title_category.categorize_new_items(read_listings(spark, data_dir))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of delisting within a week, with the actual outcome."""
    return delisting.delisting_risk(read_listings(spark, data_dir))


def demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale and exit rates by category and markup over fair price."""
    _, outcomes = asking_price.fit_market(read_listings(spark, data_dir))
    return demand.demand_curves(outcomes)


def recommend_asking_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a price for each active listing, balancing proceeds against time on the market."""
    return asking_price.recommend_asking_price(read_listings(spark, data_dir))
