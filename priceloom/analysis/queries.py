"""Named reports that run each analysis on a data directory with default parameters."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.analysis import (
    categories,
    category_page,
    distribution,
    findings,
    items,
    overview,
    relisting,
    sales,
    selection,
    sketches,
    slices,
    titles,
    trends,
)
from priceloom.analysis.selection import Selection
from priceloom.sources.datasets import (
    read_item_endings,
    read_listings,
    read_numbered_listings,
    scan_raw,
)

SAVED_SELECTIONS = {
    "all": Selection(),
    "january": Selection(
        categories=("Gadgets", "House & Yard"),
        first_date=date(2026, 1, 1),
        last_date=date(2026, 1, 31),
    ),
    "resale": Selection(
        conditions=("Used", "Refurbished"), locations=("CN", "GB", None)
    ),
    "one_day": Selection(
        buckets=("High",), first_date=date(2026, 2, 3), last_date=date(2026, 2, 3)
    ),
    "stargazing": Selection(categories=("Stargazing",)),
}


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean asking price."""
    return categories.rank_categories_by_mean_price(read_listings(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily mean price with that of its previous snapshot."""
    return categories.day_over_day_change(read_listings(spark, data_dir))


def top_listings_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced rows of each category."""
    return categories.top_listings(read_listings(spark, data_dir))


def price_spread_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range of each category with more than 100 rows."""
    return categories.compute_price_spreads(read_listings(spark, data_dir))


def price_by_shipping_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price of listings with free and with paid shipping."""
    return categories.price_by_shipping_type(read_listings(spark, data_dir))


def free_shipping_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between free shipping and price per category and condition."""
    return categories.free_shipping_correlation(read_listings(spark, data_dir))


def price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest price growth over the previous calendar day, overall and per category."""
    return overview.price_growth(read_listings(spark, data_dir))


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest mean price, overall and per day."""
    return category_page.top_category(read_listings(spark, data_dir))


def top_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller location with the most listings and its share, overall and per category."""
    return category_page.top_location(read_listings(spark, data_dir))


def category_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category page's KPI cards: top category and location, spread, high-price rate."""
    return category_page.cards(read_listings(spark, data_dir))


def measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures for every combination of the category and date filters."""
    return slices.measures_by_slice(read_listings(spark, data_dir))


def selection_cards(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Build the KPI cards of both dashboard pages for each saved filter selection."""
    return selection.compute_selection_cards(read_listings(spark, data_dir), selections)


def sold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, sale prices and time to sale of ended listings, per category and month."""
    listings = read_numbered_listings(spark, data_dir)
    return sales.sold_prices(read_item_endings(spark, data_dir), listings)


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the dashboard's filters."""
    return slices.slicer_values(read_listings(spark, data_dir))


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide daily price and shipping trend."""
    return overview.market_trend(read_listings(spark, data_dir))


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of listings by item condition."""
    return overview.condition_mix(read_listings(spark, data_dir))


def location_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each category's listings by seller location."""
    return category_page.location_mix(read_listings(spark, data_dir))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each category's listings by price bucket."""
    return category_page.bucket_distribution(read_listings(spark, data_dir))


def top_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced listings on the latest snapshot date."""
    return overview.top_active_listings(read_listings(spark, data_dir))


def finding_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of daily headline metrics and how often each subject ranks first."""
    return findings.finding_ranges(read_listings(spark, data_dir))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to one of four equal-sized price quartiles within its category."""
    return distribution.price_quartiles(read_listings(spark, data_dir))


def competitive_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of current prices, including shipping, by category and condition."""
    return distribution.competitive_price_band(read_listings(spark, data_dir))


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitors priced below each listing and those priced within 5% of it."""
    return distribution.price_position(read_listings(spark, data_dir))


def robust_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, median and trimmed mean price per category."""
    return distribution.robust_daily_prices(read_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows priced above Q3 * 10 or below Q1 / 10 for their category."""
    return distribution.price_outliers(read_listings(spark, data_dir))


def price_by_listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median price per category and listing age band."""
    return distribution.price_by_listing_age(read_listings(spark, data_dir))


def price_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each category's price distribution between snapshot dates."""
    return distribution.distribution_shift(read_listings(spark, data_dir))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price changes between consecutive snapshots."""
    return items.find_price_changes(read_listings(spark, data_dir))


def week_ago_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with the item's price as of a week earlier."""
    return items.get_prices_as_of(read_listings(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each category by calendar month and year."""
    return trends.monthly_rollup(read_listings(spark, data_dir))


def rolling_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's rolling mean price and volatility over seven calendar days."""
    return trends.rolling_mean_price(read_listings(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per category from items matched across successive dates."""
    return trends.matched_price_index(read_listings(spark, data_dir))


def price_move_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily changes in the market's mean price into price and mix effects."""
    return trends.price_move_breakdown(read_listings(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's next daily mean price using exponential smoothing."""
    return trends.forecast_mean_price(read_listings(spark, data_dir))


def title_word_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words associated with higher or lower prices within a category."""
    return titles.compute_word_premiums(read_listings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items whose titles describe the same product, with their price difference."""
    return titles.find_comparable_listings(read_listings(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to a product group and add the group's price range."""
    return titles.assign_product_groups(read_listings(spark, data_dir))


def relist_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each item back through its relistings to the original listing."""
    return relisting.relist_chains(read_listings(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price percentiles."""
    return sketches.estimate_price_percentiles(read_listings(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row's price quartile, assigning equal prices to the same quartile."""
    return sketches.estimate_price_quartiles(read_listings(spark, data_dir))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct item count over the trailing four weeks."""
    return sketches.estimate_trailing_distinct_items(read_listings(spark, data_dir))


def approx_repeated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent items that make up at least 0.2% of the raw table."""
    return sketches.find_frequent_items(scan_raw(spark, data_dir))
