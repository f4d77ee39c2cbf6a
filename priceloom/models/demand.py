"""Estimate the rate at which items exit the market as a function of markup over fair price.

Snapshots do not distinguish sales from withdrawals, so the model separates them by price
sensitivity. Buyers arrive at a constant rate, and their willingness to pay is assumed log-normal,
fitted to the median and quartiles of ended items' markups. These statistics are robust to
placeholder prices, so no markups need trimming. Withdrawals are independent of the markup:

    exits per day = withdrawals per day + buyers per day * P(willingness to pay >= markup)

The split between sales and withdrawals is fitted market-wide by least squares, weighted by days
observed. If exits do not decrease with markup, the buyer rate is zero. Each category's willingness
to pay and exit rate are shrunk towards the market's, with less shrinkage as more of its items end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis.items import INACTIVE_AFTER_DAYS
from priceloom.models.fair_price import FEATURE_COLUMNS
from priceloom.operators.relational import null_safe_join, scalar_aggregate
from priceloom.sources.scratch import materialize

# Number of ended items at which the category and market estimates have equal weight.
PRIOR_WEIGHT_ITEMS = 30

# Markups are bucketed in 2% steps, so a few thousand buckets cover any price range.
_MARKUP_STEP = 0.02
_STANDARD_NORMAL_IQR = 1.349
_CURVE_KEY = ("is_market", "category")


def compute_item_outcomes(listings: DataFrame) -> DataFrame:
    """Return each item's initial price and features, `days` observed and `has_ended` flag.

    Observations are censored one week before the latest date, since later exits are unconfirmed.
    Items without a positive initial price are excluded.
    """
    cutoff = scalar_aggregate(
        listings, F.date_sub(F.max("snapshot_date"), INACTIVE_AFTER_DAYS)
    )
    items = listings.groupBy("item_id").agg(
        F.min_by(F.struct("price", *FEATURE_COLUMNS), "snapshot_date").alias("offer"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    days = F.greatest(
        F.datediff(F.least("last_seen", cutoff), "first_seen") + 1, F.lit(0)
    )
    has_ended = (F.col("last_seen") <= cutoff).alias("has_ended")
    outcomes = items.select("item_id", "offer.*", days.alias("days"), has_ended)
    return outcomes.filter(F.col("price") > 0)


def markup_bucket() -> Column:
    """Return the ratio of `price` to `fair_price`, rounded to the nearest log-scale bucket."""
    return F.exp(
        F.round(F.log(F.col("price") / F.col("fair_price")) / _MARKUP_STEP)
        * _MARKUP_STEP
    )


def aggregate_by_markup(outcomes: DataFrame) -> DataFrame:
    """Aggregate `days` and `ended_items` by `markup`, per category and market-wide (`is_market`).

    `outcomes` is the output of `compute_item_outcomes` with a `fair_price` column added.
    """
    return materialize(
        outcomes.filter(F.col("days") > 0)
        .withColumn("markup", markup_bucket())
        .groupingSets([["category", "markup"], ["markup"]], "category", "markup")
        .agg(
            (F.grouping("category") == 1).alias("is_market"),
            F.sum("days").alias("days"),
            F.count_if("has_ended").alias("ended_items"),
        )
    )


def fit_demand(counts: DataFrame) -> DataFrame:
    """Fit the parameters used by `sales_per_day`, one row per curve from `aggregate_by_markup`.

    `category_weight` is the weight given to the curve's own `evidence_items`. The rates are null
    if no item in the market has ended.
    """
    window = Window.partitionBy(*_CURVE_KEY)
    exits = F.sum("ended_items")
    cumulative_share = F.try_divide(
        exits.over(window.orderBy("markup")), exits.over(window)
    )

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("reached") >= probability, F.log("markup")))

    stddev = (quantile(0.75) - quantile(0.25)) / _STANDARD_NORMAL_IQR
    stats_df = materialize(
        counts.withColumn("reached", cumulative_share)
        .groupBy(*_CURVE_KEY)
        .agg(
            exits.alias("evidence_items"),
            quantile(0.5).alias("centre"),
            F.hypot(stddev, _MARKUP_STEP).alias("spread"),
            (exits / F.sum("days")).alias("exit_rate"),
        )
    )

    num_items = F.col("evidence_items")
    market_df = stats_df.filter("is_market")
    weight = F.when(F.col("is_market"), 1.0).otherwise(
        num_items / (num_items + PRIOR_WEIGHT_ITEMS)
    )
    smoothed = {
        name: weight * F.zeroifnull(name)
        + (1 - weight) * scalar_aggregate(market_df, F.max(name))
        for name in ("centre", "spread", "exit_rate")
    }
    shares = scalar_aggregate(
        null_safe_join(counts, market_df, _CURVE_KEY), _estimate_exit_shares()
    )
    rates = {
        "buyers_per_day": F.col("exit_rate") * shares["buyers"],
        "withdrawals_per_day": F.col("exit_rate") * shares["withdrawals"],
    }
    return materialize(
        stats_df.withColumns({**smoothed, "category_weight": weight}).withColumns(rates)
    )


def sales_per_day(markup: Column) -> Column:
    """Return the daily sale probability at `markup`. Requires the columns from `fit_demand`."""
    return F.col("buyers_per_day") * _normal_survival(markup)


def demand_curves(outcomes: DataFrame) -> DataFrame:
    """Return each `aggregate_by_markup` row with its fitted `sales_per_day` and `exits_per_day`."""
    counts = aggregate_by_markup(outcomes)
    sales_rate = sales_per_day(F.col("markup"))
    return null_safe_join(counts, fit_demand(counts), _CURVE_KEY).select(
        *_CURVE_KEY,
        "markup",
        "days",
        "ended_items",
        sales_rate.alias("sales_per_day"),
        (sales_rate + F.col("withdrawals_per_day")).alias("exits_per_day"),
        "category_weight",
    )


def _normal_survival(markup: Column) -> Column:
    """Approximate the normal survival function at log `markup`, per Bowling et al. (2009)."""
    z_score = (F.log(markup) - F.col("centre")) / F.col("spread")
    return 1 / (1 + F.exp(1.5976 * z_score + 0.07056 * z_score**3))


def _estimate_exit_shares() -> Column:
    """Aggregate a curve into non-negative estimates of `buyers` and `withdrawals` per exit."""
    survival = _normal_survival(F.col("markup"))
    days = F.col("days")
    exits = F.col("ended_items")
    mean = F.sum(survival * days) / F.sum(days)
    variance = F.sum(survival * survival * days) / F.sum(days) - mean * mean
    # Price sensitivity cannot be estimated from a single markup bucket.
    slope = F.try_divide(
        F.try_divide(F.sum(survival * exits), F.sum(exits)) - mean, variance
    )
    slope = F.when((F.count("*") > 1) & (slope > 0), slope).otherwise(0.0)
    buyers = F.least(slope, F.try_divide(F.lit(1), mean))
    return F.struct(buyers.alias("buyers"), (1 - buyers * mean).alias("withdrawals"))
