"""Recommend asking prices that balance proceeds against time on the market.

A higher markup over the fair price earns more but takes longer to sell, as estimated by the
category's demand curve. The optimal markup maximizes expected proceeds after discounting for
each day until the sale.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.models import demand, fair_price
from priceloom.operators.relational import scalar_aggregate
from priceloom.operators.salting import join_lookup
from priceloom.schemas import MONEY
from priceloom.sources.scratch import materialize

# Markup search grid, in standard deviations. It spans buyer acceptance from about 100% to 0%.
_TRIALS_PER_DEVIATION, _DEVIATIONS = 20, 5


def fit_market(listings: DataFrame) -> tuple[PipelineModel | None, DataFrame]:
    """Train the fair price model and return it with each item's outcome and `fair_price`."""
    outcomes = materialize(demand.compute_item_outcomes(listings))
    model = fair_price.train(outcomes)
    return model, fair_price.with_fair_price(outcomes, model)


def recommend_asking_price(
    listings: DataFrame, daily_discount: float = 0.005
) -> DataFrame:
    """Return a recommended price and expected days to sell for each listing on the latest date.

    `daily_discount` is the fraction of proceeds the seller would give up to sell one day sooner.
    `evidence_items` counts the ended items in the listing's category, and `category_weight` is the
    weight of the category estimate relative to the market-wide one. If the market shows no price
    sensitivity, `has_evidence` is false and the recommendation falls back to the fair price.
    """
    model, outcomes = fit_market(listings)
    curves = demand.fit_demand(demand.aggregate_by_markup(outcomes))
    optima = curves.withColumn("best", _best_markup(daily_discount))
    evidence_cols = ("evidence_items", "category_weight")
    category_optima = optima.filter("NOT is_market").select(
        "category", "best", *evidence_cols
    )
    market_optimum = scalar_aggregate(optima.filter("is_market"), F.max("best"))

    active_df = listings.filter(
        F.col("snapshot_date") == scalar_aggregate(listings, F.max("snapshot_date"))
    )
    enriched_df = join_lookup(
        active_df, category_optima, ["category"], "item_id", "left"
    )
    enriched_df = fair_price.with_fair_price(enriched_df, model)
    price = F.col("fair_price") * F.coalesce("best.markup", F.lit(1.0))
    return enriched_df.withColumn("best", F.coalesce("best", market_optimum)).select(
        "item_id",
        "category",
        "price",
        "fair_price",
        F.when(price < 0.01, 0.01)
        .otherwise(price)
        .try_cast(MONEY)
        .alias("recommended_price"),
        F.col("best.days").alias("expected_days_on_offer"),
        (F.col("fair_price") * F.col("best.value")).alias("expected_proceeds"),
        F.isnotnull("best").alias("has_evidence"),
        *(F.zeroifnull(name).alias(name) for name in evidence_cols),
    )


def _best_markup(daily_discount: float) -> Column:
    """Return a curve's optimal `markup`, discounted `value` and `days` to sell.

    The result is null if the curve has no buyers.
    """

    def evaluate_markup(step: Column) -> Column:
        markup = F.exp(F.col("centre") + F.col("spread") * step / _TRIALS_PER_DEVIATION)
        rate = demand.sales_per_day(markup)
        value = markup * rate / (rate + daily_discount)
        return F.struct(
            value.alias("value"), markup.alias("markup"), (1 / rate).alias("days")
        )

    max_step = F.lit(_TRIALS_PER_DEVIATION * _DEVIATIONS)
    optimum = F.array_max(F.transform(F.sequence(-max_step, max_step), evaluate_markup))
    return F.when(F.col("buyers_per_day") > 0, optimum)
