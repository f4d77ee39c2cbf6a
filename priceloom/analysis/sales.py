"""Sale price metrics for ended listings, based on item ending reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.operators.quantiles import interpolated_quantile, cumulative_price_counts
from priceloom.operators.relational import null_safe_join, last_per_key
from priceloom.operators.salting import join_lookup
from priceloom.schemas import DOUBLE, LONG
from priceloom.sources.scratch import materialize

_MONTHLY_GRAIN = ("category", "ended_year", "ended_month")


def ended_items(endings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each ended item with its `first_seen` date and last category and asking price.

    Ending reports are deduplicated by item, keeping the highest `ending_id`. Only snapshots on
    or before the end date are used, and items with no such snapshot are excluded.
    """
    latest_endings = last_per_key(endings, ["item_id"], ["ending_id"]).drop("ending_id")
    joined = join_lookup(
        listings, latest_endings.dropna(subset="item_id"), ["item_id"], "listing_id"
    )
    snapshots = joined.filter(F.col("snapshot_date") <= F.col("ended_date"))
    recency_key = F.struct(F.datediff("ended_date", "snapshot_date"), "listing_id")
    last_offers = snapshots.groupBy(*latest_endings.columns).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.min_by(F.struct("category", "price"), recency_key).alias("offer"),
    )
    return last_offers.select("*", "offer.*").drop("offer")


def sold_prices(endings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute sell-through, days to sale and sale price metrics by category and end month.

    The median and `paid_share` (total sale price divided by total asking price) include only
    sales where both prices are positive.
    """
    ended_date = F.col("ended_date")
    period_columns = {
        "ended_year": F.year(ended_date).cast(LONG),
        "ended_month": F.month(ended_date).cast(LONG),
    }
    items = materialize(
        ended_items(endings, listings).withColumns(period_columns).drop("item_id")
    )

    is_sold = F.col("outcome") == "sold"
    is_priced_sale = is_sold & (F.col("sold_price") > 0) & (F.col("price") > 0)
    sold_total, asking_total = (
        F.sum(F.when(is_priced_sale, F.col(name))) for name in ("sold_price", "price")
    )
    metrics = items.groupBy(*_MONTHLY_GRAIN).agg(
        F.count("*").alias("ended_items"),
        F.count_if(is_sold).alias("sold_items"),
        (F.count_if(is_sold) / F.count("*")).alias("sell_through"),
        F.avg(F.when(is_sold, F.datediff(ended_date, "first_seen"))).alias(
            "avg_days_to_sale"
        ),
        (sold_total.cast(DOUBLE) / asking_total.cast(DOUBLE)).alias("paid_share"),
    )
    sales = items.filter(is_priced_sale).select(
        *_MONTHLY_GRAIN, F.col("sold_price").alias("price")
    )
    median = interpolated_quantile(Decimal("0.5")).alias("median_sold_price")
    medians = (
        cumulative_price_counts(sales, _MONTHLY_GRAIN)
        .groupBy(*_MONTHLY_GRAIN)
        .agg(median)
    )
    joined = null_safe_join(metrics, medians, _MONTHLY_GRAIN, "left")
    return joined.select(*joined.drop("paid_share").columns, "paid_share")
