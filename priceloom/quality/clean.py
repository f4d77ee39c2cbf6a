"""Data quality audits for the clean table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis.trends import category_date_window
from priceloom.functions import cleaning, measures
from priceloom.operators.relational import scalar_aggregate
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING_KEY


def find_rule_violations(
    listings: DataFrame, categories: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Validate listings against the given rules and return one row per listing and failed check."""
    price = F.col("price")
    condition = F.col("item_condition")
    expected_total = price + cleaning.shipping_cost_or_zero(F.col("shipping_cost"))
    checks = {
        "empty_item_id": F.col("item_id") == "",
        "price_not_positive": price <= 0,
        "missing_shipping": F.col("shipping_cost").isNull(),
        "wrong_total": ~F.col("total_price").eqNullSafe(expected_total),
        "wrong_bucket": ~F.col("price_bucket").eqNullSafe(
            cleaning.price_bucket(price, rules)
        ),
        "unclean_condition": ~condition.eqNullSafe(
            cleaning.standard_condition(condition, rules)
        ),
        "unknown_category": F.col("is_tracked").isNull(),
        "created_after_snapshot": F.col("item_creation_date") > F.col("snapshot_date"),
    }
    tracked_categories = categories.select(
        "category", F.lit(True).alias("is_tracked")
    ).distinct()
    failed_checks = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    return (
        listings.join(tracked_categories, "category", "left")
        .select(*LISTING_KEY, F.explode(failed_checks).alias("check_name"))
        .filter(F.col("check_name").isNotNull())
    )


def snapshot_gaps(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the periods within the table's date range where a tracked category has no snapshot.

    Gaps are derived from consecutive snapshot dates, so no date spine is needed. Sentinel dates
    one day before and after the table's range capture leading and trailing gaps.
    """
    snapshots = listings.select("category", "snapshot_date").distinct()
    day_before_first = scalar_aggregate(listings, F.date_sub(F.min("snapshot_date"), 1))
    day_after_last = scalar_aggregate(listings, F.date_add(F.max("snapshot_date"), 1))
    boundaries = snapshots.join(categories, "category", "left_semi").unionByName(
        categories.select("category", day_after_last.alias("snapshot_date"))
    )
    prev_date = F.lag("snapshot_date").over(
        Window.partitionBy("category").orderBy("snapshot_date")
    )
    gaps = boundaries.select(
        "category",
        F.date_add(F.coalesce(prev_date, day_before_first), 1).alias("gap_start"),
        F.date_sub("snapshot_date", 1).alias("gap_end"),
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).cast("long")
    return gaps.withColumn("gap_days", gap_days).filter(F.col("gap_days") > 0)


def snapshot_volumes(
    listings: DataFrame, lookback_days: int = 14, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each category's daily row count with its mean over the preceding calendar days.

    A pull that fails early leaves no gap, just a low-volume day whose metrics cover only the
    first pages.
    """
    counts = listings.groupBy("category", "snapshot_date").agg(
        measures.total_listings()
    )
    baseline = F.avg("total_listings").over(
        category_date_window().rangeBetween(-lookback_days, -1)
    )
    is_low_volume = F.coalesce(
        F.col("total_listings") < baseline * min_ratio, F.lit(False)
    )
    return counts.withColumns({"usual_listings": baseline, "is_thin": is_low_volume})
