"""Day-to-day stability of the market's headline metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis.tallies import pre_aggregate
from priceloom.functions.money import mean_of


def finding_ranges(listings: DataFrame) -> DataFrame:
    """Compute metrics for findings such as "75-77% ship free" or "always the top-priced category".

    Returns one row per `finding` and `subject`: each category's mean price, each location's share
    of listings, and the market-wide free shipping and new condition rates. Each row covers the
    days on which the subject appears, with the pooled value, the minimum and maximum daily values,
    and the number of days on which the subject ranked first, including ties.
    """

    def build_metric(finding: str, subject: Column, numerator_col: str) -> Column:
        return F.struct(
            F.lit(finding).alias("finding"),
            subject.alias("subject"),
            F.col(numerator_col).alias("part"),
        )

    null_subject = F.lit(None).cast("string")
    metrics = F.array(
        build_metric("category_avg_price", F.col("category"), "price_sum"),
        build_metric("location_share", F.col("seller_location"), "total_listings"),
        build_metric("free_shipping_rate", null_subject, "free_listings"),
        build_metric("new_condition_rate", null_subject, "new_listings"),
    )
    daily_totals = (
        pre_aggregate(listings, "snapshot_date", "category", "seller_location")
        .select("snapshot_date", "total_listings", F.inline(metrics))
        .groupBy("finding", "subject", "snapshot_date")
        .agg(F.sum("part").alias("part"), F.sum("total_listings").alias("rows"))
    )

    daily_window = Window.partitionBy("finding", "snapshot_date")
    value = F.col("value")
    is_share = F.col("finding") == "location_share"
    denominator = F.when(is_share, F.sum("rows").over(daily_window)).otherwise(
        F.col("rows")
    )
    return (
        daily_totals.withColumn("whole", denominator)
        .withColumn("value", mean_of(F.col("part"), F.col("whole")))
        .withColumn("leads", value == F.max(value).over(daily_window))
        .groupBy("finding", "subject")
        .agg(
            mean_of(F.sum("part"), F.sum("whole")).alias("overall_value"),
            F.min(value).alias("lowest_value"),
            F.max(value).alias("highest_value"),
            F.count("*").alias("snapshot_days"),
            F.count_if("leads").alias("leading_days"),
        )
    )
