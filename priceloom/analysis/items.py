"""Item-level history across snapshots.

The clean table has one row per item and day, so the number of days bounds the size of an item's
window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from priceloom.functions.money import percent_change
from priceloom.operators.relational import first_per_key, last_per_key, scalar_aggregate
from priceloom.schemas import LISTING_KEY

# An item with no snapshot for this many days is considered delisted.
INACTIVE_AFTER_DAYS = 7

_STATE_COLUMNS = (
    "listing_title",
    "category",
    "price",
    "shipping_cost",
    "item_condition",
)


def item_history_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by date, with range frames in days."""
    return Window.partitionBy("item_id").orderBy(F.unix_date("snapshot_date"))


def get_earliest_snapshots(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given columns of each item's earliest snapshot."""
    return first_per_key(
        listings.select(*LISTING_KEY, *columns), ["item_id"], ["snapshot_date"]
    )


def get_latest_snapshots(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given columns of each item's latest snapshot."""
    return last_per_key(
        listings.select(*LISTING_KEY, *columns), ["item_id"], ["snapshot_date"]
    )


def days_before_latest(listings: DataFrame, date_col: str = "snapshot_date") -> Column:
    """Return the number of days from `date_col` to the latest snapshot date in `listings`."""
    return F.datediff(scalar_aggregate(listings, F.max("snapshot_date")), date_col)


def with_previous_price(listings: DataFrame) -> DataFrame:
    """Add the `previous_date` and `previous_price` of the item's previous snapshot."""
    return listings.withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(item_history_window()),
            "previous_price": F.lag("price").over(item_history_window()),
        }
    )


def is_inactive_after(days: int) -> Column:
    """Check whether a row's item has no snapshot within the next `days` calendar days."""
    gap_days = F.datediff(
        F.lead("snapshot_date").over(item_history_window()), "snapshot_date"
    )
    return F.coalesce(gap_days > days, F.lit(True))


def find_price_changes(listings: DataFrame) -> DataFrame:
    """Return the snapshots whose price differs from the item's previous snapshot."""
    price = F.col("price")
    previous = F.col("previous_price")
    changes = with_previous_price(listings.select(*LISTING_KEY, "price")).filter(
        price != previous
    )
    return changes.withColumn("pct_change", percent_change(price, previous))


def get_prices_as_of(listings: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each price with the item's latest price at least `lookback_days` days earlier."""
    as_of_window = item_history_window().rangeBetween(
        Window.unboundedPreceding, -lookback_days
    )
    price_pairs = listings.select(
        *LISTING_KEY,
        "price",
        F.last("snapshot_date").over(as_of_window).alias("earlier_date"),
        F.last("price").over(as_of_window).alias("earlier_price"),
    )
    return price_pairs.withColumn(
        "price_difference", F.col("price") - F.col("earlier_price")
    )


def build_price_intervals(listings: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals of unchanged price and shipping cost for each item.

    `valid_to` is the start of the next interval (exclusive), or null for the current interval.
    """
    pricing = F.struct("price", "shipping_cost")
    has_changed = ~pricing.eqNullSafe(F.lag(pricing).over(item_history_window()))
    with_start_dates = listings.withColumn(
        "opened_on", F.when(has_changed, F.col("snapshot_date"))
    )
    intervals = (
        with_start_dates.withColumn(
            "valid_from", F.max("opened_on").over(item_history_window())
        )
        .groupBy("item_id", "valid_from", "price", "shipping_cost")
        .agg(F.max("snapshot_date").alias("last_seen"), F.count("*").alias("snapshots"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("item_id").orderBy("valid_from")
    )
    detail_cols = ("last_seen", "price", "shipping_cost", "snapshots")
    return intervals.select(
        "item_id", "valid_from", valid_to.alias("valid_to"), *detail_cols
    )


def to_item_states(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to an item state record covering only that snapshot date."""
    return snapshots.select(
        "item_id",
        F.col("snapshot_date").alias("first_seen"),
        F.col("snapshot_date").alias("last_seen"),
        *_STATE_COLUMNS,
        F.col("price").alias("min_price"),
        F.col("price").alias("max_price"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per item, with its latest values, date range and price range.

    The result is unaffected by input order or duplicate rows.
    """
    merged = states.groupBy("item_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", *_STATE_COLUMNS)).alias("newest"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return merged.select("item_id", "first_seen", "newest.*", "min_price", "max_price")
