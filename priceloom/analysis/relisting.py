"""Trace items relisted under a new id back to their original listing.

An item's predecessor is the item with the same title and location that ended most recently,
within a maximum gap, before it first appeared. Among items ending on the same day, only the lowest
id is eligible, so there is at most one candidate per calendar day however many items share a title
and location. A single backward pass over the candidates resolves a chain of any length, without
iterating over the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.cleaning import is_missing
from priceloom.operators.relational import with_column_evaluated_once
from priceloom.operators.salting import salted_join, hot_key_salt_count
from priceloom.sources.scratch import materialize

_RELIST_KEY = ("listing_title", "seller_location")
_LINK_COLUMNS = ("item_id", "first_seen", "price")


def relist_chains(listings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Return each item's root listing, relist depth, and days and price change since the root."""
    items = materialize(_get_item_lifespans(listings))
    salt_count = hot_key_salt_count(items, _RELIST_KEY)
    with_candidates = salted_join(
        items,
        _get_predecessor_candidates(items),
        _RELIST_KEY,
        salt_count,
        "item_id",
        "left",
    )
    days_on_offer = F.datediff("last_seen", "chain.root.first_seen") + 1
    return with_column_evaluated_once(
        with_candidates, "chain", _chain(max_gap_days)
    ).select(
        "item_id",
        F.col("chain.root.item_id").alias("root_item_id"),
        F.col("chain.depth").alias("relist_depth"),
        days_on_offer.cast("long").alias("days_on_offer"),
        (F.col("price") - F.col("chain.root.price")).alias("price_change"),
    )


def _get_item_lifespans(listings: DataFrame) -> DataFrame:
    """Return each item's initial title, location and price, with its first and last seen dates."""
    lifespans = listings.groupBy("item_id").agg(
        F.min_by(F.struct(*_RELIST_KEY, "price"), "snapshot_date").alias("origin"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    return lifespans.select("item_id", "origin.*", "first_seen", "last_seen")


def _get_predecessor_candidates(items: DataFrame) -> DataFrame:
    """Collect one candidate predecessor per end date for each title and location, latest first."""
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("last_seen", "link")), asc=False
    )
    return (
        items.filter(~is_missing(F.col("listing_title")))
        .groupBy(*_RELIST_KEY, "last_seen")
        .agg(F.min(F.struct(*_LINK_COLUMNS)).alias("link"))
        .groupBy(*_RELIST_KEY)
        .agg(sorted_candidates.alias("endings"))
    )


def _chain(max_gap_days: int) -> Column:
    """Fold over the candidates in `endings` to find the `root` and `depth` of an item's chain."""

    def extend_chain(acc: Column, candidate: Column) -> Column:
        gap_days = F.datediff(acc["root"]["first_seen"], candidate["last_seen"])
        extended = F.struct(
            candidate["link"].alias("root"), (acc["depth"] + 1).alias("depth")
        )
        return F.when(gap_days.between(1, max_gap_days), extended).otherwise(acc)

    initial = F.struct(
        F.struct(*_LINK_COLUMNS).alias("root"), F.lit(0).cast("long").alias("depth")
    )
    return F.coalesce(F.aggregate("endings", initial, extend_chain), initial)
