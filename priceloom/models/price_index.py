"""Market price index from a fixed-effects regression: log price = item effect + date effect.

Demeaning within each item eliminates the item effects. This leaves one least-squares equation per
date, with coefficients that are sums over items. Spark computes the sums, and the resulting system
is solved exactly on the driver. Its size depends only on the number of dates, not on the number
of items.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions import measures
from priceloom.sources.scratch import materialize

_ITEMS_PER_MATMUL = 2048


def item_adjusted_index(listings: DataFrame) -> DataFrame:
    """Compute the price index for each date, with the first date as base 100.

    The index is null for dates that no chain of shared items connects to the first date.
    """
    observation = F.struct(
        F.unix_date("snapshot_date").alias("day"), F.log("price").alias("log")
    )
    items = materialize(
        listings.filter(F.col("price") > 0)
        .groupBy("item_id")
        .agg(
            F.collect_list(observation).alias("sightings"),
            F.avg(F.log("price")).alias("level"),
        )
        .drop("item_id")
    )
    daily_stats = (
        items.select("level", F.inline("sightings"))
        .groupBy("day")
        .agg(
            measures.total_listings(),
            F.sum(F.col("log") - F.col("level")).alias("excess"),
        )
        .toArrow()
        .sort_by("day")
    )
    overlap = _compute_date_overlap(items, daily_stats["day"].to_numpy())
    index = 100 * np.exp(_solve_date_effects(overlap, daily_stats["excess"].to_numpy()))
    index_table = daily_stats.append_column(
        "price_index", pa.array(index, mask=np.isnan(index))
    )
    return listings.sparkSession.createDataFrame(index_table).select(
        F.date_from_unix_date("day").alias("snapshot_date"),
        "total_listings",
        "price_index",
    )


def _compute_date_overlap(items: DataFrame, dates: np.ndarray) -> np.ndarray:
    """Compute the date co-occurrence matrix, weighting each item by 1 / its observation count.

    Each task accumulates a partial sum by matrix multiplication to avoid emitting a row per pair
    of observations.
    """
    num_dates = len(dates)
    chunk_size = _ITEMS_PER_MATMUL

    def compute_partial_overlap(batches):
        partial_sum = np.zeros((num_dates, num_dates))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                item_dates = batch.column(0).slice(start, chunk_size)
                lengths = item_dates.value_lengths().to_numpy()
                item_idx = np.repeat(np.arange(len(lengths)), lengths)
                date_idx = np.searchsorted(dates, item_dates.flatten().to_numpy())
                incidence = np.zeros((len(lengths), num_dates))
                np.add.at(incidence, (item_idx, date_idx), 1)
                partial_sum += incidence.T @ (incidence / lengths[:, None])
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_idx, "weight": partial_sum.ravel()[nonzero_idx]}
        )

    repeated_items = items.filter(F.size("sightings") > 1).select("sightings.day")
    partials_df = repeated_items.mapInArrow(
        compute_partial_overlap, "cell long, weight double"
    )
    totals = partials_df.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    overlap = np.zeros(num_dates * num_dates)
    overlap[totals["cell"].to_numpy()] = totals["weight"].to_numpy()
    return overlap.reshape(num_dates, num_dates)


def _solve_date_effects(overlap: np.ndarray, demeaned_sums: np.ndarray) -> np.ndarray:
    """Solve the normal equations for dates connected to the first date, fixing its effect at 0."""
    is_connected = np.arange(len(demeaned_sums)) == 0
    frontier = is_connected
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~is_connected
        is_connected = is_connected | frontier

    free_idx = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], demeaned_sums[free_idx]
    )
    return effects
