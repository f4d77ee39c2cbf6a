"""Running totals over groups that are too large for one task.

A window function shuffles a whole group to one task. These operators split each group into
contiguous blocks instead: each block is scanned independently and then offset by the totals of the
preceding blocks, so the group-wide window processes only one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.sources.scratch import materialize

ROWS_PER_TASK = 100_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each column in `sum_cols` gets `<name>_before`, its sum over the preceding rows, and
    `<name>_total`, its sum over the group. Each column in `max_cols` gets `<name>_before`, its
    maximum over the preceding rows. `block_id` must be non-null and non-decreasing in `order_cols`.
    """
    # Non-nullable keys let the join below preserve the window's partitioning, and let both
    # sides of the join reuse one computation of `df`.
    keyed_df = df.withColumns(
        {"_group": F.struct(*group_cols), "_block": F.coalesce(block_id, F.lit(0))}
    )
    preceding_blocks = _preceding_rows_window(["_group"], ["_block"])
    preceding_rows = _preceding_rows_window(["_block", "_group"], order_cols)

    block_totals = keyed_df.groupBy("_block", "_group").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    )
    offsets = block_totals.select(
        "_group",
        "_block",
        *(
            F.sum(name).over(Window.partitionBy("_group")).alias(f"{name}_total")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(preceding_blocks).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(
            F.max(name).over(preceding_blocks).alias(f"{name}_before")
            for name in max_cols
        ),
    )

    running_exprs = {}
    for name in sum_cols:
        within_block = F.zeroifnull(F.sum(name).over(preceding_rows))
        running_exprs[f"{name}_before"] = (
            F.zeroifnull(F.col(f"{name}_before")) + within_block
        )
    for name in max_cols:
        running_exprs[f"{name}_before"] = F.greatest(
            f"{name}_before", F.max(name).over(preceding_rows)
        )
    return (
        keyed_df.join(offsets, ["_block", "_group"])
        .withColumns(running_exprs)
        .drop("_block", "_group")
    )


def with_running_total_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_col: str,
    row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `<sum_col>_before` as `with_running_totals` does, for an ordering with no natural blocks.

    If `row_count` exceeds `rows_per_task`, the rows are range-partitioned evenly. The result is
    materialized because Spark would sample different range boundaries on recomputation.
    """
    if row_count <= rows_per_task:
        running_sum = F.sum(sum_col).over(
            _preceding_rows_window(group_cols, order_cols)
        )
        return df.withColumn(f"{sum_col}_before", F.zeroifnull(running_sum))
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    totals = with_running_totals(
        materialize(partitioned_df), group_cols, order_cols, F.col("_range"), [sum_col]
    )
    return totals.drop("_range", f"{sum_col}_total")


def _preceding_rows_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
