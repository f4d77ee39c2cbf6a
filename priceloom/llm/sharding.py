"""Hilbert curve sharding on metadata columns, so that a filter on any of them can prune shards.

Each dimension is quantised into cells of roughly equal row count. Rows are sorted by their cell's
Hilbert index and split into contiguous shards, using only built-in Spark functions.

The sort is range-partitioned on the index and a tie-breaker, so neither a skewed cell nor a shard
has to fit in one task. Long documents cluster on the curve, so ranges are balanced by bytes rather
than rows. Range boundaries and counts are computed from the sort keys alone; full rows are shuffled
once and never materialized.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from priceloom.llm.hilbert import with_hilbert_index
from priceloom.operators.relational import scalar_aggregate
from priceloom.operators.running import with_running_total_by_range, with_running_totals
from priceloom.sources.scratch import materialize

CELL_BITS = 8
RANGE_BYTES = 128 * 1024 * 1024

_RANGES_PER_PARTITION = 16
_SAMPLES_PER_RANGE = 100
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    tie_breakers: Sequence[Column | str],
    weight: Column | None = None,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the zero-based row number in the shard.

    Shard row counts differ by at most one. Given a non-negative `weight` such as a size in bytes
    (null counts as zero), each shard's total is instead within one row's weight of the mean.

    Dimensions may be numeric, string or temporal, and nulls sort first. Rows in a cell are ordered
    by `tie_breakers`; duplicate rows get consecutive positions. Input columns with any of the three
    new names are replaced, and all others are preserved. `rows` is evaluated several times, so it
    must be deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    points = rows.select(
        F.struct("*"),
        F.struct(*tie_breakers),
        F.lit(1) if weight is None else weight,
        *dimensions,
    ).toDF("row", "tie", "weight", *value_cols)
    points = points.withColumn("bytes", _estimate_row_bytes(F.col("row"), rows.schema))

    num_rows = points.count()
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    for axis, value, cuts in zip(
        axes,
        value_cols,
        _compute_cell_boundaries(points.select(*value_cols), num_rows, bits),
    ):
        points = _with_bucket_index(points, value, cuts, axis)
    points = with_hilbert_index(points.drop(*value_cols), axes, bits, "curve_index")
    points = points.withColumn("key", F.struct("curve_index", "tie", "weight"))
    keys = materialize(points.select("key", "bytes"))
    ranges = _RangePartitions.of(keys)

    if weight is None:
        starts = [-(-shard * num_rows // shards) for shard in range(shards)]
    else:
        starts = _compute_weighted_shard_starts(ranges.sort(keys), shards)
    sharded = _with_bucket_index(
        ranges.sort(points.select("key", "row")), "position", starts, "shard"
    )
    slot = F.col("position") - F.get(
        _typed_array_literal(sharded, "position", starts), "shard"
    )
    new_columns = {
        "curve_index": F.col("key.curve_index"),
        "shard": F.col("shard"),
        "slot": slot,
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write Parquet partitioned by shard to a new directory, along with per-shard `bounds`."""
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(f"{path}/rows")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(f"{path}/rows")
    compute_shard_bounds(written, dimensions).write.parquet(f"{path}/bounds")


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return one row per `shard` with the min (`low`) and max (`high`) of each dimension."""
    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(*bounds)


def read_shards(
    spark: SparkSession, path: str, box: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the inclusive ranges in `box`, pruning shards by their bounds."""
    rows = spark.read.parquet(f"{path}/rows")
    bounds = spark.read.parquet(f"{path}/bounds")
    for name, (low, high) in box.items():
        rows = rows.filter(F.col(name).between(low, high))
        bounds = bounds.filter(
            (F.col(name)["low"] <= high) & (F.col(name)["high"] >= low)
        )
    return rows.filter(
        F.col("shard").isin(bounds.agg(F.collect_list("shard")).first()[0])
    )


def _compute_cell_boundaries(values: DataFrame, count: int, bits: int) -> list[list]:
    """Return the lower bounds of `2 ** bits` equal-frequency cells per column, as strings."""
    names = values.columns
    axis_structs = (
        F.struct(
            F.lit(axis).alias("axis"),
            *(F.when(F.lit(name == axis), F.col(name)).alias(name) for name in names),
        )
        for axis in names
    )
    value_counts = materialize(
        values.select(F.inline(F.array(*axis_structs))).groupBy("axis", *names).count()
    )
    cumulative = with_running_total_by_range(
        value_counts, ["axis"], names, "count", count, rows_per_task=0
    )
    quantile = (F.col("count_before") + F.col("count") / 2) / max(count, 1)
    cells = cumulative.groupBy(F.floor(quantile * 2**bits).alias("cell"))
    cell_mins = cells.agg(
        *(F.min(name).cast("string").alias(name) for name in names)
    ).collect()
    return [
        _backfill_lower_bounds({row.cell: row[name] for row in cell_mins}, 2**bits)
        for name in names
    ]


@dataclass(frozen=True)
class _RangePartitions:
    """Range partitions of the sort order, one per task, with their lower bounds and row offsets.

    There is one range per shuffle partition, or up to 16 if they would otherwise exceed
    `RANGE_BYTES`. Boundaries are sampled but only affect load balancing: row positions are exact.
    """

    cuts: list
    starts: list[int]

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build ranges of roughly equal byte size from the `key` and `bytes` columns."""
        total_bytes = keys.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        min_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = min(
            max(min_ranges, -(-total_bytes // RANGE_BYTES)),
            _RANGES_PER_PARTITION * min_ranges,
        )

        # Sample rows in proportion to size; each sampled row represents at least `interval` bytes.
        num_samples = num_ranges * _SAMPLES_PER_RANGE
        interval = total_bytes / num_samples
        is_sampled = F.shiftrightunsigned(
            F.xxhash64("key"), 11
        ) / 2**53 * interval < F.col("bytes")
        sample_weight = F.sum(F.greatest("bytes", F.lit(interval))).alias("bytes")
        sample = materialize(keys.filter(is_sampled).groupBy("key").agg(sample_weight))
        cumulative = with_running_total_by_range(
            sample, [], ["key"], "bytes", num_samples, rows_per_task=0
        )
        quantile = F.col("bytes_before") / scalar_aggregate(sample, F.sum("bytes"))
        by_range = cumulative.withColumn(
            "range", F.floor(quantile * num_ranges)
        ).groupBy("range")
        cuts = _backfill_lower_bounds(
            dict(by_range.agg(F.to_json(F.min("key"))).collect()), num_ranges
        )

        row_counts = dict(
            _with_bucket_index(keys, "key", cuts, "range")
            .groupBy("range")
            .count()
            .collect()
        )
        return cls(
            cuts,
            list(
                accumulate((row_counts.get(i, 0) for i in range(num_ranges)), initial=0)
            ),
        )

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort rows, adding `range` and a zero-based `position`. Keys must match those in `of`."""
        bucketed = _with_bucket_index(rows, "key", self.cuts, "range")
        partitioned = bucketed.repartitionById(len(self.cuts), "range")
        local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        sorted_rows = partitioned.sortWithinPartitions("key.curve_index", "key")
        indexed = sorted_rows.withColumn("position", local_index)
        range_offset = F.get(
            _typed_array_literal(indexed, "position", self.starts), "range"
        )
        return indexed.withColumn("position", range_offset + F.col("position"))


def _estimate_row_bytes(row: Column, schema: StructType) -> Column:
    """Estimate row size: string and binary lengths, plus 8 bytes per column and array element."""
    size = F.lit(8 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(row[field.name]))
        elif isinstance(field.dataType, ArrayType):
            size += 8 * F.zeroifnull(F.array_size(row[field.name])).cast("long")
    return size


def _compute_weighted_shard_starts(placed: DataFrame, shards: int) -> list:
    """Return each shard's start position, assigning rows by their cumulative weight midpoint."""
    weights = placed.select(
        "range", "position", F.zeroifnull("key.weight").alias("weight")
    )
    cumulative = with_running_totals(
        weights, [], ["position"], F.col("range"), ["weight"]
    )
    quantile = F.try_divide(
        F.col("weight_before") + F.col("weight") / 2, "weight_total"
    )
    shard = F.least(F.floor(F.zeroifnull(quantile) * shards), F.lit(shards - 1))
    return _backfill_lower_bounds(
        dict(cumulative.groupBy(shard).min("position").collect()), shards
    )


def _backfill_lower_bounds(bucket_mins: Mapping[int, Any], count: int) -> list:
    """Return each bucket's lower bound, backfilling from the next non-empty bucket, if any."""
    cuts = [None]
    for i in reversed(range(count)):
        cuts.append(cuts[-1] if bucket_mins.get(i) is None else bucket_mins[i])
    return cuts[:0:-1]


def _with_bucket_index(
    rows: DataFrame, value: str, cuts: Sequence, name: str
) -> DataFrame:
    """Add the index of the last boundary <= `value`, by binary search over the ascending `cuts`."""
    bounds = _typed_array_literal(rows, value, cuts)
    rows = rows.withColumn(name, F.lit(0))
    for level in reversed(range((len(cuts) - 1).bit_length())):
        candidate = F.col(name) + (1 << level)
        meets_bound = F.col(value) >= F.get(bounds, candidate)
        rows = rows.withColumn(
            name, F.when(meets_bound, candidate).otherwise(F.col(name))
        )
    return rows


def _typed_array_literal(rows: DataFrame, name: str, values: Sequence) -> Column:
    """Build an array literal with elements of column `name`'s type. Pass structs as JSON strings.

    Encoding the array as a single string keeps the query plan small regardless of its length.
    """
    element_type = rows.schema[name].dataType
    if isinstance(element_type, StructType):
        json_elements = ",".join(value or "null" for value in values)
        return F.from_json(F.lit(f"[{json_elements}]"), ArrayType(element_type))
    strings = F.from_json(F.lit(json.dumps(values)), "array<string>")
    return strings.cast(ArrayType(element_type))
