"""Hilbert curve indexing using only built-in Spark functions.

Each step is a separate projection. A single nested expression would duplicate every step's inputs
and grow exponentially, whereas a chain of projections compiles to a few lines in one loop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.relational import with_column_evaluated_once


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the coordinate columns `axes` with their Hilbert index in `output_col`.

    Coordinates must be below `2 ** bits`. Cells with consecutive indexes are adjacent.
    Implements the transform of Skilling (2004).
    """
    if not 0 < len(axes) * bits < 64:
        raise ValueError(
            "a curve index needs at least one dimension and fewer than 64 bits"
        )
    # Stop the optimizer collapsing the projections into one expression when the axes are constant.
    for axis in axes:
        df = with_column_evaluated_once(df, axis, F.col(axis))
    first_axis, *other_axes = axes
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        df = df.withColumn(
            first_axis, _xor(first_axis, _bit(first_axis, level) * low_mask)
        )
        for axis in other_axes:
            is_set = _bit(axis, level) == 1
            swap_mask = F.when(is_set, 0).otherwise(
                _xor(first_axis, F.col(axis)).bitwiseAND(low_mask)
            )
            flip_mask = F.when(is_set, low_mask).otherwise(swap_mask)
            df = df.withColumns(
                {first_axis: _xor(first_axis, flip_mask), axis: _xor(axis, swap_mask)}
            )

    # Interleaving the bits of the transformed coordinates gives the Gray code of the index.
    shifts = range(len(axes) * bits - 1, -1, -1)
    gray_bits = [_bit(axis, level) for level in reversed(range(bits)) for axis in axes]
    gray_code = sum(map(F.shiftleft, gray_bits, shifts))
    df = df.withColumn(output_col, gray_code).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_col, _xor(output_col, F.shiftright(output_col, shift))
        )
    return df


def _bit(col_name: str, position: int) -> Column:
    return F.bit_get(col_name, F.lit(position)).cast("long")


def _xor(col_name: str, other: Column) -> Column:
    return F.col(col_name).bitwiseXOR(other)
