"""Relational helpers shared by the jobs and analyses."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`.

    This uses an aggregation, so each task shuffles one row per key regardless of skew.
    """
    return _pick_per_key(df, key_cols, order_cols, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`; see `first_per_key`."""
    return _pick_per_key(df, key_cols, order_cols, F.max_by)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys`, treating nulls as equal, as `groupBy` does."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a plain projection into every filter that references it, which would
    parse a JSON string several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, which scans can use as a filter."""
    return df.agg(agg_expr).scalar()


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by the date range, not row count."""
    return sorted(df.agg(F.collect_set(date_col)).first()[0])


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(values, F.struct(*order_cols)).alias("_picked")
    )
    return deduped_df.select(*key_cols, "_picked.*").select(*df.columns)
