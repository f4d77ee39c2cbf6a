"""Key salting to spread the hot keys of a skewed join across tasks.

Each key gets as many salts as it needs (`tiles`). Each row on one side is assigned one salt
(`tile`), each row on the other side is replicated for every salt, and the salt is added to the join
key. Unlike AQE skew join handling, this works in any plan, and before a key's output grows large.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.relational import null_safe_join
from priceloom.sources.scratch import materialize_and_check_size

ROWS_PER_SALT = 256
SALTS_PER_PARTITION = 4

# The minimum support that Spark's `freqItems` accepts.
_MIN_HOT_KEY_SUPPORT = 1e-4


def required_salt_count(rows_per_salt: int = ROWS_PER_SALT) -> Column:
    """Aggregate a key's rows to `tiles`, the salt count that gives about `rows_per_salt` rows each."""
    return F.ceil(F.count("*") / rows_per_salt).alias("tiles")


def hot_key_salt_count(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return the salt count for each hot key, or null for keys that need no salting.

    The count keeps the rows per salt well below the size of an average shuffle partition.
    `freqItems` finds at most 10,000 candidate keys without shuffling the rows, and a second pass
    counts them. Across all keys, this yields a few salts per shuffle partition.
    """
    target_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*key_cols)
    hashes = rows.select(key_hash.alias("key"))
    candidates = hashes.stat.freqItems(
        ["key"], max(1 / target_salts, _MIN_HOT_KEY_SUPPORT)
    ).first()[0]
    counts = (
        hashes.groupBy(F.when(F.col("key").isin(candidates), F.col("key")))
        .count()
        .collect()
    )

    total = sum(count for _, count in counts)
    keys_by_salt_count = defaultdict(list)
    for candidate, count in counts:
        if candidate is not None and count * target_salts > total:
            required_salts = min(count, -(-count * target_salts // total))
            keys_by_salt_count[1 << (required_salts - 1).bit_length()].append(candidate)
    cases = (
        F.when(key_hash.isin(keys), salt_count)
        for salt_count, keys in keys_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("int"))


class Lookup:
    """A lookup table with few rows per key, materialized and size-checked for skew-resistant joins.

    A small table is broadcast, so the other side is not shuffled. If it is too large, or broadcasts
    are disabled in the session, hot keys are salted, at the cost of two extra scans of the other
    side's join keys.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows, is_small = materialize_and_check_size(rows)
        broadcast_disabled = rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self._is_broadcast = is_small and not broadcast_disabled

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        row_id: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join `df` to this lookup with `null_safe_join`. Any salts are hashed from `row_id`."""
        if self._is_broadcast:
            return null_safe_join(df, F.broadcast(self.rows), join_keys, how)
        return salted_join(
            df, self.rows, join_keys, hot_key_salt_count(df, join_keys), row_id, how
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df).join(df, join_keys, row_id, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_count: Column,
    row_id: Column | str,
    how: str,
) -> DataFrame:
    """Run a `null_safe_join`, spreading each key of `df` over `salt_count` salts by `row_id`.

    `how` must be inner or one of the left join types.
    """
    salted_df = df.withColumn("_salt", _hash_salt(salt_count, row_id))
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(salt_count))
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def with_salt(rows: DataFrame, row_id: Column | str) -> DataFrame:
    """Replace the salt count `tiles` (null means 1) with a salt, `tile`, hashed from `row_id`."""
    return rows.withColumn("tile", _hash_salt(F.col("tiles"), row_id)).drop("tiles")


def replicate_per_salt(rows: DataFrame) -> DataFrame:
    """Replicate each row once per salt, `tile`, and drop the salt count `tiles` (null means 1)."""
    return rows.withColumn("tile", _explode_salts(F.col("tiles"))).drop("tiles")


def _hash_salt(salt_count: Column, row_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(row_id), F.coalesce(salt_count, F.lit(1)))


def _explode_salts(salt_count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count, F.lit(1)) - 1))
