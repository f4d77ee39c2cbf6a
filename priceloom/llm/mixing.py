"""Mix sources to target weights by Poisson resampling.

Each source gets the mean repetition rate needed to reach its target share. Each document is then
replicated a Poisson-distributed number of times, derived from its hash. This avoids ranking within
a source, so it scales to sources of any size and is deterministic across task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.relational import scalar_aggregate
from priceloom.operators.salting import join_lookup
from priceloom.sources.scratch import materialize


def tempered_weights(exponent: float) -> Column:
    """Weight sources by `size ** exponent`: 1 keeps the original proportions, 0 is uniform."""
    return F.pow("size", F.lit(exponent))


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Weight sources explicitly. Unlisted sources get zero weight and are excluded from the mix."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def compute_repetition_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return the `size`, `target_share` and required repetition `rate` for each `source`.

    `weight` is an expression over `source` and `size`. A source's size is its document count or,
    if given, the sum of `size` (e.g. bytes or tokens, with nulls as zero). The expected size of
    the mix is `epochs` times that of the corpus. A null source is treated as a separate source.
    Sources of size zero get a zero share.
    """
    doc_size = F.lit(1) if size is None else F.zeroifnull(size)
    sizes = materialize(docs.groupBy("source").agg(F.sum(doc_size).alias("size")))
    weighted = sizes.withColumn(
        "weight", F.when(F.col("size") > 0, weight.cast("double"))
    )
    share = F.zeroifnull(
        F.try_divide("weight", scalar_aggregate(weighted, F.sum("weight")))
    )
    rate = F.zeroifnull(
        F.try_divide(share * epochs * scalar_aggregate(sizes, F.sum("size")), "size")
    )
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per document copy, globally shuffled by sorting on `shuffle_key`.

    `doc` is the full input row, `rate` its source's rate, `copies` its replication count and
    `copy` the zero-based copy index. Random draws depend only on `seed`, `doc_id` and `text`
    (both columns are nullable), so duplicate rows each get the same count.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    hashed_docs = docs.select("source", doc_hash, F.struct("*").alias("doc"))
    positive_rates = rates.select("source", "rate").filter(F.col("rate") > 0)
    with_rates = join_lookup(hashed_docs, positive_rates, ["source"], "draw")

    uniform = F.shiftrightunsigned("draw", 11) / 2**53
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(F.col("rate"), uniform)
    )
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    replicated = with_counts.withColumn("copy", F.explode(copy_indices))
    shuffle_key = F.xxhash64("draw", "copy").alias("shuffle_key")
    return replicated.select("doc", "rate", "copies", "copy", shuffle_key).orderBy(
        "shuffle_key"
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The PMF is computed in log space because P(X = 0) underflows at rates above 745. The sum stops
    ten standard deviations above the mean, where the tail mass is below double precision.
    """

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["cumulative"] + F.exp(acc["log_mass"])
        return F.struct(
            (acc["log_mass"] + F.log(rate / count)).alias("log_mass"),
            cdf.alias("cumulative"),
            F.when(cdf <= probability, count).otherwise(acc["count"]).alias("count"),
        )

    counts = F.sequence(F.lit(1), (rate + 10 * F.sqrt(rate) + 10).cast("int"))
    initial = F.struct(-rate, F.lit(0), F.lit(0))
    initial = initial.cast("struct<log_mass: double, cumulative: double, count: int>")
    return F.aggregate(counts, initial, accumulate)["count"]
