"""Exact Jaccard similarity self-join on word sets, without an all-pairs comparison.

With the words of every set sorted by ascending frequency, two similar sets can each skip only a
few words before reaching their first k shared words. Those k words are a *signature* of both, and
only sets that share a signature are compared. This is prefix filtering with k-wise signatures
(Wang et al., 2016): single-word signatures would pair up all titles of the same brand.

The smaller set of a pair can skip fewer words, so it is *indexed* under only a few of its
signatures, while the larger one *probes* with all of its own. Indexed sets with the same
signature, size and skip count form a *cell*. Skewed cells are salted across tasks, never truncated.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.money import integer_divide
from priceloom.operators.components import node_priority
from priceloom.operators.relational import null_safe_join
from priceloom.operators.salting import (
    ROWS_PER_SALT,
    Lookup,
    replicate_per_salt,
    with_salt,
    join_lookup,
    required_salt_count,
)
from priceloom.sources.scratch import materialize

# (max set size, words per signature). Large sets would generate too many wide signatures.
_SIGNATURE_WIDTHS = ((15, 4), (48, 2))
# Words that occur in fewer sets than this are treated as equally rare and need no frequency rank.
_MIN_COMMON_FREQUENCY = 16
# Maximum pivots tried per skewed cell. Sets that match none are compared with the whole cell.
_PIVOT_ROUNDS = 6

_PAIR_KEY = ["set_id", "other_set_id"]
_CELL_KEY = ["signature", "other_size", "other_skipped"]


class SimilarityJoin:
    """Finds similar pairs in `sets`, a DataFrame with a unique `set_id`, a `scope` and `words`.

    Two sets are similar if they have the same scope and a Jaccard similarity of at least
    `threshold`. `words` must be a non-empty array without duplicates.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, tile_rows: int = ROWS_PER_SALT
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._tile_rows = tile_rows
        self._sets = materialize(_with_frequency_ordered_tokens(sets))
        signatures = self._signatures()
        self._probes = signatures.drop("is_indexed")
        self._index = signatures.filter("is_indexed").select(
            "signature",
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("set_id", "size", "skipped")
            ),
        )
        cells = self._index.groupBy(*_CELL_KEY).agg(required_salt_count(tile_rows))
        self._crowded = Lookup(cells.filter(F.col("tiles") > 1))

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as `set_id`, `other_set_id` and `similarity`."""
        candidates = self._sparse_candidates()
        if not self._crowded.rows.isEmpty():
            members = self._crowded.join(self._index, _CELL_KEY, "other_set_id")
            candidates = candidates.union(
                _join_skewed_groups(self._crowd_visits(), members, _CELL_KEY)
            )
        return self._verified(candidates)

    def links(self) -> DataFrame:
        """Return enough similar pairs to produce the same connected components as `pairs`.

        Sets that probe a skewed cell are first clustered around pivots they are similar to. Each
        cluster is already connected through its pivot, so a large group of near-duplicates costs
        one comparison per set instead of one per pair.
        """
        candidates = self._sparse_candidates()
        if self._crowded.rows.isEmpty():
            return self._verified(candidates).select(*_PAIR_KEY)
        probes = self._families()
        candidates = candidates.union(self._across_families(probes))
        pivot_edges = probes.select("set_id", "family").dropna()
        return self._verified(candidates).select(*_PAIR_KEY).union(pivot_edges)

    def _families(self) -> DataFrame:
        """Cluster the probes of skewed cells, adding `is_member` and `family` (pivot id or null)."""
        is_member = F.expr("size = other_size AND skipped = other_skipped").alias(
            "is_member"
        )
        probes = self._crowd_visits().select(*_CELL_KEY, "set_id", "size", is_member)
        unassigned = materialize(probes.join(self._sets.drop("tokens"), "set_id"))
        pivot = F.min_by(
            F.struct("set_id", "scope", "words"), node_priority("set_id")
        ).alias("pivot")
        overlap = F.size(F.array_intersect("words", "pivot.words"))
        is_similar = self._suffices(overlap, F.size("words"), F.size("pivot.words"))
        cluster_id = F.when(
            is_similar & F.expr("scope = pivot.scope"), F.col("pivot.set_id")
        )

        assigned = []
        for _ in range(_PIVOT_ROUNDS):
            cells = unassigned.filter("is_member").groupBy(*_CELL_KEY)
            cells = cells.agg(pivot, required_salt_count(self._tile_rows)).filter(
                F.col("tiles") > 1
            )
            pivots = Lookup(cells.drop("tiles"))
            if pivots.rows.isEmpty():
                break
            with_pivot = pivots.join(unassigned, _CELL_KEY, "set_id", "left")
            labeled = materialize(
                with_pivot.withColumn("family", cluster_id).drop("pivot")
            )
            assigned.append(labeled.filter(F.isnotnull("family")))
            unassigned = labeled.filter(F.isnull("family"))
        return reduce(DataFrame.union, assigned, unassigned).drop("scope", "words")

    def _across_families(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with the members of other clusters that could contain a similar set."""
        group_key = [*_CELL_KEY, "other_family"]
        members = probes.filter("is_member").select(*_CELL_KEY, "family", "set_id")
        members = members.toDF(*group_key, "other_set_id")
        groups = Lookup(
            members.groupBy(*group_key).agg(required_salt_count(self._tile_rows))
        )
        is_same_cluster = (F.col("family") == F.col("other_family")).eqNullSafe(True)
        cross_cluster_probes = materialize(
            groups.join(probes, _CELL_KEY, "set_id").filter(~is_same_cluster)
        )
        viable_probes = self._promising(cross_cluster_probes, members, group_key)
        return _join_skewed_groups(
            viable_probes, groups.join(members, group_key, "other_set_id"), group_key
        )

    def _promising(
        self, probes: DataFrame, members: DataFrame, group_key: list[str]
    ) -> DataFrame:
        """Keep the probes that overlap enough with the union of the target group's words.

        That overlap is an upper bound for any member, so one lookup per word can prune a cluster.
        """

        def explode_tokens(df: DataFrame, id_col: str) -> DataFrame:
            tokens = self._sets.select(F.col("set_id").alias(id_col), "tokens")
            return (
                df.join(tokens, id_col)
                .withColumn("token", F.explode("tokens"))
                .drop("tokens")
            )

        join_key = [*group_key, "token"]
        group_tokens = (
            explode_tokens(members, "other_set_id").select(*join_key).distinct()
        )
        matched = join_lookup(
            explode_tokens(probes, "set_id"),
            group_tokens,
            join_key,
            "set_id",
            "left_semi",
        )
        max_overlap = F.least("count", "other_size")
        can_match = self._suffices(max_overlap, F.col("size"), F.col("other_size"))
        return matched.groupBy(*probes.columns).count().filter(can_match).drop("count")

    def _signatures(self) -> DataFrame:
        """Hash every word combination that could be a set's first shared words with a similar set."""
        size = F.col("size")
        width = F.col("width")
        skipped = F.col("skipped")
        min_other_size = _ceil_fraction(size, self._threshold)
        widths = F.array_distinct(
            F.transform(F.sequence(min_other_size, size), self._width)
        )
        df = self._sets.select(
            "set_id", "tokens", F.size("tokens").alias("size")
        ).select("*", F.explode(widths).alias("width"), F.lit(0).alias("skipped"))
        df = df.withColumn("signature", F.lit(0).cast("long"))
        max_skips = size - F.greatest(min_other_size, width)
        for position in range(_SIGNATURE_WIDTHS[0][1]):
            is_incomplete = width > position
            skip_counts = F.sequence(
                skipped, F.when(is_incomplete, max_skips).otherwise(skipped)
            )
            extended_signature = F.xxhash64(
                "signature", F.get("tokens", skipped + position)
            )
            df = df.withColumn("skipped", F.explode(skip_counts)).withColumn(
                "signature",
                F.when(is_incomplete, extended_signature).otherwise(F.col("signature")),
            )
        is_indexed = (width == self._width(size)) & (
            skipped <= size - self._least_overlap(size)
        )
        return df.select(
            "signature", "set_id", "size", "skipped", is_indexed.alias("is_indexed")
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set and a similar set of equal or greater size."""
        return _ceil_fraction(size, 2 * self._threshold / (1 + self._threshold))

    def _width(self, size: Column) -> Column:
        """Return the signature width for a pair whose smaller set has the given size."""
        tier = F.coalesce(
            *(F.when(size <= max_size, width) for max_size, width in _SIGNATURE_WIDTHS),
            F.lit(1),
        )
        return F.least(tier, self._least_overlap(size))

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = (size + other_size - overlap).cast("long")
        threshold = self._threshold
        return (
            overlap.cast("long") * threshold.denominator
            >= union_size * threshold.numerator
        )

    def _can_match(self) -> Column:
        """Check whether a probe and a cell have enough unskipped words to reach the threshold."""
        size = F.col("size")
        other_size = F.col("other_size")
        max_overlap = F.least(
            size - F.col("skipped"), other_size - F.col("other_skipped")
        )
        return (size >= other_size) & self._suffices(max_overlap, size, other_size)

    def _sparse_candidates(self) -> DataFrame:
        non_skewed_index = self._crowded.join(
            self._index, _CELL_KEY, "other_set_id", "left_anti"
        )
        candidates = self._probes.join(non_skewed_index, "signature").filter(
            self._can_match()
        )
        return candidates.filter(_probe_is_larger()).select(*_PAIR_KEY)

    def _crowd_visits(self) -> DataFrame:
        return self._crowded.join(self._probes, ["signature"], "set_id").filter(
            self._can_match()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        sets = self._sets.select("set_id", "scope", "words")
        pairs = (
            candidates.distinct()
            .join(sets, "set_id")
            .join(
                sets.toDF("other_set_id", "scope", "other_words"),
                ["other_set_id", "scope"],
            )
        )
        size = F.size("words")
        other_size = F.size("other_words")
        overlap = F.size(F.array_intersect("words", "other_words"))
        similarity = (overlap / (size + other_size - overlap)).alias("similarity")
        return pairs.filter(self._suffices(overlap, size, other_size)).select(
            *_PAIR_KEY, similarity
        )


def _with_frequency_ordered_tokens(sets: DataFrame) -> DataFrame:
    """Add `tokens`: a hash of each word and its scope, sorted in a global frequency order."""
    occurrences = sets.select(
        "set_id", "scope", F.explode("words").alias("word")
    ).withColumn("token", F.xxhash64("scope", "word"))
    token_counts = occurrences.groupBy("token").agg(F.count("*").alias("uses"))
    common_tokens = token_counts.filter(F.col("uses") >= _MIN_COMMON_FREQUENCY)
    with_counts = join_lookup(occurrences, common_tokens, ["token"], "set_id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("uses", "token", "word"))).alias(
        "ordered"
    )
    regrouped = with_counts.groupBy("set_id", "scope").agg(ordered)
    return regrouped.withColumns(
        {"words": F.col("ordered.word"), "tokens": F.col("ordered.token")}
    ).drop("ordered")


def _join_skewed_groups(
    probes: DataFrame, members: DataFrame, group_key: list[str]
) -> DataFrame:
    """Pair the probes of skewed groups with the group members using a salted join."""
    probes = replicate_per_salt(probes)
    members = with_salt(members, "other_set_id")
    return (
        null_safe_join(probes, members, [*group_key, "tile"])
        .filter(_probe_is_larger())
        .select(*_PAIR_KEY)
    )


def _probe_is_larger() -> Column:
    """Check that the probe is the larger set, breaking ties by id so each pair appears once."""
    return (F.col("size") > F.col("other_size")) | (
        F.col("set_id") > F.col("other_set_id")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    scaled = count.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return integer_divide(scaled, F.lit(fraction.denominator)).cast("int")
