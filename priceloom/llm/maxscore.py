"""Exact top-k search by inner product with MaxScore pruning (Turtle and Flood, 1995).

A vector is a list of terms with signed integer weights: word impact scores or quantised embedding
components. Candidates are hash-partitioned into shards and queries into blocks, both of bounded
size. Each (shard, block) pair is searched by one task, which emits only its local top `k` per
query. These partial results are then merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.sources.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 4096

_TASKS_PER_PARTITION = 16
# Below this squared norm, inner products and their pairwise differences fit in a long.
_MAX_SQUARED_LENGTH = 2.0**62
# Upper bounds are doubles, inflated by more than their rounding error to keep pruning exact.
_UPPER_BOUND_SLACK = 1 + 1e-9


def quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `terms`, quantising each `embedding` component to `floor(scale * x)`.

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm
    too large for scores to fit in 64 bits. Missing components of a shorter vector count as zero.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    terms = F.transform(
        scaled, lambda x, i: F.struct(i.alias("term"), F.floor(x).alias("weight"))
    )
    valid_embeddings = embeddings.filter(squared_norm < _MAX_SQUARED_LENGTH)
    return valid_embeddings.select("vec_id", terms.alias("terms"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and `terms`, an array of distinct integer `term`s with
    their `weight`s. Ranks start at 1, with ties broken by ascending id. Scores may be zero or
    negative. `skip_own` excludes self-matches by id. Rows with a null id or null terms are
    dropped, duplicate ids keep their maximum `terms` value, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_blocks = 1 + queries.count() // block_rows
    num_shards = 1 + candidates.count() // shard_rows
    query_blocks = queries.select(
        "*",
        _explode_buckets(num_shards).alias("shard"),
        _hash_bucket(num_blocks).alias("block"),
    )
    candidate_shards = candidates.select(
        "*",
        _hash_bucket(num_shards).alias("shard"),
        _explode_buckets(num_blocks).alias("block"),
    )

    # Set the partition count explicitly, as AQE would size partitions by bytes, not compute cost.
    max_partitions = _TASKS_PER_PARTITION * int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    query_blocks, candidate_shards = (
        df.repartition(
            min(num_shards * num_blocks, max_partitions), "shard", "block"
        ).groupBy("shard", "block")
        for df in (query_blocks, candidate_shards)
    )
    search = partial(_search_block, k=k, skip_own=skip_own)
    local_top_k = query_blocks.cogroup(candidate_shards).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local_top_k.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class Postings:
    """Inverted index for one shard. Candidates are indexed in ascending id order."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("vec_id")
        self.ids = vectors["vec_id"].to_numpy()
        row_indices, terms, weights = _flatten_terms(vectors)
        order = np.argsort(terms, kind="stable")
        self.holders = row_indices[order]
        self.impacts = weights[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.lists = list(map(slice, starts, [*starts[1:], len(order)]))
        self.highest = (
            np.maximum.reduceat(self.impacts, starts).clip(min=0).astype(np.float64)
        )
        self.lowest = (
            np.minimum.reduceat(self.impacts, starts).clip(max=0).astype(np.float64)
        )
        # Sorted (term, candidate) composite keys, for looking up postings by binary search.
        self.keys = self.terms.searchsorted(terms[order]) * len(self.ids) + self.holders
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, by descending score."""
        is_indexed = np.isin(terms, self.terms)
        terms = self.terms.searchsorted(terms[is_indexed])
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            weights * self.highest[terms], weights * self.lowest[terms]
        )
        order = np.argsort(-upper_bounds, kind="stable")
        terms, weights = terms[order], weights[order]
        # suffix_bounds[i] is an upper bound on the score contribution of terms[i:].
        suffix_bounds = np.append(
            upper_bounds[order][::-1].cumsum()[::-1] * _UPPER_BOUND_SLACK, 0
        )

        scores = np.zeros(len(self.ids), np.int64)
        num_leading = np.count_nonzero(suffix_bounds > suffix_bounds[0] / 2)
        self._traverse(terms[:num_leading], weights[:num_leading], scores)
        threshold = self._first_threshold(
            terms[num_leading:], weights[num_leading:], scores, k
        )

        # A candidate that has none of the essential terms cannot reach the threshold.
        num_essential = max(
            num_leading, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(
            terms[num_leading:num_essential], weights[num_leading:num_essential], scores
        )
        candidates = np.flatnonzero(threshold - scores <= suffix_bounds[num_essential])
        scores = scores[candidates]
        for i in range(num_essential, len(terms)):
            scores += weights[i] * self._probe(
                terms[i], candidates, self.lists[terms[i]]
            )
            competitive = np.flatnonzero(threshold - scores <= suffix_bounds[i + 1])
            candidates = candidates[competitive]
            scores = scores[competitive]

        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def _traverse(
        self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Accumulate each term's full posting list into `scores` in place."""
        for term, weight in zip(terms, weights):
            candidates = self.holders[self.lists[term]]
            impacts = self.impacts[self.lists[term]]
            np.add.at(scores, candidates, weight * impacts)
            self.postings_read += len(candidates)

    def _probe(
        self, terms: np.ndarray, candidates: np.ndarray, posting_range: slice
    ) -> np.ndarray:
        """Look up the candidates' term impacts in `posting_range`, returning zero where absent."""
        lookup_keys = terms * len(self.ids) + candidates
        keys = self.keys[posting_range]
        positions = keys[:-1].searchsorted(lookup_keys)
        self.postings_read += lookup_keys.size
        return self.impacts[posting_range][positions] * (keys[positions] == lookup_keys)

    def _first_threshold(
        self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, k: int
    ) -> int:
        """Return the initial pruning threshold: the minimum full score of the current top `k`."""
        top_indices = np.argpartition(-scores, min(k, len(scores)) - 1)[:k]
        return (
            scores[top_indices]
            + weights @ self._probe(terms[:, None], top_indices, slice(None))
        ).min()


def _search_block(
    queries: pa.Table, candidates: pa.Table, *, k: int, skip_own: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        postings = Postings(candidates)
        query_indices, terms, weights = _flatten_terms(queries)
        offsets = query_indices.searchsorted(np.arange(len(queries) + 1))
        for query_id, start, end in zip(
            queries["vec_id"].to_numpy(), offsets, offsets[1:]
        ):
            ids, scores = postings.search(
                terms[start:end], weights[start:end], k + skip_own
            )
            rows = np.stack([np.full(len(ids), query_id), ids, scores])
            results.append(rows[:, ids != query_id][:, :k] if skip_own else rows)
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _flatten_terms(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row index, term and weight arrays for all non-null terms with a nonzero weight."""
    term_lists = vectors["terms"].combine_chunks()
    entries = term_lists.flatten()
    columns = (
        pc.list_parent_indices(term_lists),
        entries.field("term"),
        entries.field("weight"),
    )
    is_valid = pc.and_(
        pc.not_equal(entries.field("weight"), 0), entries.field("term").is_valid()
    )
    return tuple(column.filter(is_valid).to_numpy() for column in columns)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    terms = F.col("terms").cast("array<struct<term: long, weight: long>>")
    valid_vectors = vectors.select(F.col("vec_id").cast("long"), terms).dropna()
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.max("terms").alias("terms"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
