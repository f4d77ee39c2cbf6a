"""Exact Hamming-distance self-join of fingerprints using the generalised pigeonhole principle.

Each fingerprint is indexed in one bucket per bit partition and probes the buckets within its
thresholds. A single shuffle co-locates bucket members and probes for verification. Skewed buckets
are salted into a grid of cells, each joining a subset of the members with a subset of the probes.
Only bit statistics and the sizes of the most skewed buckets are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.llm import pigeonhole
from priceloom.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    build_flip_masks,
    mask,
    split_bits,
    values,
)
from priceloom.llm.texts import lengths_to_offsets, iter_chunk_slices, concat_ranges

TILE_ROWS = 2048

# Only this many of the largest buckets are salted. The rest are verified without being split.
_MAX_GRIDS = 100_000
_BATCH_ROWS = 500_000
_CELL_STRIDE = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class SearchPlan:
    """Assigns fingerprints to cells. Skewed bucket `crowded[i]` has `tiles[i] ** 2` cells."""

    partitions: Sequence[Partition]
    corpus_size: int
    crowded: pa.Array
    tiles: pa.Array

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming thresholds indexed by `[partition, fingerprint]`; -1 means no probe."""
        costs = [
            partition.costs(fingerprints, self.corpus_size)
            for partition in self.partitions
        ]
        return allocate_thresholds(np.stack(costs))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of `cell`, `is_probe` and `fingerprint` for one task's fingerprints."""
        for batch in batches:
            fingerprints = batch[0].to_numpy()
            for partition, thresholds in zip(
                self.partitions, self.thresholds(fingerprints)
            ):
                buckets = fingerprints | ~mask(partition.bits)
                yield from self._in_cells(buckets, fingerprints, is_probe=False)
                for threshold in np.unique(thresholds):
                    masks = build_flip_masks(partition.bits, threshold)
                    probe_indices = np.flatnonzero(thresholds == threshold)
                    num_chunks = 1 + len(probe_indices) * len(masks) // _BATCH_ROWS
                    for chunk in np.array_split(probe_indices, num_chunks):
                        probe_buckets = (buckets[chunk, None] ^ masks).ravel()
                        probes = fingerprints[chunk].repeat(len(masks))
                        yield from self._in_cells(probe_buckets, probes, is_probe=True)

    def _in_cells(
        self, buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replicate members across one row of their bucket's grid and probes across one column."""
        tiles = (
            self.tiles.take(pc.index_in(buckets, self.crowded)).fill_null(1).to_numpy()
        )
        for chunk in iter_chunk_slices(lengths_to_offsets(tiles), _BATCH_ROWS):
            columns = np.stack([tiles[chunk], buckets[chunk], fingerprints[chunk]])
            grid_size, bucket, fingerprint = columns.repeat(tiles[chunk], axis=1)
            salt = (fingerprint * _CELL_STRIDE >> 32) % grid_size
            replica = concat_ranges(np.zeros_like(tiles[chunk]), tiles[chunk])
            tile = (
                replica * grid_size + salt if is_probe else salt * grid_size + replica
            )
            cell = bucket + tile * _CELL_STRIDE
            probe_flags = np.full(len(fingerprint), is_probe)
            yield pa.record_batch(
                {"cell": cell, "is_probe": probe_flags, "fingerprint": fingerprint}
            )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same components as all pairs within `max_distance`.

    `fingerprints` must have one column of distinct longs and is scanned several times. Verified
    pairs are reduced to star graphs within each task, so dense components do not emit every pair.
    Neither `partitions` (by default the lowest-cost count) nor `tile_rows` affects the components.
    """
    plan = plan_search(fingerprints, max_distance, partitions, tile_rows)
    entries = fingerprints.mapInArrow(
        plan.entries, "cell long, is_probe boolean, fingerprint long"
    )
    shuffled = entries.repartition("cell").sortWithinPartitions("cell", "is_probe")
    return shuffled.mapInArrow(
        partial(_verified, max_distance=max_distance), "one long, other long"
    )


def plan_search(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> SearchPlan:
    """Partition the bits, estimate candidate counts and detect skew from corpus statistics."""
    corpus_size = fingerprints.count()
    num_partitions = partitions or pigeonhole.choose_partition_count(
        corpus_size, max_distance
    )
    groups = pigeonhole.group_correlated_bits(
        _sum_counts(fingerprints, _count_bit_cooccurrences), corpus_size, num_partitions
    )
    segments = [segment for bits in groups for segment in split_bits(bits)]
    histograms = _sum_counts(
        fingerprints, partial(_compute_histograms, bit_runs=segments)
    )
    group_hists = np.split(
        histograms, lengths_to_offsets([len(split_bits(bits)) for bits in groups])[1:-1]
    )
    parts = [
        Partition.of(bits, hists, max_distance)
        for bits, hists in zip(groups, group_hists)
    ]

    buckets = F.array(*(fingerprints[0].bitwiseOR(~mask(bits)) for bits in groups))
    sizes = (
        fingerprints.select(F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    skewed = (
        sizes.filter(F.col("count") > tile_rows)
        .orderBy(F.desc("count"))
        .limit(_MAX_GRIDS)
    )
    grids = skewed.select("bucket", F.ceil(F.col("count") / tile_rows)).toArrow()
    return SearchPlan(
        parts, corpus_size, *(column.combine_chunks() for column in grids.columns)
    )


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by `count_fn` over all fingerprints."""
    totals = count_fn(np.empty(0, np.int64))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(sum(count_fn(batch[0].to_numpy()) for batch in batches))
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": indices, "count": counts[indices]})

    partial_sums = fingerprints.mapInArrow(count_partition, "slot long, count long")
    indices, sums = partial_sums.groupBy("slot").sum("count").toArrow().columns
    totals.flat[indices.to_numpy()] = sums.to_numpy()
    return totals


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(64)) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _compute_histograms(
    fingerprints: np.ndarray, bit_runs: Sequence[np.ndarray]
) -> np.ndarray:
    num_bins = 1 << max(map(len, bit_runs))
    return np.stack(
        [
            np.bincount(values(fingerprints, bits), minlength=num_bins)
            for bits in bit_runs
        ]
    )


def _verified(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for the probe-member pairs within `max_distance` in each cell.

    Rows must be sorted by cell, members first, so only the last cell's members need to be
    carried over to the next batch.
    """
    member_cells = members = np.empty(0, np.int64)
    for batch in batches:
        cells, is_probe, fingerprints = map(np.asarray, batch.columns)
        member_cells = np.concatenate([member_cells, cells[~is_probe]])
        members = np.concatenate([members, fingerprints[~is_probe]])
        probes = fingerprints[is_probe]
        starts = member_cells.searchsorted(cells[is_probe])
        counts = member_cells.searchsorted(cells[is_probe], side="right") - starts
        for chunk in iter_chunk_slices(lengths_to_offsets(counts), _BATCH_ROWS):
            src = probes[chunk].repeat(counts[chunk])
            dst = members[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            # Each pair is found from both endpoints, so keep only one direction.
            is_edge = is_match & (src < dst)
            yield _to_star_edges(src[is_edge], dst[is_edge])
        members = members[member_cells == cells[-1]]
        member_cells = member_cells[member_cells == cells[-1]]


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        min_root, max_root = np.sort(parent[endpoints], axis=0)
        np.minimum.at(parent, max_root, min_root)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch({"one": nodes[parent][is_leaf], "other": nodes[is_leaf]})
