"""The generalised pigeonhole principle for 64-bit fingerprints (Qin et al., 2018).

Split the bits into `m` partitions and assign each a threshold of at least -1, so that the
thresholds sum to `max_distance - m + 1`. Two fingerprints within `max_distance` are then within
the threshold on at least one partition. Any such allocation is exact, so each fingerprint uses its
lowest-cost one: lower thresholds where it has many candidates, higher ones in selective partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
PIECE_BITS = 11

# Shuffling one row takes about as long as verifying this many candidates.
_ROW_COST = 100


@dataclass(frozen=True)
class Partition:
    """A subset of bits, with a Hamming distance distribution for each `split_bits` segment.

    `shares[segment][d, value]` is the fraction of fingerprints that differ from `value` in exactly
    `d` of the segment's bits.
    """

    bits: Sequence[int]
    shares: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, bits: Sequence[int], histograms: Sequence[np.ndarray], max_distance: int
    ) -> Partition:
        """Build a partition from the corpus histogram of each segment's values."""
        distributions = []
        for segment, histogram in zip(split_bits(bits), histograms):
            table = np.zeros((max_distance + 1, len(histogram)))
            table[0] = histogram / max(histogram.sum(), 1)
            for position in range(len(segment)):
                table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << position)]
            distributions.append(table)
        return cls(bits, distributions)

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Return expected candidates plus probe cost, indexed by `[threshold + 1, fingerprint]`.

        Segments are assumed to be independent, so their distance distributions are convolved.
        """
        size = len(self.shares[0])
        distance_pmf = np.eye(size, 1)
        for segment, table in zip(split_bits(self.bits), self.shares):
            segment_pmf = table[:, values(fingerprints, segment)]
            distance_pmf = np.stack(
                [
                    (distance_pmf[: d + 1] * segment_pmf[d::-1]).sum(axis=0)
                    for d in range(size)
                ]
            )
        num_probes = np.array(
            [[_hamming_ball_size(len(self.bits), d)] for d in range(size)], np.float64
        )
        costs = corpus_size * distance_pmf.cumsum(axis=0) + _ROW_COST * num_probes
        return np.vstack([np.zeros(len(fingerprints)), costs])


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact `thresholds[partition, fingerprint]` by dynamic programming.

    `costs[partition, units, fingerprint]` is the cost of threshold `units - 1`, for 0 to
    `max_distance + 1` units. The units allocated across partitions sum to `max_distance + 1`.
    """
    _, size, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        total_costs = np.full((size, size, num_fingerprints), np.inf)
        for units in range(size):
            total_costs[units, units:] = (
                partition_costs[units] + min_costs[: size - units]
            )
        choices.append(total_costs.argmin(axis=0))
        min_costs = total_costs.min(axis=0)

    remaining = np.full(num_fingerprints, size - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.stack([remaining, *reversed(allocated)]) - 1


def choose_partition_count(corpus_size: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming random fingerprints.

    Larger corpora get fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        units = [len(chunk) for chunk in np.array_split(range(max_distance + 1), count)]
        num_probes = sum(_hamming_ball_size(BITS // count, unit - 1) for unit in units)
        return (count + num_probes) * _ROW_COST + num_probes * corpus_size / 2 ** (
            BITS / count
        )

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, corpus_size: int, num_groups: int
) -> list[list[int]]:
    """Split the bits into `num_groups` groups of similar width, keeping correlated bits together.

    `cooccurrences[i, j]` counts the fingerprints with both bits set. Concentrating redundant bits
    in a few partitions keeps the others selective, so threshold allocation can rely on them.
    """
    joint_prob = cooccurrences / max(corpus_size, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))

    unassigned, groups = list(range(BITS)), []
    for chunk in np.array_split(unassigned, num_groups):
        group = []
        for _ in chunk:
            affinity = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(affinity.argmax()))
        groups.append(group)
    return groups


def split_bits(bits: Sequence[int]) -> list[np.ndarray]:
    """Split a partition's bits into segments short enough for exact histograms."""
    return np.array_split(bits, -(-len(bits) // PIECE_BITS))


def values(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(1 << bit if bit < BITS - 1 else -1 << bit for bit in bits)


def build_flip_masks(bits: Sequence[int], threshold: int) -> np.ndarray:
    """Return a mask for every subset of `bits` with at most `threshold` elements."""
    subsets = (
        subset for size in range(threshold + 1) for subset in combinations(bits, size)
    )
    return np.fromiter(map(mask, subsets), np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
