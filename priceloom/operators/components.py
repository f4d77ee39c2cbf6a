"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes pseudo-randomly and merges every node into the lowest-ranked node
reachable through the edges of a single task. The edges are then relabelled with the merged nodes.
Regardless of partitioning, the graph shrinks by a constant fraction per iteration, so even a long
chain takes a logarithmic number of progressively smaller iterations, and the edges of a
high-degree node never have to be shuffled to one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.salting import Lookup, join_lookup
from priceloom.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000

_EDGE_COLUMNS = ("one", "other")


def node_priority(node: Column | str, iteration: int = 0) -> Column:
    """Return a node's pseudo-random rank for an iteration; lower ranks take precedence.

    A star graph whose centre has the lowest rank contracts in a single iteration.
    """
    return F.xxhash64(node, F.lit(iteration))


def connected_components(
    df: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one (`node`, `component`) row per node in the two-column edge list `df`.

    The label is an arbitrary node of the component. Nodes with only self-loops are excluded.
    Each task buffers about `max_edges_in_memory` edges at a time.
    """
    edges = _deduplicate_edges(df.toDF(*_EDGE_COLUMNS))
    mappings = []
    while not edges.isEmpty():
        representatives = Lookup(
            _find_representatives(edges, len(mappings), max_edges_in_memory)
        )
        mappings.append(representatives.rows)
        # Each pass replaces the first endpoint with its representative and swaps the columns.
        for _ in _EDGE_COLUMNS:
            edges = representatives.join(
                edges.toDF("node", "far"), ["node"], "far"
            ).drop("node")
        edges = _deduplicate_edges(edges.toDF(*_EDGE_COLUMNS))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        joined_df = join_lookup(mapping, final_labels, ["component"], "node", "left")
        labels = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_representatives(
    edges: DataFrame, iteration: int, max_edges_in_memory: int
) -> DataFrame:
    """Map each node to the lowest-ranked of its partition-local representatives."""

    def find_local_roots(table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            table["one"].chunks + table["other"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), dtype=np.int64)
        rank[indices] = np.concatenate([table["one_rank"], table["other_rank"]])
        by_rank = np.argsort(rank)
        src, dst = np.split(np.argsort(by_rank)[indices], 2)

        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            roots = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, roots[1], roots[0])
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.record_batch(
            {"node": nodes.take(by_rank), "offer": nodes.take(by_rank[parent])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_in_memory:
                yield find_local_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_local_roots(pa.Table.from_batches(buffer))

    ranked_edges = edges.withColumns(
        {f"{name}_rank": node_priority(name, iteration) for name in _EDGE_COLUMNS}
    )
    candidates = ranked_edges.mapInArrow(
        contract_partition, edges.toDF("node", "offer").schema
    )
    representative = F.min_by("offer", node_priority("offer", iteration))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then materialize to truncate the lineage."""
    sorted_endpoints = (
        F.least(*_EDGE_COLUMNS).alias("one"),
        F.greatest(*_EDGE_COLUMNS).alias("other"),
    )
    return materialize(
        edges.filter(F.col("one") != F.col("other"))
        .select(*sorted_endpoints)
        .distinct()
    )
