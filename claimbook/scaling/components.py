"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum of itself and its neighbours under a new hash
order. The graph shrinks by a constant factor each time, so even a long chain needs only a
logarithmic number of iterations. High-degree nodes are handled by partial aggregation.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.workspace import Workspace

_EDGES_PER_PARTITION = 100_000


def group_by_shared_tokens(nodes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a ``component`` label that groups ``nodes`` transitively connected by shared tokens.

    ``nodes`` has a unique string column ``node``; ``tokens`` has ``node`` and ``token``. Nodes that
    share a token are linked to that token's minimum node rather than pairwise.
    """
    hubs = (
        tokens.groupBy("token")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(F.col("other") != F.col("last"))
        .drop("last")
    )
    labels = connected_components(
        lookup_join(tokens, hubs, ["token"]).select("node", "other")
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the endpoints of ``edges`` (``node``, ``other``) with their ``component``.

    Each component is identified by one of its nodes. Node IDs are strings or longs.
    """
    # Unlike checkpointing, writing a table also resets the size estimates that compound in a loop.
    scratch = Workspace.open(edges.sparkSession)
    contractions: list[Lookup] = []
    for seed in count():
        edges = scratch.save(f"edges_{seed}", _deduplicate_edges(edges))
        num_partitions = math.ceil(edges.count() / _EDGES_PER_PARTITION)
        if not num_partitions:
            break
        representatives = Lookup(
            _find_representatives(edges.coalesce(num_partitions), seed), ["node"]
        )
        contractions.append(representatives)
        for _ in ("node", "other"):
            edges = (
                representatives.join(edges)
                .select("other", "component")
                .toDF("node", "other")
            )

    labels = (
        contractions.pop().table if contractions else edges.toDF("node", "component")
    )
    for representatives in reversed(contractions):
        merged = lookup_join(
            representatives.table,
            labels.toDF("component", "final"),
            ["component"],
            "left",
        )
        labels = merged.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum node, in hash order, that it is known to be connected to.

    Each task runs union-find over a bounded chunk of edges at a time to find the minimum of each
    local component. This contracts the graph much further than checking only direct neighbours.
    """
    max_nodes = 2 * _EDGES_PER_PARTITION

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents: dict[tuple, tuple] = {}

        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        def flush() -> Iterator[pa.RecordBatch]:
            if rows := [(node[1], *find_root(node)) for node in parents]:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), ["node", "rank", "leader"]
                )
            parents.clear()

        for batch in batches:
            src_ranks, src_nodes, dst_ranks, dst_nodes = (
                column.to_pylist() for column in batch.columns
            )
            for endpoints in zip(zip(src_ranks, src_nodes), zip(dst_ranks, dst_nodes)):
                min_root, max_root = sorted(map(find_root, endpoints))
                parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield from flush()
        yield from flush()

    node_type = dict(edges.dtypes)["node"]
    ranked = edges.select(
        F.xxhash64(F.lit(seed), "node"),
        "node",
        F.xxhash64(F.lit(seed), "other"),
        "other",
    ).toDF("rank", "node", "other_rank", "other")
    return (
        ranked.mapInArrow(
            contract_partition, f"node {node_type}, rank bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("component"))
    )
