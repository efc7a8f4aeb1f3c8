"""Connected components of an edge list, computed by iteratively contracting graph partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.arrays import mix64

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to its set's smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every `i`."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _find_local_components(
    edges_df: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition the edges and map each node to its component's root within each partition."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            (partition["node"].to_numpy(), partition["root"].to_numpy())
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)))
        union_find = UnionFind(len(nodes))
        union_find.join(*np.argsort(order)[node_idx.reshape(endpoints.shape)])
        return pa.table({"node": nodes[order], "root": nodes[order][union_find.roots]})

    keyed_df = edges_df.withColumn(
        "part", F.pmod(F.xxhash64("node", "root"), F.lit(num_partitions))
    )
    return materialize(
        keyed_df.groupBy("part").applyInArrow(contract_partition, EDGE_SCHEMA)
    )


def _contract_graph(edges_df: DataFrame, links_per_task: int) -> Iterator[DataFrame]:
    """Contract the graph until no edges remain, yielding each iteration's node-to-root mapping."""
    edges_df, seed = materialize(edges_df), 0
    while num_partitions := math.ceil(edges_df.count() / links_per_task):
        local_roots_df = _find_local_components(
            edges_df, num_partitions, seed := seed + 1
        )
        if num_partitions == 1:
            yield local_roots_df
            return
        mapping_df = materialize(
            local_roots_df.groupBy("node").agg(F.min("root").alias("root"))
        )
        yield mapping_df
        joined_df = local_roots_df.withColumnRenamed("root", "rival").join(
            mapping_df, "node"
        )
        root_edges_df = joined_df.filter("rival != root").select(
            F.col("rival").alias("node"), "root"
        )
        edges_df = materialize(root_edges_df.distinct())


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its component's `root`, given edges as long columns `node` and `root`.

    Edges are partitioned by a hash of both endpoints, so high-degree nodes don't cause skew. Each
    task contracts its partition. If a node is assigned several roots, they are connected in the
    next, smaller graph. Roots are re-randomized in every iteration, so convergence takes about
    log n iterations even on long chains.
    """
    mappings = list(_contract_graph(edges_df.select("node", "root"), links_per_task))
    result_df = mappings.pop() if mappings else edges_df.select("node", "root").limit(0)
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(result_df.toDF("root", "final"), "root", "left")
        result_df = materialize(
            joined_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return result_df
