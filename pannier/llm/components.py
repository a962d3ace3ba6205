"""Connected components of an edge list, without collecting a component or a high-degree node's edges in one task.

Nodes are hash-partitioned. In each iteration, a partition receives all edges incident to its nodes and rewrites
each local component as a two-level star: every node points to the smallest connected node in its own partition,
which points to the smallest node overall (based on Park et al., Partition Aware Connected Component Computation,
2016). Paths shorten with each iteration, and the algorithm converges once every component is such a star.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from pannier.llm.frames import join_null_safe
from pannier.session import checkpoint, create_local_df

LINKS_PER_PART = 1_000_000

_STAR_SCHEMA = "node bigint, parent bigint, component_id bigint, changed boolean"


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component_id) for every node except the smallest in each component.

    `links` is an edge list with two id columns. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    spark = links.sparkSession
    links = checkpoint(links.toDF("node", "parent").filter("node != parent"))
    n_edges = links.count()
    if not n_edges:
        return create_local_df(spark, [], "id bigint, component_id bigint")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / LINKS_PER_PART)
    )
    partition_cols = {
        f"{endpoint}_part": pmod(xxhash64(endpoint), lit(n_partitions))
        for endpoint in ("node", "parent")
    }

    def rewrite_as_stars(edges_df: DataFrame, partition_id: Column) -> DataFrame:
        partitioned_df = (
            edges_df.select("node", "parent")
            .withColumns(partition_cols)
            .withColumn("part", partition_id)
        )
        return checkpoint(
            partitioned_df.groupBy("part")
            .applyInArrow(_to_star_edges, _STAR_SCHEMA)
            .coalesce(n_partitions)
        )

    # Partition by edge hash first to limit skew: this reduces a high-degree node's edges before they are co-located.
    links = rewrite_as_stars(links, pmod(xxhash64("node", "parent"), lit(n_partitions)))
    while True:
        links = rewrite_as_stars(links, explode(array_distinct(array(*partition_cols))))
        if not links.filter("changed").count():
            return links.filter("component_id is not null").select(
                col("node").alias("id"), "component_id"
            )


def with_components(
    rows: DataFrame, components_df: DataFrame, row_id: str
) -> DataFrame:
    """Add `component_id` from `components_df`, defaulting to the row's id, and `kept`, true when the two ids match."""
    id_col = col(row_id).cast("bigint")
    joined_df = join_null_safe(rows, components_df.hint("shuffle_hash"), {"id": id_col})
    return joined_df.withColumns(
        {
            "component_id": coalesce("component_id", id_col),
            "kept": isnull("component_id"),
        }
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to `n_nodes - 1`, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _to_star_edges(key: tuple, links: pa.Table) -> pa.Table:
    endpoints, partitions = (
        np.concatenate([links[f"node{suffix}"], links[f"parent{suffix}"]])
        for suffix in ("", "_part")
    )
    ids, first_seen, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    (nodes, old_parents), partitions = inverse.reshape(2, -1), partitions[first_seen]
    roots = local_connected_components(len(ids), nodes, old_parents)
    node_indices = np.arange(len(ids))

    _, local_roots, groups = np.unique(
        roots * (partitions.max() + 1) + partitions,
        return_index=True,
        return_inverse=True,
    )
    parents = np.where(local_roots[groups] == node_indices, roots, local_roots[groups])
    changed = (parents[nodes] != old_parents).any()
    star_edges = {
        "node": ids,
        "parent": ids[parents],
        "component_id": pa.array(ids[roots], mask=partitions != key[0].as_py()),
        "changed": np.full(len(ids), changed),
    }
    return pa.table(star_edges).filter(parents != node_indices)
