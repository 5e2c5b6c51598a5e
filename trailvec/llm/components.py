"""Connected components for graphs that consist mostly of stars, such as graphs of duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.lookups import repartition_per_core, aggregate_for_skew_join
from trailvec.sources.scratch import IterationCheckpointer

# Approximate number of edges (16 MB) that a task contracts at once.
LINKS_PER_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root `node` of an undirected graph with its component's minimum id as `label`.

    Edges are hash-partitioned into buckets of bounded size, and each bucket is contracted to stars.
    These are then merged with the large-star and small-star steps of Kiveris et al. (2014),
    "Connected Components in MapReduce and Beyond". No step adds edges or collects a node's
    neighbours: minima are aggregated map-side, and adaptive query execution splits the skewed join
    partitions of high-degree nodes.
    """
    checkpointer = IterationCheckpointer()
    endpoint_exprs = "greatest(node, label) AS node", "least(node, label) AS label"
    oriented_links = (
        links.toDF("node", "label").filter("node != label").selectExpr(*endpoint_exprs)
    )
    links = checkpointer.advance(repartition_per_core(oriented_links))
    bucket = F.pmod(
        F.xxhash64("node", "label"), F.lit(links.count() // LINKS_PER_TASK + 1)
    )
    links = checkpointer.advance(
        links.groupBy(bucket).applyInArrow(_contract_edges, "node long, label long")
    )
    parent = F.min("label").alias("parent")
    while not _is_star_forest(links):
        label_parents = aggregate_for_skew_join(links, "node", parent).toDF(
            "label", "parent"
        )
        with_label_parent = links.join(label_parents, "label", "left")
        links = checkpointer.advance(
            with_label_parent.selectExpr("node", "coalesce(parent, label) AS label")
        )
        with_node_parent = links.join(
            aggregate_for_skew_join(links, "node", parent), "node"
        )
        links = with_node_parent.selectExpr(
            "IF(label = parent, node, label) AS node", "parent AS label"
        )
        links = checkpointer.advance(links.distinct())
    return links


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, 1, label, 0) AS (id, is_upper)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("count(*) AS links"), F.expr("sum(is_upper) AS down")
    )
    return degrees.filter("down > 0 AND links > 1").count() == 0


def _contract_edges(links: pa.Table) -> pa.Table:
    node_ids, endpoint_indices = np.unique(np.stack(links.columns), return_inverse=True)
    roots = np.arange(len(node_ids))
    while ((endpoint_roots := roots[endpoint_indices])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_merged = roots != np.arange(len(node_ids))
    return pa.table({"node": node_ids[is_merged], "label": node_ids[roots[is_merged]]})
