"""Cluster near duplicates by finding connected components in a graph of exact-duplicate groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.analytics.graphs import connected_components
from tillhouse.operators.relational import join_aggregate
from tillhouse.sources.folders import materialize

EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a``-``b`` pair in place.

    On entry and on return, ``roots`` maps every element to the smallest member of its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id`` to each ``node``: the smallest ``first_id`` reachable from it over the ``a``-``b`` edges.

    Near duplicates form dense clusters. Each task first contracts a bounded partition of the edges into star graphs,
    so only the edges that bridge stars from different tasks go through the iterative contraction.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    partitioned_df = edges_df.repartitionByRange(
        edges_df.count() // edges_per_task + 1, "a", "b"
    )
    stars_df = materialize(
        partitioned_df.mapInArrow(_contract_to_stars, "node long, hub long")
    )
    min_hubs_df = stars_df.groupBy("node").agg(F.min("hub").alias("home"))
    hub_edges_df = (
        join_aggregate(stars_df, min_hubs_df, ["node"])
        .filter("hub != home")
        .select("hub", "home")
        .distinct()
    )
    hub_components_df = connected_components(hub_edges_df.toDF("a", "b")).toDF(
        "home", "component"
    )

    members_df = min_hubs_df.join(nodes_df.select("node", "first_id"), "node").join(
        hub_components_df, "home", "left"
    )
    members_df = materialize(
        members_df.select(
            "node", "first_id", coalesce("component", "home").alias("component")
        )
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = join_aggregate(members_df, component_ids_df, ["component"]).select(
        "node", "component_id"
    )
    return nodes_df.join(labels_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "hub": nodes[roots]})
