"""Graph analytics on the click log: devices linked by logins, and SKUs linked by browsing.

The iterative algorithms checkpoint to shared scratch storage, which keeps query plans short and limits
recomputation after an executor failure to the last few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.times import local_day
from tillhouse.functions.views import clicked_sku, is_product_page
from tillhouse.operators.relational import join_aggregate, all_not_null, union_all
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.visitors import filter_timestamped_views
from tillhouse.sources.folders import materialize

_ITERATIONS_PER_CHECKPOINT = 4

# Reusing a hash seed lets a hub adopt its lowest-hash neighbour's label and then absorb all the others at once.
_ITERATIONS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges ``a``-``b`` with no self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the lowest-hash node among
    itself and its neighbours. The graph shrinks by a constant fraction per iteration regardless of its diameter,
    and a high-degree node costs only a partial aggregate and a splittable join.
    """
    mappings = []
    edges = materialize(edges)
    while not edges.isEmpty():
        incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        seed = lit(len(mappings) // _ITERATIONS_PER_SEED)
        hashes = [
            struct(xxhash64(endpoint, seed).alias("lot"), col(endpoint).alias("node"))
            for endpoint in "ab"
        ]
        mapping = materialize(
            incident_edges.groupBy("node").agg(
                F.min(least(*hashes))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = edges.filter(col("a") != col("b"))
        edges = materialize(
            edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def group_linked_devices(views: DataFrame) -> DataFrame:
    """Group devices by shared logins; return each with its group's lowest ``mid``, device count and user count."""
    device_users = materialize(
        views.select("mid", nullif("common.uid", lit("")).alias("uid")).distinct()
    )
    logins = device_users.filter(all_not_null("uid"))
    # Represent each user by their lowest device ID, so the graph contains only devices.
    representatives = logins.groupBy("uid").agg(F.min("mid").alias("home"))
    edges = (
        join_aggregate(logins, representatives, ["uid"])
        .filter(col("mid") != col("home"))
        .select("home", "mid")
    )
    labels = connected_components(edges.toDF("a", "b")).withColumnRenamed("node", "mid")

    devices = union_all(
        device_users.select("mid"), representatives.withColumnRenamed("home", "mid")
    ).groupBy("mid")
    devices = devices.agg(count("uid").alias("user_ct")).join(labels, "mid", "left")
    devices = materialize(devices.withColumn("component", coalesce("component", "mid")))
    groups = devices.groupBy("component").agg(
        F.min("mid").alias("group_mid"),
        count("*").alias("device_ct"),
        F.sum("user_ct").alias("user_ct"),
    )
    return join_aggregate(
        devices.select("mid", "component"), groups, ["component"]
    ).drop("component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` using a fixed number of iterations.

    ``edges`` has ``source``, ``target`` and ``weight``. A score is the rank received over incoming edges plus a
    uniform share of the teleport and dangling-node mass. That share is stored on a virtual node with a null ID,
    so each iteration is a single join and sum, with no total to collect to the driver.
    """
    nodes = materialize(nodes)
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        _transition_probabilities(nodes, edges, damping, node_count)
    )

    virtual_node = lit(None).cast(nodes.schema["node"].dataType).alias("source")
    ranks = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_node, lit(1 / node_count).alias("amount")
    )
    for iteration in range(1, iterations + 1):
        contributions = join_aggregate(transitions, ranks, ["source"]).groupBy(
            col("target").alias("source")
        )
        ranks = contributions.agg(F.sum(col("amount") * col("share")).alias("amount"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)

    score = (
        coalesce("amount", lit(0.0))
        + ranks.filter(col("source").isNull()).agg(F.sum("amount")).scalar()
    )
    return nodes.join(ranks.withColumnRenamed("source", "node"), "node", "left").select(
        "node", score.alias("score")
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the ``share`` of each ``source``'s rank sent to each ``target``, including the virtual null node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_probs = join_aggregate(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    teleport_mass = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleport_probs = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", (teleport_mass / node_count).alias("share"))
    )
    transitions = union_all(edge_probs, teleport_probs)
    # Every node's rank includes the uniform share, so the virtual node's transitions are the sum over all nodes.
    return union_all(
        transitions, transitions.groupBy("target").agg(F.sum("share").alias("share"))
    )


def rank_skus_by_browsing(views: DataFrame, iterations: int = 20) -> DataFrame:
    """Score clicked SKUs by PageRank, where a device's consecutive same-day clicks on different SKUs form an edge."""
    clicks = filter_timestamped_views(views).filter(is_product_page())
    clicks = clicks.select(
        "mid",
        local_day(col("ts")).alias("dt"),
        "ts",
        "seq",
        clicked_sku().alias("target"),
    )
    timeline = Timeline.of(
        clicks.filter(all_not_null("target")), ["mid", "dt"], ["ts", "seq"]
    )
    transitions = materialize(
        timeline.with_earlier(previous=timeline.latest("target"))
        .rows.groupBy(col("previous.target").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node")).distinct()
    edges = transitions.filter("source != target")
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "sku_id")
