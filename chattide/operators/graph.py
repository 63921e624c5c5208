"""Iterative graph algorithms on edge tables.

Each iteration is materialized to truncate its lineage, then released when no longer needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.operators.joins import (
    lookup,
    repeated_lookup,
    union_by_name,
    with_group_total,
)
from chattide.workspace import materialize, materialize_with_metric, release


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (`source`, `target`) edge in both directions."""
    both_directions_sql = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.selectExpr(
        both_directions_sql, *edges.drop("source", "target").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has an edge with the smallest node id in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star around its smallest node. This converges in few iterations, even for long chains.
    """
    target_is_smaller = F.col("target") < F.col("source")
    edges = edges.select("source", "target")
    while True:
        neighbours = symmetrize_edges(edges)
        nodes, num_unconverged = materialize_with_metric(
            neighbours.groupBy("source").agg(
                F.least("source", F.min("target")).alias("least"),
                (F.bool_or(target_is_smaller) & (F.count("*") > 1)).alias("unsettled"),
            ),
            F.count_if("unsettled"),
        )
        if not num_unconverged:
            return nodes.selectExpr("source AS node", "least AS component")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        larger_neighbours = lookup(
            neighbours.filter(~target_is_smaller), nodes, ["source"]
        )
        large_star_edges = materialize(
            larger_neighbours.selectExpr(
                "target AS source", "least AS target"
            ).distinct()
        )
        release(edges, nodes)
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = large_star_edges.groupBy("source").agg(
            F.min("target").alias("least")
        )
        edges = materialize(
            lookup(large_star_edges, min_neighbours, ["source"])
            .selectExpr(
                "if(target = least, source, target) AS source", "least AS target"
            )
            .distinct()
        )
        release(large_star_edges)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest of (`node`, `parent`) rows.

    Uses pointer jumping: each iteration doubles the distance covered and skips resolved nodes.
    """
    unresolved = parents.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS arrived"
    )
    resolved = []
    while True:
        ancestors = union_by_name(unresolved, *resolved).selectExpr(
            "node AS root", "struct(root, depth, arrived) AS above"
        )
        updated, num_unresolved = materialize_with_metric(
            lookup(unresolved, ancestors, ["root"], "left").selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + zeroifnull(above.depth) AS depth",
                "coalesce(above.arrived, true) AS arrived",
            ),
            F.count_if(~F.col("arrived")),
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        if not num_unresolved:
            return union_by_name(*resolved).drop("arrived")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank from uniform initial ranks, returning `node`, `weight_in` and `rank`.

    Each rank is the node's inflow plus a base rank shared by all nodes. Ranks sum to 1, so the
    base rank is derived from the total inflow and covers both teleportation and dangling nodes.
    """
    endpoints_sql = "inline(array(struct(source AS node, 0 AS weight), struct(target AS node, weight)))"
    nodes, num_nodes = materialize_with_metric(
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(F.sum("weight").alias("weight_in")),
        F.count("*"),
    )
    if not num_nodes:
        return nodes.withColumn("rank", F.lit(0.0))
    transitions = with_group_total(edges, ["source"], "weight", "weight_out").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    base_rank = 1 / num_nodes
    inflows = nodes.selectExpr("node AS source", "0D AS inflow").limit(0)
    with repeated_lookup(materialize(transitions), ["source"]) as join_transitions:
        for _ in range(iterations):
            inflow = F.sum(F.col("share") * (F.zeroifnull("inflow") + base_rank)).alias(
                "inflow"
            )
            prev_inflows = inflows
            inflows, total_inflow = materialize_with_metric(
                join_transitions(prev_inflows, "left")
                .groupBy(F.col("target").alias("source"))
                .agg(inflow),
                F.sum("inflow"),
            )
            release(prev_inflows)
            base_rank = (1 - total_inflow) / num_nodes
    ranked = nodes.join(inflows.withColumnRenamed("source", "node"), "node", "left")
    return ranked.select(
        "node", "weight_in", (F.zeroifnull("inflow") + base_rank).alias("rank")
    )
