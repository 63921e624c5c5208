"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Modularity rewards only edge weight above what node degrees predict. That alone does not stop all
nodes from joining a hub at once, so the edges of high-degree nodes are also down-weighted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.operators.graph import symmetrize_edges
from chattide.operators.joins import lookup, repeated_lookup, union_by_name
from chattide.workspace import materialize, materialize_with_metric, release

# Stop iterating when modularity, which is at most 1, improves by less than this.
_MIN_GAIN = 0.005


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `community` from undirected edges (`source`, `target`, integer `weight`)."""
    weighted_edges, total_weight = materialize_with_metric(
        _normalize_weights(symmetrize_edges(edges)), F.sum("weight")
    )
    assignments = weighted_edges.selectExpr(
        "source AS node", "source AS community"
    ).distinct()
    while total_weight:
        labels = _move_nodes(weighted_edges, total_weight)
        if labels is None:
            break
        to_release = assignments, weighted_edges, labels
        assignments = materialize(_relabel(assignments, "community", labels))
        community_edges = _relabel(
            _relabel(weighted_edges, "source", labels), "target", labels
        )
        weighted_edges = materialize(
            community_edges.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            )
        )
        release(*to_release)
    return assignments


def _normalize_weights(edges: DataFrame) -> DataFrame:
    """Divide weights by the fourth root of each endpoint's weighted degree and scale to integers."""
    weighted_degrees = materialize(edges.groupBy("source").agg(F.sum("weight")))
    for endpoint in ("source", "target"):
        edges = lookup(
            edges, weighted_degrees.toDF(endpoint, f"{endpoint}_total"), [endpoint]
        )
    weight_sql = "ceil(1000D * weight / pow(double(source_total) * target_total, 0.25)) AS weight"
    return edges.selectExpr("source", "target", weight_sql)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_mapping = labels.selectExpr(f"node AS {column}", "community AS _new")
    return (
        lookup(rows, label_mapping, [column])
        .withColumn(column, F.col("_new"))
        .select(*rows.columns)
    )


def _move_nodes(edges: DataFrame, total_weight: int) -> DataFrame | None:
    """Run the local moving phase and return the best labels, or None if the gain is too small."""
    labels = materialize(
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("community", F.col("node"))
    )
    label_history, scores = [], []
    with repeated_lookup(edges, ["target"]) as join_edges:
        while len(scores) < 2 or scores[-1] > scores[-2] + _MIN_GAIN:
            neighbours = join_edges(
                labels.selectExpr("node AS target", "community"), "inner"
            )
            next_labels = _find_best_moves(
                neighbours, labels, total_weight, downwards=len(scores) % 2 == 0
            )
            label_history.append(labels)
            labels, score = materialize_with_metric(
                next_labels, F.sum("old_modularity")
            )
            scores.append(round(score, 9))
            # Every iteration but the last improved modularity, so the best is one of the last two.
            release(*label_history[:-2])
    best_index = scores.index(max(scores))
    release(
        labels,
        *(
            candidate
            for candidate in label_history
            if candidate is not label_history[best_index]
        ),
    )
    return (
        label_history[best_index]
        if scores[best_index] > scores[0] + _MIN_GAIN
        else None
    )


def _find_best_moves(
    neighbours: DataFrame, labels: DataFrame, total_weight: int, downwards: bool
) -> DataFrame:
    """Return each node's best community and its modularity contribution before the move.

    All nodes move simultaneously. To prevent oscillation, alternate iterations set `downwards`,
    which allows moves only to smaller labels. Ties prefer the current community, then the smallest
    label, so that equivalent nodes choose the same community.
    """
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    candidates = (
        union_by_name(
            neighbours.selectExpr(
                "source AS node",
                "community",
                "if(source = target, 0, weight) AS pull",
                "if(source = target, weight, 0) AS loop",
            ),
            labels.selectExpr("node", "community", "0 AS pull", "0 AS loop"),
        )
        .groupBy("node", "community")
        .agg(F.sum("pull").alias("pull"), F.sum("loop").alias("loop"))
    )
    current_labels = labels.selectExpr("node", "strength", "community AS home")
    gain_sql = f"pull - strength / {total_weight} * (volume - if(community = home, strength, 0))"
    contribution_sql = (
        f"(pull + loop - strength / {total_weight} * volume) / {total_weight}"
    )
    return (
        lookup(lookup(candidates, current_labels, ["node"]), volumes, ["community"])
        .filter("community <= home" if downwards else "true")
        .groupBy("node", "strength")
        .agg(
            F.expr(
                f"min(struct(-({gain_sql}), community != home, community)).community AS community"
            ),
            F.expr(
                f"sum(if(community = home, {contribution_sql}, 0)) AS old_modularity"
            ),
        )
    )
