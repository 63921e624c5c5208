"""Cluster sessions by how their messages are distributed over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import floor_div, micros_between
from chattide.operators.joins import lookup
from chattide.sources.tables import read_messages, read_sessions
from chattide.workspace import materialize

NUM_TIME_BINS = 10
MIN_MESSAGES = 20

# Stop iterating when at most this fraction of sessions would change cluster.
_CONVERGENCE_TOLERANCE = 0.01
# Round centroids because the last digits of a mean depend on task completion order.
_CENTROID_DECIMALS = 12

Centroids = list[list[float]]


def session_shapes(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the share of messages per time bin for closed sessions with enough messages."""
    closed_sessions = sessions.filter(F.isnotnull("ended_at")).select(
        "stream_id", "started_at", "ended_at"
    )
    elapsed = micros_between("started_at", "event_time")
    time_bin = floor_div(
        elapsed * NUM_TIME_BINS, micros_between("started_at", "ended_at")
    )
    shares_sql = ", ".join(
        f"count_if(span = {i}) / count(*)" for i in range(NUM_TIME_BINS)
    )
    return (
        lookup(
            messages.select("stream_id", "event_time"), closed_sessions, ["stream_id"]
        )
        .filter("started_at <= event_time AND event_time < ended_at")
        .withColumn("span", time_bin)
        .groupBy("stream_id")
        .agg(F.count("*").alias("messages"), F.expr(f"array({shares_sql}) AS shape"))
        .filter(F.col("messages") >= MIN_MESSAGES)
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Add each shape's k-means `cluster_id` and its `distance` to the cluster centroid.

    MLlib's k-means samples initial centroids per partition and may leave a cluster empty. This
    implementation seeds from session id hashes, so it is independent of partitioning, and
    reinitializes empty clusters.
    """
    shapes = materialize(shapes)
    centroids = _initialize_centroids(shapes, num_clusters)
    means, _ = _update_centroids(shapes, centroids, centroids)
    while means:
        next_means, reassigned_fraction = _update_centroids(shapes, means, centroids)
        if len(next_means) < len(means):
            # Reinitialize empty clusters, favouring sessions far from the remaining centroids.
            means = _initialize_centroids(shapes, len(means), next_means)
            next_means, _ = _update_centroids(shapes, means, means)
        elif reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            break
        centroids, means = means, next_means
    assignments = shapes.withColumn("cluster_id", _nearest_centroid(centroids))
    return assignments.withColumn(
        "distance", F.sqrt(F.get(_squared_distances(means), "cluster_id"))
    )


def _squared_distances(centroids: Centroids) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    return F.expr(
        f"transform(cast(array({centroids_sql}) AS array<array<double>>), centre ->"
        " aggregate(zip_with(shape, centre, (x, y) -> (x - y) * (x - y)), 0D, (a, b) -> a + b))"
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialize_centroids(
    shapes: DataFrame, num_clusters: int, existing: Centroids | None = None
) -> Centroids:
    """Extend the `existing` centroids by sampling shapes weighted by squared distance (k-means++)."""
    centroids = list(existing or [])
    while len(centroids) < num_clusters:
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        uniform = (
            F.pmod(F.xxhash64("stream_id", F.lit(len(centroids))), F.lit(2**52)) + 1
        ) / 2**52
        sampled_row = (
            shapes.filter(weight > 0)
            .orderBy(-F.ln(uniform) / weight, "stream_id")
            .first()
        )
        if sampled_row is None:
            break
        centroids.append(sampled_row["shape"])
    return centroids


def _update_centroids(
    shapes: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return the new cluster means and the fraction of sessions reassigned since `prev_centroids`."""
    mean_sql = ", ".join(
        f"round(avg(shape[{i}]), {_CENTROID_DECIMALS})" for i in range(NUM_TIME_BINS)
    )
    clusters = sorted(
        shapes.select(
            "shape",
            _nearest_centroid(centroids).alias("now"),
            _nearest_centroid(prev_centroids).alias("before"),
        )
        .groupBy("now")
        .agg(
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr("count(*) AS size"),
            F.expr("count_if(now != before) AS moved"),
        )
        .collect()
    )
    num_sessions = sum(cluster["size"] for cluster in clusters)
    num_reassigned = sum(cluster["moved"] for cluster in clusters)
    return [cluster["mean"] for cluster in clusters], num_reassigned / max(
        num_sessions, 1
    )


def session_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster closed sessions by chat activity pattern, such as an early peak or gradual growth."""
    shapes = session_shapes(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )
    return cluster_shapes(shapes, clusters)
