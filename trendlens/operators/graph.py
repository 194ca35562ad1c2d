"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

A graph is an edge list `a`, `b` with each edge listed once. No step collects adjacency lists: sums
and minima are aggregated map-side, and the edges of high-degree nodes are split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from trendlens.operators.joins import join_null_safe
from trendlens.storage.workspace import checkpoint, store, store_bucketed

# Number of iterations that run as a single Spark query between checkpoints.
_ITERATIONS_PER_CHECKPOINT = 5
# Up to this many nodes, broadcast the node state (two numbers each) to avoid shuffling the edges.
MAX_BROADCAST_NODES = 500_000
# Larger graphs are bucketed, with high-degree nodes salted to about this many edges per `lane`.
LANE_EDGES = 100_000


def page_rank(
    edge_list: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank using edge `weight`, returning each node's neighbours, strength and score."""
    edges = _build_bidirectional_edges(edge_list)
    degree_aggs = [expr("count(*) AS neighbours"), expr("sum(weight) AS strength")]
    nodes = checkpoint(edges.groupBy("node").agg(*degree_aggs))
    network = _Network(edges, nodes)
    uniform_score = 1 / max(network.node_count, 1)
    score = (
        (1 - damping) * uniform_score + damping * expr("sum(flow * weight)")
    ).alias("score")

    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        contribs = scores.selectExpr("node", "neighbours", "score / strength AS flow")
        scores = (
            network.from_neighbours(contribs, iteration)
            .groupBy("node")
            .agg(*degree_aggs, score)
        )
    return scores


def propagate_labels(edge_list: DataFrame, iterations: int = 10) -> DataFrame:
    """Run synchronous weighted label propagation and return each node's `label`.

    Each neighbour votes with its edge `weight`. A node also votes for its own label with its
    maximum edge weight, which prevents pairs from oscillating. Ties go to the smallest label.
    """
    edges = _build_bidirectional_edges(edge_list)
    self_loop_aggs = [expr("max(weight) AS weight"), expr("count(*) + 1 AS neighbours")]
    nodes = checkpoint(edges.groupBy("node").agg(*self_loop_aggs))
    network = _Network(edges.union(nodes.selectExpr("node", "node", "weight")), nodes)

    labels = nodes.selectExpr("node", "neighbours", "node AS label")
    for iteration in range(iterations):
        labels = (
            network.from_neighbours(labels, iteration)
            .groupBy("node", "label")
            .agg(expr("sum(weight) AS votes"), expr("count(*) AS voters"))
            .groupBy("node")
            .agg(
                expr("sum(voters) AS neighbours"),
                expr("min_by(label, struct(-votes, label)) AS label"),
            )
        )
    return labels.drop("neighbours")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting the smallest node itself.

    Alternating the large-star and small-star steps (Kiveris et al., SoCC 2014) shortens every
    path by a constant factor, so even very long paths converge in few iterations.
    """
    oriented = edge_list.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = checkpoint(oriented.distinct())
    while not _is_star_forest(edges):
        # Small-star: reconnect a node's other lower neighbours to its minimum neighbour.
        edges = join_null_safe(edges, _get_min_neighbours(edges), ["high"]).selectExpr(
            "IF(low = smallest, high, low) AS high", "smallest AS low"
        )
        # Large-star: redirect each edge to the minimum neighbour of its lower endpoint.
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
        edges = join_null_safe(edges, min_neighbours, ["low"], "left")
        edges = checkpoint(
            edges.selectExpr("high", "coalesce(smallest, low) AS low").distinct()
        )
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS smallest"))


def _build_bidirectional_edges(edge_list: DataFrame) -> DataFrame:
    """Store each edge in both directions, clustered by node so most aggregation is map-side."""
    directed = edge_list.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    return store(
        directed.hint("rebalance", "node").sortWithinPartitions("node"), "edges"
    )


class _Network:
    """A graph whose edges are partitioned once, so each iteration's join moves only node state."""

    def __init__(self, edges: DataFrame, nodes: DataFrame):
        self.node_count = nodes.count()
        self._is_small = self.node_count <= MAX_BROADCAST_NODES
        self._lanes = f"ceil(neighbours / {LANE_EDGES})"
        if not self._is_small:
            degrees = nodes.selectExpr("node AS neighbour", "neighbours")
            salted_edges = join_null_safe(edges, degrees, ["neighbour"]).selectExpr(
                *edges.columns, f"pmod(hash(node), {self._lanes}) AS lane"
            )
            edges = store_bucketed(salted_edges, ["neighbour", "lane"], "edges")
        self._edges = edges

    def from_neighbours(self, state: DataFrame, iteration: int) -> DataFrame:
        """Join each edge to the state of its `neighbour`. `state` needs a `neighbours` count."""
        if iteration > 0 and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = state.withColumnRenamed("node", "neighbour")
        if self._is_small:
            return self._edges.join(broadcast(state.drop("neighbours")), "neighbour")
        salted_state = state.selectExpr(
            "*", f"explode(sequence(0, {self._lanes} - 1)) AS lane"
        )
        salted_state = salted_state.drop("neighbours").hint("shuffle_hash")
        return self._edges.join(salted_state, ["neighbour", "lane"])
