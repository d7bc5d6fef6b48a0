"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.operators.joins import Salting, lookup_join
from starmart.operators.sizing import estimate_heavy_partitions
from starmart.scratch import cached, materialize

# Checkpoint interval for PageRank scores. Limits both plan size and recomputation after a failure.
ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``) in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's minimum node, as ``root``.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et
    al. (2014), which never add edges and flatten a chain of n nodes in about log n iterations.
    """
    links = edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        symmetric_links = symmetrize_edges(links)
        large_star = materialize(
            _with_min_neighbour(symmetric_links)
            .filter("b > a")
            .selectExpr("b AS a", "least(a, lowest) AS b")
            .distinct()
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "IF(b = lowest, a, b) AS a", "lowest AS b"
        )
        links = materialize(small_star.distinct())
    return links.selectExpr("a AS node", "b AS root")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges (``a``, ``b``, ``weight``).

    Returns each ``node`` with its number of ``neighbours`` and its ``score``. The scores sum to 1.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy("a").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = lookup_join(directed_edges, nodes, "a").selectExpr(
        "a", "b", "weight / strength AS share"
    )
    # Partition the edges once, salting high-degree nodes, so each iteration shuffles only scores.
    salting = Salting.measure(directed_edges, ["a"])
    transitions = salting.scatter(transitions).repartition(
        estimate_heavy_partitions(directed_edges), *salting.keys
    )
    with cached(transitions):
        scores = nodes.select("a", lit(uniform_score).alias("score"))
        score = (1 - damping) * uniform_score + damping * F.sum(
            col("score") * col("share")
        )
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(
                salting.replicate(scores).hint("shuffle_hash"), salting.keys
            )
            scores = contributions.groupBy(col("b").alias("a")).agg(
                score.alias("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "a").selectExpr("a AS node", "neighbours", "score")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(edges, edges.groupBy("a").agg(F.min("b").alias("lowest")), "a")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("links"), F.min("b").alias("b"))
    )
    return nodes.filter("b < a AND links > 1").isEmpty()
