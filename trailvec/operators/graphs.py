"""Graph computations over tokens: centrality in reading paths, and families of similar items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.operators.corpus import count_tokens, compute_transition_probabilities
from trailvec.operators.neighbours import build_neighbour_table
from trailvec.operators.skew import join_dimension, salted_join, estimate_salt_counts
from trailvec.rules import HIGH_SIMILARITY_THRESHOLD, NUM_NEIGHBOURS
from trailvec.sources.scratch import IterationCheckpointer, materialize

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    corpus: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The PageRank `score` of every token of one corpus, with steps as weighted edges."""
    nodes = materialize(count_tokens(corpus).select("token"))
    steps = compute_transition_probabilities(corpus).selectExpr(
        "from_token AS token",
        "to_token AS target",
        f"{damping}D * probability AS weight",
    )
    edges, scores = _add_teleport_node(nodes, steps, damping)
    salts = estimate_salt_counts(edges, ["token"])
    checkpoints = IterationCheckpointer()
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoints.advance(scores)
        scores = (
            salted_join(edges, scores.hint("shuffle_hash"), ["token"], "inner", salts)
            .groupBy(F.expr("target AS token"))
            .agg(F.expr("sum(weight * score) AS score"))
        )
    return scores.filter("token != ''")


def _add_teleport_node(
    nodes: DataFrame, steps: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Edges and first scores, with one more node that holds what every token gets evenly.

    That share depends on the total score of the dead ends. The total after an iteration is linear
    in the scores before it, so edges into the extra node keep it current, and an iteration is one
    join and one sum with no job of its own for the total. The node is '', which no token can be.
    """
    dead_ends = materialize(
        nodes.join(steps.select("token").distinct(), "token", "left_anti")
    )
    n_nodes = max(1, nodes.count())
    dead_share = dead_ends.count() / n_nodes
    stranded = join_dimension(steps, dead_ends.toDF("target"), ["target"], "left_semi")
    even = nodes.sparkSession.range(1, numPartitions=1).selectExpr("'' AS token")
    edges = (
        steps.union(
            stranded.selectExpr("token", "''", f"weight * {damping / n_nodes}D")
        )
        .union(
            nodes.selectExpr(
                f"stack(2, '', token, 1D, token, '', {(1 - damping) / n_nodes}D)"
            )
        )
        .union(even.selectExpr("token", "token", f"{damping * dead_share}D"))
    )
    scores = nodes.withColumn("score", F.lit(1 / n_nodes)).union(
        even.withColumn("score", F.lit((1 - damping + damping * dead_share) / n_nodes))
    )
    return materialize(edges), scores


def connected_components(links: DataFrame) -> DataFrame:
    """A `label` for every `node` of the undirected links (`node`, `other`), equal if connected.

    Every node merges into the one around it that comes first in a fresh random order, until no
    link is left. Each step shrinks the graph by a constant factor, however long its chains are.
    See Boegeholz et al. (2020), "In-database connected component analysis".
    """
    links = materialize(links)
    merges = []
    while not links.isEmpty():
        around = "stack(4, node, node, node, other, other, node, other, other) AS (node, leader)"
        first = f"min(struct(xxhash64({len(merges)}, leader), leader)).leader AS leader"
        leaders = materialize(
            links.selectExpr(around).groupBy("node").agg(F.expr(first))
        )
        merges.append(leaders)
        merged = links
        for end in links.columns:
            led = leaders.toDF(end, f"{end}_leader")
            merged = join_dimension(merged, led, [end], sample_from=links)
        ends = "node_leader, other_leader"
        apart = merged.filter("node_leader != other_leader")
        links = materialize(
            apart.selectExpr(
                f"least({ends}) AS node", f"greatest({ends}) AS other"
            ).distinct()
        )
    labels = links.toDF("node", "label")
    for leaders in reversed(merges):
        labels = join_dimension(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = materialize(
            labels.selectExpr("node", "coalesce(label, leader) AS label")
        )
    return labels


def find_similarity_components(
    model: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_score: float = HIGH_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Families of one model's tokens that are connected by mutual near neighbours.

    `component` is the family's smallest token, and `component_size` its number of tokens.
    """
    mutual = (
        build_neighbour_table(model, n, min_score)
        .selectExpr(
            "least(token, neighbour) AS node", "greatest(token, neighbour) AS other"
        )
        .groupBy("node", "other")
        .count()
        .filter("count = 2")
        .drop("count")
    )
    labels = connected_components(mutual)
    families = labels.groupBy("label").agg(
        F.expr("min(node) AS first"), F.expr("count(*) AS size")
    )
    members = join_dimension(labels, families, ["label"]).withColumnRenamed(
        "node", "token"
    )
    return model.join(members, "token", "left").selectExpr(
        "token",
        "coalesce(first, token) AS component",
        "coalesce(size, 1) AS component_size",
    )
