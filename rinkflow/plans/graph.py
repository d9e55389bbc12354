"""The assist network: PageRank centrality and connected groups.

Both are iterative DataFrame jobs. Each step joins the current node values
with the edge list (one shuffle on the node id), then the new values are
checkpointed to the session's checkpoint folder so the plan of the next
step starts from stored data instead of the whole history. The driver only
receives one or two numbers per step (the change and the dangling mass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.session import checkpoint_root

DAMPING = 0.85


def assist_edges(plays: DataFrame) -> DataFrame:
    """Directed, weighted edges assister -> scorer over all goal plays."""
    g = plays.filter(F.col("type_desc_key") == "goal")
    pairs = F.array(
        F.struct(F.col("assist1_player_id").alias("src"), F.col("scoring_player_id").alias("dst")),
        F.struct(F.col("assist2_player_id").alias("src"), F.col("scoring_player_id").alias("dst")),
    )
    e = g.select(F.inline(pairs)).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-11,
    steps_per_round: int = 8,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank of a weighted directed graph (src, dst, w); dangling nodes
    spread their rank evenly over all nodes. Returns (node, rank).

    With even spreading, the rank vector is proportional to the solution of
    ``y = 1 + damping * M y`` (M: column-normalised edge weights): the
    dangling mass and the teleport term only add the same amount to every
    node. That form needs no per-step scalar from the driver, so
    ``steps_per_round`` steps run as one lazy plan; each round is
    checkpointed and stops once the L1 change of the normalised vector in
    the last step is below ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    if nodes.isEmpty():
        return spark.createDataFrame([], "node int, rank double")
    shares = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    shares = shares.checkpoint(eager=True)

    teleport = nodes.select("node", F.lit(1.0).alias("part"))

    def step(y: DataFrame) -> DataFrame:
        # y appears once per step, so an unrolled round stays a linear plan.
        flow = shares.join(y.select(F.col("node").alias("src"), "y"), "src").select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("y") * F.col("share")).alias("part")
        )
        return flow.unionByName(teleport).groupBy("node").agg(F.sum("part").alias("y"))

    y = teleport.withColumnRenamed("part", "y")
    for _ in range(max_rounds):
        for _ in range(steps_per_round - 1):
            y = step(y)
        prev = y.checkpoint(eager=True)
        y = step(prev).join(prev.withColumnRenamed("y", "prev"), "node").checkpoint(eager=True)
        # Relative L1 change of the last step; the normalised vector changes
        # by at most twice this much.
        row = y.agg(F.sum(F.abs(F.col("y") - F.col("prev"))).alias("d"), F.sum("y").alias("t")).first()
        y = y.select("node", "y")
        if row["d"] / row["t"] < tolerance / 2:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def assist_network_rank(plays: DataFrame) -> DataFrame:
    """Centrality of players in the directed assist network."""
    r = pagerank(assist_edges(plays))
    return r.select(F.col("node").cast("int").alias("player_id"), F.col("rank"))


def undirected_assist_edges(plays: DataFrame) -> DataFrame:
    """Scorer-assister and assister-assister pairs, both directions, distinct."""
    g = plays.filter(F.col("type_desc_key") == "goal")
    s, a1, a2 = F.col("scoring_player_id"), F.col("assist1_player_id"), F.col("assist2_player_id")
    pairs = F.array(
        F.struct(s.alias("a"), a1.alias("b")),
        F.struct(s.alias("a"), a2.alias("b")),
        F.struct(a1.alias("a"), a2.alias("b")),
    )
    e = g.select(F.inline(pairs)).filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def connected_components(edges: DataFrame, steps_per_round: int = 4) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation.

    ``edges`` holds (a, b) in both directions. Each step gives every node the
    smallest label among itself and its neighbours; it stops when no label
    changes, which takes as many steps as the longest shortest path. Steps
    run ``steps_per_round`` at a time in one plan, then the labels are
    checkpointed; a round whose last step changed nothing ends the loop.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nb")).select(
        "node", F.least("node", "nb").alias("label")
    )
    labels = labels.checkpoint(eager=True)

    def step(labels: DataFrame) -> DataFrame:
        offers = edges.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b").groupBy(
            F.col("a").alias("node")
        ).agg(F.min("offer").alias("offer"))
        return labels.join(offers, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )

    while True:
        for _ in range(steps_per_round - 1):
            labels = step(labels).select("node", "label")
        new = step(labels).checkpoint(eager=True)
        labels = new.select("node", "label")
        if new.filter(F.col("label") != F.col("old")).isEmpty():
            return labels


def assist_components(plays: DataFrame) -> DataFrame:
    """Connected groups of the undirected assist network."""
    labels = connected_components(undirected_assist_edges(plays))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("player_id"),
        F.col("label").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
