"""PageRank and personalized PageRank by power iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from claimgraph.operators.joins import skew_join
from claimgraph.operators.network import Network
from claimgraph.scratch import materialize, materialize_measured, release

DAMPING = 0.85
_CHECKPOINT_INTERVAL = 5


def personalized_pagerank(
    network: Network, is_seed: Column, steps: int, damping: float = DAMPING
) -> DataFrame:
    """Return every ``vertex`` with its ``score`` after ``steps`` synchronous iterations.

    A total score of 1 is initially split evenly among the seed nodes. In each iteration, a node
    distributes the fraction ``damping`` of its score evenly to its neighbours and the rest evenly
    to the seeds. Dangling nodes distribute their entire score to the seeds.
    """
    degrees = network.links.groupBy(col("src").alias("vertex")).agg(
        count("*").alias("degree")
    )
    nodes, metrics = materialize_measured(
        network.vertices.select("vertex", is_seed.alias("start")).join(
            degrees, "vertex", "left"
        ),
        starts=count_if("start"),
        lonely=expr("count_if(start AND degree IS NULL)"),
    )

    def build_restart_scores(score: float) -> DataFrame:
        return nodes.select(
            "vertex", "degree", (col("start").cast("int") * score).alias("score")
        )

    # A dangling seed holds exactly the previous restart score, so the next one can be computed on
    # the driver and iterations can be planned lazily, without an action in between.
    n_seeds = max(metrics["starts"], 1)
    restart_score = 1 / n_seeds
    scores = checkpoint = build_restart_scores(restart_score)
    for step in range(1, steps + 1):
        restart_score = (
            1 - damping + damping * metrics["lonely"] * restart_score
        ) / n_seeds
        contributions = scores.selectExpr(
            "vertex AS src", f"{damping}D * score / degree AS score"
        )
        messages = skew_join(network.links, contributions.filter("score > 0"), ["src"])
        scores = (
            build_restart_scores(restart_score)
            .union(messages.selectExpr("dst", "NULL", "score"))
            .groupBy("vertex")
            .agg(F.max("degree").alias("degree"), F.sum("score").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    return scores.drop("degree")
