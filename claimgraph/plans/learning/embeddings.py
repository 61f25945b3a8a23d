"""Node embeddings by iterated random projection (FastRP; Chen et al., CIKM 2019)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from claimgraph.operators.adjacency import Adjacency
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import probe_join
from claimgraph.operators.network import Network
from claimgraph.scratch import materialize


def _divide_vectors(
    vectors: DataFrame, vector_cols: Sequence[str], divisor_sql: str
) -> DataFrame:
    scaled_cols = {x: col(x) / col("divisor") for x in vector_cols}
    return (
        vectors.withColumn("divisor", expr(divisor_sql))
        .withColumns(scaled_cols)
        .drop("divisor")
    )


def _l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    return _divide_vectors(
        vectors, vector_cols, f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)})"
    )


def _init_random_vectors(
    df: DataFrame, vertex_col: str, vector_cols: Sequence[str]
) -> DataFrame:
    random_exprs = (
        f"xxhash64({vertex_col}, {i}) / 1e19 AS {x}" for i, x in enumerate(vector_cols)
    )
    return _l2_normalize(df.selectExpr("*", *random_exprs), vector_cols)


def _aggregate_neighbour_vectors(
    messages: DataFrame, receiver_col: str, degree_col: str, vector_cols: Sequence[str]
) -> DataFrame:
    """Compute the next vectors from messages that hold the sender's vector and degree."""
    weighted = _divide_vectors(
        messages, vector_cols, f"if(src = dst, 1D, log1p({degree_col}))"
    )
    sums = weighted.groupBy(receiver_col).agg(count("*") - 1, *map(F.sum, vector_cols))
    return _l2_normalize(sums.toDF("vertex", "degree", *vector_cols), vector_cols)


def compute_node_embeddings(
    graph: Graph, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Embed each non-isolated node as a unit vector, so that nearby nodes have a high dot product.

    Each vector is initialized randomly, then repeatedly replaced by a weighted sum of itself and
    its neighbours. Neighbours are down-weighted by log degree, so that hubs do not make all vectors
    converge. Each step is one join and one aggregation, and the model stays distributed. The first
    step shuffles no vectors, because the neighbours' initial vectors are derived from vertex ids.
    """
    network = Network.of(graph)
    vector_cols = [f"x{i}" for i in range(dimensions)]
    degrees = materialize(network.links.groupBy("src").count().toDF("vertex", "degree"))
    vectors = _init_random_vectors(degrees, "vertex", vector_cols)
    if steps > 0:
        dst_degrees = degrees.toDF("dst", "dst_degree")
        neighbour_links = probe_join(network.links, dst_degrees, ["dst"])
        adjacency = Adjacency(
            dst_degrees.selectExpr("dst AS src", "*").unionByName(neighbour_links),
            degrees,
        )
        neighbour_vectors = _init_random_vectors(
            adjacency.send(degrees.selectExpr("vertex AS src")), "dst", vector_cols
        )
        vectors = _aggregate_neighbour_vectors(
            neighbour_vectors, "src", "dst_degree", vector_cols
        )
        for _ in range(1, steps):
            messages = adjacency.send(vectors.withColumnRenamed("vertex", "src"))
            vectors = _aggregate_neighbour_vectors(
                messages, "dst", "degree", vector_cols
            )
    embedding = array(*vector_cols).alias("embedding")
    return network.vertices.join(vectors, "vertex").select(
        "ontology_id", "node_type", embedding
    )
