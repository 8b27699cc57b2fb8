"""Vertex embeddings from iterative random projection.

Each vertex is initialized with a random vector and repeatedly aggregates its neighbours' vectors,
so vertices with similar neighbourhoods get high cosine similarity (based on Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019). Unlike word2vec on random
walks, this does not require a vocabulary that fits on one machine.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.operators.graph import build_neighbour_pairs, sightings
from marketweave.operators.neighbour_sums import propagate


def embed_vertices(
    events: DataFrame, dimensions: int = 16, iterations: int = 6
) -> DataFrame:
    """Compute a unit-length ``embedding`` per id and type; all types of an id share one vector."""
    dim_cols = [f"x{dim}" for dim in range(dimensions)]

    def init_vector(vertex_id: Column) -> Column:
        return F.array(*(F.hash(vertex_id, F.lit(dim)) / 2.0**31 for dim in dim_cols))

    def compute_messages(vectors: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        # Downweight high-degree vertices, which carry little information about any one neighbour.
        norms = np.linalg.norm(vectors, axis=0)
        return vectors * (1 / np.sqrt(degrees) / np.where(norms > 0, norms, 1))

    vectors = propagate(
        build_neighbour_pairs(events),
        iterations,
        init_vector,
        compute_messages,
        listen=np.add,
    )
    vertices = (
        sightings(events).select("id", "type").distinct().join(vectors, "id", "left")
    )
    filled_vertices = vertices.withColumn(
        "vector", F.coalesce("vector", init_vector(F.col("id")))
    )
    dim_exprs = {dim: F.col("vector")[index] for index, dim in enumerate(dim_cols)}
    embedding = F.array(*(F.rint(F.col(dim) * 1e6) / 1e6 for dim in dim_cols)).alias(
        "embedding"
    )
    return _l2_normalize(filled_vertices.withColumns(dim_exprs), dim_cols).select(
        "id", "type", embedding
    )


def _l2_normalize(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    sum_of_squares = " + ".join(f"{dim} * {dim}" for dim in dim_cols)
    scale = F.expr(f"coalesce(try_divide(1, sqrt({sum_of_squares})), 0)")
    other_cols = (name for name in vectors.columns if name not in dim_cols)
    scaled_exprs = (f"{dim} * scale AS {dim}" for dim in dim_cols)
    return vectors.withColumn("scale", scale).selectExpr(*other_cols, *scaled_exprs)
