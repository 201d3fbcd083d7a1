"""Input validation and normalization shared by the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, forall, struct, when

from rankloom.llm.frames import deduplicate_by_key, checkpoint_and_free_shuffles


def validate_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return one ``(vec_id, embedding)`` row per id, with invalid vectors set to null, and the embedding dimension.

    A vector is invalid if it is null or all zeros, has a null or non-finite component, or differs in length from
    ``dimension``, which defaults to the most common length (the larger on a tie). Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the greatest valid vector.
    """
    is_float = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"), when(is_valid, vector).alias("embedding")
    )
    vectors_df = deduplicate_by_key(
        checkpoint_and_free_shuffles(vectors_df.filter(col("vec_id").isNotNull())),
        "vec_id",
    )
    length = array_size("embedding")
    if dimension is None:
        length_counts = (
            vectors_df.filter(length > 0).groupBy(length.alias("length")).count()
        )
        dimension = (
            length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 1
        )
    return (
        vectors_df.withColumn("embedding", when(length == dimension, col("embedding"))),
        dimension,
    )


def unit_vectors(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return the valid vectors of an Arrow column as a float64 matrix with L2-normalized rows."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    matrix = list_array.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
