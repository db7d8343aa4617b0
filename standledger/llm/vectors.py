"""Helpers for reading vector tables with ``vec_id`` and ``embedding`` columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Extent(NamedTuple):
    rows: int
    dimension: int
    largest_norm: float


def is_valid_vector() -> Column:
    """Return a predicate for rows with an ID and a non-zero vector of finite components."""
    return F.expr("""coalesce(
            vec_id IS NOT NULL
            AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> abs(x) < double('inf')),
            false)""")


def compute_extent(vectors_df: DataFrame) -> Extent:
    norm_expr = "aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))"
    agg_exprs = [
        "count(*)",
        "coalesce(max(size(embedding)), 1)",
        f"coalesce(max({norm_expr}), 1)",
    ]
    return Extent(*vectors_df.selectExpr(*agg_exprs).first())


def to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter ones."""
    matrix = np.zeros((len(embeddings), dimension))
    value_mask = (
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
