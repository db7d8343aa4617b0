"""Logistic regression on sparse text features, trained with Spark ML and scored with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standledger.llm.arrays import to_list_array
from standledger.llm.text import iter_text_chunks, apply_text_udf
from standledger.llm.workers import map_batches
from standledger.sources.files import scratch_folder


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and then by index."""

    rows: np.ndarray
    indices: np.ndarray
    values: np.ndarray


Featuriser = Callable[[pa.StringArray], SparseFeatures]


@dataclass(frozen=True)
class LinearScorer:
    featurise: Featuriser
    weights: np.ndarray
    intercept: float

    def probability(self) -> Column:
        """Return the probability of label 1 for the ``text`` column, treating null as empty."""

        def score(texts: pa.StringArray) -> dict:
            rows, indices, values = self.featurise(texts)
            margins = np.bincount(rows, values * self.weights[indices], len(texts))
            return {"score": np.exp(-np.logaddexp(0, -margins - self.intercept))}

        return apply_text_udf(score, "score double")["score"]


def fit_scorer(
    examples: DataFrame,
    featurise: Featuriser,
    n_features: int,
    *,
    penalty: float,
    iterations: int = 50,
) -> LinearScorer:
    """Fit a logistic regression to rows of ``text`` and ``target``, the probability of label 1.

    ``penalty`` is the L2 regularisation strength relative to the summed log loss. If either class
    is missing or there are no features, the scorer always predicts the smoothed prior of label 1.
    """
    schema = StructType().add("features", VectorUDT()).add("target", "double")

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_text_chunks(batch["text"])
            vectors = [
                _to_sparse_vectors(featurise(chunk), len(chunk), n_features)
                for chunk in chunks
            ]
            yield pa.record_batch(
                [pa.concat_arrays(vectors), batch["target"]], schema.names
            )

    with scratch_folder(examples.sparkSession, "examples") as work_dir:
        examples = examples.selectExpr(
            "string(text) AS text", "double(target) AS target"
        )
        vectors = work_dir.keep("vectors", map_batches(examples, vectorise, schema))
        positives, negatives = vectors.agg(
            F.sum("target"), F.sum(1 - F.col("target"))
        ).first()
        if not (positives and negatives and n_features):
            odds = ((positives or 0) + 1) / ((negatives or 0) + 1)
            return LinearScorer(featurise, np.zeros(n_features), float(np.log(odds)))
        weighted_examples = vectors.selectExpr(
            "features", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
        )
        model = LogisticRegression(
            weightCol="weight",
            regParam=penalty / (positives + negatives),
            standardization=False,
            maxIter=iterations,
            tol=1e-4,
        ).fit(weighted_examples.where("weight > 0"))
    return LinearScorer(featurise, model.coefficients.toArray(), model.intercept)


def _to_sparse_vectors(
    features: SparseFeatures, n_rows: int, n_features: int
) -> pa.StructArray:
    """Convert the rows of a sparse matrix to the storage format of Spark's ``VectorUDT``."""
    lengths = np.bincount(features.rows, minlength=n_rows)
    columns = {
        "type": pa.array(np.zeros(n_rows, np.int8)),
        "size": pa.array(np.full(n_rows, n_features, np.int32)),
        "indices": to_list_array(features.indices.astype(np.int32), lengths),
        "values": to_list_array(features.values.astype(np.float64), lengths),
    }
    return pa.record_batch(columns).to_struct_array()
