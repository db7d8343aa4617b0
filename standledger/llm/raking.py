"""Iterative proportional fitting (raking) of a sparse table of token totals, of any size.

The table has one row per observed combination of levels, with a ``cell`` id, a ``tokens`` count
and, for each axis ``n``, the level id ``level<n>`` and that level's target share ``share<n>``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import union_all
from standledger.llm.frames import lookup
from standledger.sources.files import ManagedFolder

#: Maximum number of cells to rake in memory. Larger tables run the same algorithm in Spark.
CELLS_IN_MEMORY = 1_000_000

#: Growing the mixture must not reduce any cell below this fraction of its raked weight.
_MIN_SHARE = 0.5
_SWEEPS, _TOLERANCE = 300, 1e-6


def compute_cell_probabilities(
    cells: DataFrame, num_axes: int, budget: float, scratch: ManagedFolder
) -> DataFrame:
    """Compute a sampling ``probability`` per ``cell`` so the marginals match the target shares."""
    if cells.count() > CELLS_IN_MEMORY:
        return calibrate(DistributedCells(cells, num_axes, scratch), budget)
    table = cells.toArrow()
    levels, shares = [], []
    for axis in range(num_axes):
        distinct = np.unique_all(table[f"level{axis}"].to_numpy())
        levels.append(distinct.inverse_indices)
        shares.append(table[f"share{axis}"].to_numpy()[distinct.indices])
    probabilities = calibrate(
        InMemoryCells(table["tokens"].to_numpy(), levels, shares), budget
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"].to_numpy(), "probability": probabilities})
    )


def calibrate(
    cells: InMemoryCells | DistributedCells, budget: float
) -> np.ndarray | DataFrame:
    """Rake the cells and return sampling probabilities for the largest mixture within budget."""
    _rake(cells, 1.0)
    max_size, max_uncapped_size = cells.settle()
    size = min(budget, max_size)
    # Exhausted cells are capped at their token count, and the other cells cover the shortfall.
    while size > max_uncapped_size:
        if _rake(cells, size) <= 1000 * _TOLERANCE * size and cells.is_even(size):
            return cells.probabilities()
        size = max(0.97 * size, max_uncapped_size)
    cells.restart(size)
    return cells.probabilities()


def _rake(cells: InMemoryCells | DistributedCells, size: float) -> float:
    """Rescale each axis in turn until convergence or the sweep limit, and return the residual."""
    cells.restart(size)
    for _ in range(_SWEEPS):
        cells.sweep(size)
        if (residual := cells.misfit(size)) <= _TOLERANCE * size:
            break
    return residual


class InMemoryCells:
    """NumPy-backed cells. For each axis, ``levels`` holds each cell's index into ``shares``."""

    def __init__(
        self,
        tokens: np.ndarray,
        levels: Sequence[np.ndarray],
        shares: Sequence[np.ndarray],
    ):
        self._tokens = self._base = self._weights = tokens
        self._axes = list(zip(levels, shares))
        self._caps = np.inf

    def restart(self, size: float) -> None:
        self._weights = self._base * size

    def sweep(self, size: float) -> None:
        for level, shares in self._axes:
            self._weights *= _safe_divide(shares * size, self._marginal(level))[level]
        self._weights = np.minimum(self._weights, self._caps / _TOLERANCE)

    def misfit(self, size: float) -> float:
        return max(
            abs(self._marginal(level) - shares * size).sum()
            for level, shares in self._axes
        )

    def settle(self) -> tuple[float, float]:
        """Use the fitted shares as the new targets and cap each cell at its token count.

        Returns the mixture sizes at which the first level and the first cell are exhausted.
        """
        self._base, self._caps = (
            _safe_divide(self._weights, self._weights.sum()),
            self._tokens,
        )
        if not self._base.any():
            return 0.0, 0.0
        self._axes = [
            (level, np.bincount(level, self._base)) for level, _ in self._axes
        ]
        max_size = min(
            _max_scale_factor(np.bincount(level, self._tokens), shares)
            for level, shares in self._axes
        )
        return max_size, _max_scale_factor(self._tokens, self._base)

    def is_even(self, size: float) -> bool:
        return (
            self._weights >= np.minimum(_MIN_SHARE * size * self._base, self._tokens)
        ).all()

    def probabilities(self) -> np.ndarray:
        return np.minimum(_safe_divide(self._weights, self._tokens), 1)

    def _marginal(self, level: np.ndarray) -> np.ndarray:
        return np.bincount(level, np.minimum(self._weights, self._caps))


class DistributedCells:
    """Spark version of ``InMemoryCells``, with one aggregation and one join per axis per sweep."""

    def __init__(self, cells: DataFrame, num_axes: int, scratch: ManagedFolder):
        self._cells = cells.withColumns({"base": F.col("tokens"), "cap": F.lit(np.inf)})
        self._axes = [(f"level{axis}", f"share{axis}") for axis in range(num_axes)]
        self._work, self._step = scratch, 0

    def restart(self, size: float) -> None:
        self._cells = self._cells.withColumn("weight", F.col("base") * size)

    def sweep(self, size: float) -> None:
        for level, share in self._axes:
            factor = F.coalesce(
                F.try_divide(F.col("wanted") * size, "held"), F.lit(0.0)
            )
            cells = self._joined(
                self._marginal(level, share).select(level, factor.alias("factor"))
            )
            self._cells = cells.withColumn("weight", F.expr("weight * factor")).drop(
                "factor"
            )
        self._cells = self._cells.withColumn(
            "weight", F.least("weight", F.col("cap") / _TOLERANCE)
        )

    def misfit(self, size: float) -> float:
        residual = F.sum(F.abs(F.col("held") - F.col("wanted") * size)).alias("gap")
        residuals = union_all(
            self._marginal(*axis).agg(residual) for axis in self._axes
        )
        return residuals.agg(F.max("gap")).first()[0]

    def settle(self) -> tuple[float, float]:
        total = self._cells.agg(F.sum("weight")).first()[0]
        if not total:
            return 0.0, 0.0
        updated_cols = {"base": F.col("weight") / total, "cap": F.col("tokens")}
        self._cells, max_sizes = self._cells.withColumns(updated_cols), []
        for level, share in self._axes:
            sums = [F.sum("base").alias("reached"), F.sum("tokens").alias("tokens")]
            marginals = self._cells.groupBy(level).agg(*sums)
            max_sizes.append(
                marginals.selectExpr("min(try_divide(tokens, reached))").first()[0]
            )
            cells = self._joined(marginals.drop("tokens"))
            self._cells = cells.drop(share).withColumnRenamed("reached", share)
        return (
            min(max_sizes),
            self._cells.selectExpr("min(try_divide(tokens, base))").first()[0],
        )

    def is_even(self, size: float) -> bool:
        min_weight = F.least(_MIN_SHARE * size * F.col("base"), "tokens")
        return self._cells.where(F.col("weight") < min_weight).isEmpty()

    def probabilities(self) -> DataFrame:
        probability = (
            "least(coalesce(try_divide(weight, tokens), 0D), 1D) AS probability"
        )
        return self._cells.selectExpr("cell", probability)

    def _marginal(self, level: str, share: str) -> DataFrame:
        capped_total = F.sum(F.least("weight", "cap")).alias("held")
        return self._cells.groupBy(level).agg(
            capped_total, F.max(share).alias("wanted")
        )

    def _joined(self, values: DataFrame) -> DataFrame:
        """Join per-level values to the cells and checkpoint, deleting the previous checkpoint."""
        self._step += 1
        values = self._work.keep(f"step-{self._step}/values", values)
        joined = lookup(self._cells, values, values.columns[:1], spread_by="cell")
        checkpointed = self._work.keep(f"step-{self._step}/cells", joined)
        if self._step > 1:
            self._work.remove(f"step-{self._step - 1}")
        return checkpointed


def _safe_divide(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return np.divide(top, bottom, out=np.zeros(top.shape), where=bottom > 0)


def _max_scale_factor(limits: np.ndarray, shares: np.ndarray) -> float:
    return (limits[shares > 0] / shares[shares > 0]).min()
