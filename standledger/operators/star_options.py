"""Options that control how a star run's reports are calculated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args, get_type_hints

from pyspark.sql import DataFrame

from standledger.functions.amounts import round_to_float
from standledger.functions.columns import select_columns
from standledger.sources.runs import get_batch_keys


@dataclass(frozen=True)
class StarOptions:
    """Calculation options for star reports. The defaults reproduce the established results.

    Attributes:
        positive_only: Drop flux groups whose total isn't positive, before any roll-up.
        precision: ``rounded`` rounds to six decimals and casts to a 32-bit float at every stage.
        disturbance_area: ``per_module`` adds an event's area once for each location and module
            that reported fluxes for it; ``per_event`` adds it once and counts the ``events``.
        error_area: ``stand`` adds the whole stand's area for each error link; ``location`` adds
            each failing location's own area once and counts the ``locations``.
    """

    positive_only: bool = True
    precision: Literal["double", "rounded"] = "double"
    disturbance_area: Literal["per_module", "per_event"] = "per_module"
    error_area: Literal["stand", "location"] = "stand"

    def __post_init__(self) -> None:
        for name, choices in self.choices().items():
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")

    @classmethod
    def choices(cls) -> dict[str, tuple[str, ...]]:
        """Return the allowed values of each string option, with the default first."""
        hints = get_type_hints(cls)
        return {name: get_args(hint) for name, hint in hints.items() if get_args(hint)}

    @property
    def rounded(self) -> bool:
        return self.precision == "rounded"

    def report(
        self, df: DataFrame, labels: Sequence[str], *measure_columns: str
    ) -> DataFrame:
        """Select any batch key, the ``labels``, and the measures at the configured precision."""
        measures = {
            name: round_to_float(name) if self.rounded else name
            for name in measure_columns
        }
        return select_columns(df, [*get_batch_keys(df), *labels], **measures)
