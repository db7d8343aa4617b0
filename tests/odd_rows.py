"""Build dirty or empty copies of a project's tables to check that no query assumes clean input."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

KEYED_TABLES = (
    "smalldimensions",
    "classifiersetdimension",
    "locationdimension",
    "disturbancedimension",
    "indicator_config",
)
FACT_TABLES = (
    "fluxes",
    "pools",
    "agearea",
    "locationerrordimension",
    "raw_fluxes",
    "raw_pools",
    "raw_areas",
)
NON_NULLABLE_COLUMNS = {
    "indicator_config": {"entry_no", "catalogue", "section", "name"},
    "smalldimensions": {"id", "source_table"},
    "raw_areas": {"source_table"},
}


def copy_with_nulls_and_duplicates(source_dir: str, target_dir: Path) -> str:
    """Copy a project, nulling about 2% of nullable values and duplicating 5% of fact rows."""
    rng = np.random.default_rng(7)
    for name in (*KEYED_TABLES, *FACT_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for column_index, column in enumerate(table.column_names):
            if column not in NON_NULLABLE_COLUMNS.get(name, {"id"}):
                masked_indices = pa.array(
                    np.arange(len(table)), mask=rng.random(len(table)) < 0.02
                )
                table = table.set_column(
                    column_index, column, pc.take(table[column], masked_indices)
                )
        row_indices = np.arange(len(table))
        if name in FACT_TABLES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 20)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def copy_without_rows(source_dir: str, target_dir: Path) -> str:
    """Copy a project, emptying every table except the catalogues and static dimensions."""
    for name in (*KEYED_TABLES, *FACT_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        keep_rows = name in ("smalldimensions", "indicator_config")
        pq.write_table(
            table if keep_rows else table.slice(0, 0), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
