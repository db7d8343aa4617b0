"""Control totals for reconciling stored tables after a compile, export or copy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.functions.columns import (
    aggregate,
    sql_literal,
    select_columns,
    quote,
    union_all,
)
from standledger.session import run_concurrently
from standledger.sources.files import working_folder

#: Candidate measure columns. The first one present in a table is used.
MEASURES = ("dist_carbon", "flux_tc", "pool_tc", "area", "dist_area")

#: Candidate label columns. The first one present in a report is used.
LABELS = ("indicator", "disturbance_type", "error", "age_range")

#: Maximum catalog tables per query plan, since the whole plan is sent to every task.
_TABLES_PER_PLAN = 48


def get_measure_sql(table: DataFrame) -> str:
    """Return SQL for a table's measure column, or ``NULL`` if it has none."""
    return next((column for column in MEASURES if column in table.columns), "NULL")


def compute_control_totals(
    tables: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each table's ``row_count`` and measure ``total``, with its name as ``report``.

    Returns one row per group with ``group_by``; otherwise one row per table, even if it is empty.
    """
    dfs = []
    for name, table in tables.items():
        df = select_columns(
            table, group_by, _rows="1", _amount=f"double({get_measure_sql(table)})"
        )
        dfs.append(df.withColumn("report", F.lit(name)))
    return _merge_partial_totals(dfs, list(tables), group_by)


def compute_catalog_totals(
    spark: SparkSession, schema: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute control totals for any number of tables in a catalog schema, reading each by name.

    ``measures`` maps each table name to the SQL expression for its measure.
    """
    table_names = list(measures)
    folder = working_folder(spark, "totals")
    num_partitions = spark.sparkContext.defaultParallelism

    def write_chunk_totals(offset: int) -> None:
        chunk = table_names[offset : offset + _TABLES_PER_PLAN]
        queries = (
            f"SELECT {sql_literal(name)} AS report, 1 AS _rows, double({measures[name]}) AS _amount "
            f"FROM {quote(schema)}.{quote(name)}"
            for name in chunk
        )
        df = spark.sql(" UNION ALL ".join(queries)).coalesce(num_partitions)
        _merge_partial_totals([df], chunk, ()).write.parquet(f"{folder}/{offset}")

    run_concurrently(
        spark,
        {
            i: partial(write_chunk_totals, i)
            for i in range(0, len(table_names), _TABLES_PER_PLAN)
        },
    )
    reader = spark.read.schema("report string, row_count bigint, total double")
    return reader.parquet(str(folder), recursiveFileLookup=True)


def compute_totals_by_label(
    reports: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute control totals by the ``group_by`` columns, ``year`` and each report's ``label``."""
    labelled_reports = {
        name: table.withColumn(
            "label", F.col(next(c for c in LABELS if c in table.columns))
        )
        for name, table in reports.items()
    }
    return compute_control_totals(labelled_reports, [*group_by, "year", "label"])


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and total string length, to validate a copy."""
    profiles = []
    for name, table in tables.items():
        column_stats = []
        for column, dtype in table.dtypes:
            length = (
                f"coalesce(sum(length({quote(column)})), 0)"
                if dtype == "string"
                else "NULL"
            )
            column_stats.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.expr("count(*) AS row_count"),
                    F.expr(f"count(*) - count({quote(column)}) AS null_count"),
                    F.expr(f"bigint({length}) AS text_length"),
                )
            )
        profile = table.agg(F.array(column_stats).alias("columns"))
        profiles.append(
            profile.select(F.lit(name).alias("report"), F.inline("columns"))
        )
    return union_all(profiles)


def _merge_partial_totals(
    dfs: list[DataFrame], table_names: list[str], group_by: Sequence[str]
) -> DataFrame:
    if not group_by:
        one_row = dfs[0].sparkSession.range(1, numPartitions=1)
        placeholder = select_columns(one_row, [], _rows="0", _amount="double(NULL)")
        dfs = [*dfs, placeholder.withColumn("report", F.explode(F.lit(table_names)))]
    measures = {"row_count": "sum(_rows)", "total": "sum(_amount)"}
    return aggregate(union_all(dfs), ["report", *group_by], **measures)
