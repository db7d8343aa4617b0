"""Read and write flat tables in the work unit output format: folders of UTF-8 CSVs with headers."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.errors import InputError
from standledger.functions.columns import aggregate, select_columns, quote
from standledger.session import ThreadSafeCache
from standledger.sources import schemas
from standledger.sources.files import working_folder
from standledger.sources.tables import TableSource, list_table_paths

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail the read if headers differ between files or a row has the wrong number of fields.
_STRICT_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}

#: Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 200_000

_CAST_ERROR_TYPE = "struct<name: string, value: string, file: string>"


class CsvFolder(TableSource):
    """A folder with one subfolder of CSV files, or one ``.csv`` file, per flat table.

    Each table is parsed once and staged as Parquet in scratch space. Core columns are cast to
    their declared types and all others remain strings, so that a classifier ``007`` isn't read
    as 7. Empty fields are read as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._paths = list_table_paths(spark, path, ".csv")
        self._folder = working_folder(spark, "csv")
        self._tables = ThreadSafeCache()

    def names(self) -> list[str]:
        return list(self._paths)

    def _open(self, name: str) -> DataFrame:
        return self._tables.get(name, lambda: self._parse(name))

    def _parse(self, name: str) -> DataFrame:
        reader = self.spark.read.options(
            **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, recursiveFileLookup=True
        )
        typed_df = _cast_core_columns(
            reader.csv(self._paths[name]), schemas.FLAT_TABLES.get(name, {})
        )
        try:
            staged_df = self._folder.keep(name, typed_df)
        except Py4JJavaError as error:
            java_error = error.java_exception
            if "FAILED_READ_FILE" not in java_error.toString():
                raise
            reason = java_error.getCause().getMessage()
            raise InputError(
                f"table {name}: {java_error.getMessage()}\n{reason}"
            ) from error
        _raise_on_cast_errors(name, staged_df)
        return staged_df.drop("_misfits")


def write_csv(table: DataFrame, folder: str) -> None:
    """Write a table to a new folder readable by ``CsvFolder``. Empty strings become null."""
    table.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def _cast_core_columns(raw_df: DataFrame, core_columns: schemas.Columns) -> DataFrame:
    """Cast the numeric core columns and record cast failures in ``_misfits``."""
    cast_exprs = {
        column: f"try_cast({column} AS {core_columns[column.lower()].simpleString()})"
        for column in raw_df.columns
        if core_columns.get(column.lower(), schemas.TEXT) != schemas.TEXT
    }
    error_exprs = ", ".join(
        f"if({cast_expr} IS NULL AND {column} IS NOT NULL, "
        f"('{column}' AS name, {column} AS value, _metadata.file_name AS file), NULL)"
        for column, cast_expr in cast_exprs.items()
    )
    columns = {
        column: cast_exprs.get(column, quote(column)) for column in raw_df.columns
    }
    return select_columns(
        raw_df,
        [],
        **columns,
        _misfits=f"CAST(array({error_exprs}) AS array<{_CAST_ERROR_TYPE}>)",
    )


def _raise_on_cast_errors(name: str, table: DataFrame) -> None:
    errors_df = table.select(F.inline("_misfits")).where("name IS NOT NULL")
    column_errors = aggregate(
        errors_df, ["name"], n="count(*)", example="min((value, file))"
    ).collect()
    if column_errors:
        details = "; ".join(
            f"{row.n} in {row.name}, such as {row.example.value!r} in {row.example.file}"
            for row in sorted(column_errors)
        )
        raise InputError(
            f"table {name} has values that don't fit their type: {details}"
        )
