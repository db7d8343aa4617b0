"""Schema definitions and validation for input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from standledger.errors import InputError
from standledger.functions.columns import quote
from standledger.functions.labels import PREVIOUS_SUFFIX, previous_columns

Columns = Mapping[str, DataType]

ID = LongType()
INT = IntegerType()
TEXT = StringType()
AMOUNT = DoubleType()

#: Star schema dimensions whose size depends on the model, not on the landscape.
FIXED_DIMENSIONS: dict[str, Columns] = {
    "datedimension": {"id": ID, "year": INT},
    "landclassdimension": {"id": ID, "name": TEXT},
    "ageclassdimension": {"id": ID, "startage": INT, "endage": INT},
    "pooldimension": {"id": ID, "poolname": TEXT},
    "disturbancetypedimension": {
        "id": ID,
        "disturbancetype": INT,
        "disturbancetypename": TEXT,
    },
    "errordimension": {"id": ID, "module": TEXT, "error": TEXT},
}

STAR_TABLES: dict[str, Columns] = {
    **FIXED_DIMENSIONS,
    "classifiersetdimension": {"id": ID},
    "locationdimension": {
        "id": ID,
        "classifiersetdimid": ID,
        "datedimid": ID,
        "landclassdimid": ID,
        "ageclassdimid": ID,
        "area": AMOUNT,
    },
    "disturbancedimension": {
        "id": ID,
        "locationdimid": ID,
        "previouslocationdimid": ID,
        "disturbancetypedimid": ID,
        "area": AMOUNT,
    },
    "fluxes": {
        "locationdimid": ID,
        "moduleinfodimid": ID,
        "disturbancedimid": ID,
        "poolsrcdimid": ID,
        "pooldstdimid": ID,
        "fluxvalue": AMOUNT,
    },
    "pools": {"locationdimid": ID, "poolid": ID, "poolvalue": AMOUNT},
    "agearea": {"locationdimid": ID, "ageclassdimid": ID, "area": AMOUNT},
    "locationerrordimension": {"locationdimid": ID, "errordimid": ID},
}

_STATE_COLUMNS = {"year": INT, "unfccc_land_class": TEXT, "age_range": TEXT}
_CHANGE_COLUMNS = {
    "age_range_previous": TEXT,
    "disturbance_type": TEXT,
    "disturbance_code": INT,
}

#: Core columns of the flat tables. Each table also has the run's classifier columns.
FLAT_TABLES: dict[str, Columns] = {
    "raw_ages": {**_STATE_COLUMNS, "area": AMOUNT},
    "raw_pools": {**_STATE_COLUMNS, "pool": TEXT, "pool_tc": AMOUNT},
    "raw_fluxes": {
        **_STATE_COLUMNS,
        **_CHANGE_COLUMNS,
        "from_pool": TEXT,
        "to_pool": TEXT,
        "flux_tc": AMOUNT,
    },
    "raw_disturbances": {**_STATE_COLUMNS, **_CHANGE_COLUMNS, "area": AMOUNT},
    "raw_errors": {"year": INT, "module": TEXT, "error": TEXT, "area": AMOUNT},
}

#: Key and report column names that cannot be used as classifier names.
RESERVED_NAMES = frozenset("""
    locationdimid previouslocationdimid classifiersetdimid datedimid landclassdimid ageclassdimid
    disturbancedimid disturbancetypedimid moduleinfodimid errordimid poolid poolsrcdimid
    pooldstdimid indicator indicator_id flux_indicator_id flux_indicator_collection_id year
    land_class unfccc_land_class age_range age_class_start age_class_end pre_dist_age_range
    post_dist_age_range disturbance_code disturbance_type module error pool from_pool to_pool
    area flux_tc pool_tc dist_area dist_carbon dist_carbon_per_ha
    """.split())

_ACCEPTED_TYPES = {
    ID: IntegralType,
    INT: IntegralType,
    TEXT: StringType,
    AMOUNT: NumericType,
}


def amount_column(core_columns: Columns) -> str:
    """Return the name of a table's measure column (carbon or area)."""
    return next(name for name, dtype in core_columns.items() if dtype == AMOUNT)


def star_schema(table: str) -> StructType:
    """Return the declared schema of a star table, for reading files without schema inference."""
    return _to_struct_type(STAR_TABLES[table])


def flat_schema(table: str, classifiers: Sequence[str]) -> StructType:
    """Return the declared schema of a flat table or ``raw_areas`` for the given classifiers."""
    if table == "raw_areas":
        source_schemas = [
            flat_schema(name, classifiers)
            for name in ("raw_disturbances", "raw_errors")
        ]
        return _to_struct_type(
            {"source_table": TEXT}
            | {f.name: f.dataType for s in source_schemas for f in s}
        )
    columns = {"year": INT, **dict.fromkeys(classifiers, TEXT)}
    for name, dtype in FLAT_TABLES[table].items():
        if name == "age_range_previous":
            columns |= dict.fromkeys(
                previous_columns([*classifiers, "unfccc_land_class"]), TEXT
            )
        columns[name] = dtype
    return _to_struct_type(columns)


def require_columns(table: str, df: DataFrame, required_columns: Iterable[str]) -> None:
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in actual_columns]
    if missing:
        raise InputError(f"table {table} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    table: str, df: DataFrame, core_columns: Columns, keep_decimals: bool = False
) -> DataFrame:
    """Validate a table's core columns and conform them to their declared names and types.

    Names are matched case-insensitively. Other columns and the column order are preserved.
    """
    require_columns(table, df, core_columns)
    declared_columns = {
        name.lower(): (name, dtype) for name, dtype in core_columns.items()
    }
    cast_exprs = {}
    for field in df.schema:
        if field.name.lower() not in declared_columns:
            continue
        name, dtype = declared_columns[field.name.lower()]
        if not _is_compatible_type(field.dataType, dtype):
            raise InputError(
                f"column {table}.{field.name} is {field.dataType.simpleString()}, "
                f"but must be {dtype.simpleString()}"
            )
        if (
            keep_decimals
            and dtype == AMOUNT
            and isinstance(field.dataType, DecimalType)
        ):
            dtype = field.dataType
        if (name, dtype) != (field.name, field.dataType):
            cast_expr = f"CAST({quote(field.name)} AS {dtype.simpleString()})"
            cast_exprs[field.name] = f"{cast_expr} AS {quote(name)}"
    if not cast_exprs:
        return df
    return df.selectExpr(*(cast_exprs.get(name, quote(name)) for name in df.columns))


def age_classifiers(columns: Sequence[str]) -> list[str]:
    """Return the non-core columns of ``raw_ages``. Core names are matched case-sensitively."""
    return [name for name in columns if name not in FLAT_TABLES["raw_ages"]]


def flat_classifiers(columns: Sequence[str]) -> list[str]:
    """Return the columns of a flat table, excluding core and previous-state columns."""
    core_names = {name for table in FLAT_TABLES.values() for name in table}
    return [
        c
        for c in columns
        if c.lower() not in core_names and not c.lower().endswith(PREVIOUS_SUFFIX)
    ]


def validate_classifier_names(
    classifiers: Sequence[str], *extra_reserved: str
) -> list[str]:
    """Return the classifiers, raising ``InputError`` if any would collide with a reserved name."""
    labels = [*classifiers, "unfccc_land_class", "age_range"]
    reserved = {
        *RESERVED_NAMES,
        *extra_reserved,
        *(name.lower() + PREVIOUS_SUFFIX for name in labels),
    }
    conflicts = [
        name for name in classifiers if name.lower() in reserved or name.startswith("_")
    ]
    if conflicts:
        raise InputError(
            f"rename the classifier(s) {', '.join(conflicts)}: reports need the name"
        )
    return list(classifiers)


def _to_struct_type(columns: Columns) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and declared in (ID, INT):
        return actual.scale == 0
    return isinstance(actual, (_ACCEPTED_TYPES[declared], NullType))
