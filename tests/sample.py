"""A synthetic landscape of six locations, small enough to calculate every report by hand.

Pine grows on locations 2 and 3 in 2001. In 2002 a fire converts location 2 to cropland
(location 4), and insects disturb location 3 (now 5) without producing any carbon flux.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from standledger import FlatRun, Rules, StarRun
from standledger.catalogue import from_document
from standledger.sources import schemas
from standledger.sources.tables import DataFrameSource

CATALOGUE = {
    "pool_collections": {
        "Air": ["Atmosphere"],
        "Live": ["SoftwoodMerch"],
        "Eco": ["SoftwoodMerch", "MediumSoil", "SoftwoodMerch"],
        "Gas": ["CO2"],
        "Wood": ["Products"],
    },
    "fluxes": {
        "Growth": {"source": "Annual Process", "from": "Air", "to": "Live"},
        "Emit": {"source": "Combined", "from": "Eco", "to": "Gas"},
        "Harvest": {"source": "Disturbance", "from": "Any", "to": "Wood"},
    },
    "flux_collections": {"In": ["Growth"], "Out": ["Emit", "Harvest"]},
    "stock_changes": {"Net": {"+": ["In"], "-": ["Out"]}},
    "pool_indicators": {"Total": "Eco"},
}

AIR, MERCH, SOIL, CO2, PRODUCTS = range(1, 6)

STAR_ROWS = {
    "datedimension": [(0, 0), (1, 2001), (2, 2002), (3, 2003)],
    "landclassdimension": [(1, "FL"), (2, "CL")],
    "ageclassdimension": [(1, 20, -1), (2, 0, 19), (3, -1, -1)],
    "pooldimension": [
        (AIR, "Atmosphere"),
        (MERCH, "SoftwoodMerch"),
        (SOIL, "MediumSoil"),
        (CO2, "CO2"),
        (PRODUCTS, "Products"),
    ],
    "disturbancetypedimension": [(1, 1, "Fire"), (2, 2, "Insect")],
    "errordimension": [(1, "growth", "no curve"), (2, "decay", "unused")],
    "classifiersetdimension": [(1, 1, "Pine"), (2, 1, None), (3, 2, "Pine")],
    "locationdimension": [
        (1, 1, 0, 1, 1, 10.0),
        (2, 1, 1, 1, 1, 6.0),
        (3, 3, 1, 1, 1, 4.0),
        (4, 2, 2, 2, 2, 8.0),
        (5, 1, 2, 1, 1, 2.0),
        (6, 2, 3, 2, 3, 10.0),
    ],
    "disturbancedimension": [(1, 4, 2, 1, 8.0), (2, 5, 3, 2, 2.0)],
    "fluxes": [
        (2, 1, None, AIR, MERCH, 12.0),
        (3, 1, None, AIR, MERCH, 8.0),
        (2, 1, None, SOIL, CO2, 5.0),
        (4, 1, 1, MERCH, CO2, 16.0),
        (4, 2, 1, MERCH, PRODUCTS, 24.0),
        (5, 1, None, AIR, MERCH, -3.0),
    ],
    "pools": [
        (1, MERCH, 100.0),
        (2, MERCH, 72.0),
        (3, MERCH, 48.0),
        (4, MERCH, 56.0),
        (2, SOIL, 30.0),
    ],
    "agearea": [
        (1, 1, 10.0),
        (2, 1, 6.0),
        (3, 1, 4.0),
        (4, 2, 8.0),
        (5, 1, 2.0),
        (6, 3, 10.0),
    ],
    "locationerrordimension": [(2, 1), (3, 1)],
}

# State tuples: (year, species, land class, age range).
SPINUP = (0, "Pine", "FL", "20+")
GROWN = (2001, "Pine", "FL", "20+")
BURNT = (2002, None, "CL", "0-19")
DIEBACK = (2002, "Pine", "FL", "20+")
CROPLAND = (2003, None, "CL", "N/A")

# Change tuples: previous species, land class and age range, then disturbance type and code.
ANNUAL = (None, None, None, None, None)
FIRE = ("Pine", "FL", "20+", "Fire", 1)
INSECT = ("Pine", "FL", "20+", "Insect", 2)

FLAT_ROWS = {
    "raw_ages": [
        (*SPINUP, 10.0),
        (*GROWN, 6.0),
        (*GROWN, 4.0),
        (*BURNT, 8.0),
        (*DIEBACK, 2.0),
        (*CROPLAND, 10.0),
    ],
    "raw_pools": [
        (*SPINUP, "SoftwoodMerch", 100.0),
        (*GROWN, "SoftwoodMerch", 72.0),
        (*GROWN, "SoftwoodMerch", 48.0),
        (*BURNT, "SoftwoodMerch", 56.0),
        (*GROWN, "MediumSoil", 30.0),
    ],
    "raw_fluxes": [
        (*GROWN, *ANNUAL, "Atmosphere", "SoftwoodMerch", 12.0),
        (*GROWN, *ANNUAL, "Atmosphere", "SoftwoodMerch", 8.0),
        (*GROWN, *ANNUAL, "MediumSoil", "CO2", 5.0),
        (*BURNT, *FIRE, "SoftwoodMerch", "CO2", 16.0),
        (*BURNT, *FIRE, "SoftwoodMerch", "Products", 24.0),
        (*DIEBACK, *ANNUAL, "Atmosphere", "SoftwoodMerch", -3.0),
    ],
    "raw_disturbances": [(*BURNT, *FIRE, 8.0), (*DIEBACK, *INSECT, 2.0)],
    "raw_errors": [
        (2001, "Pine", "growth", "no curve", 10.0),
        (None, None, "decay", "unused", None),
    ],
}


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows: list[tuple] | DataFrame) -> DataFrame:
    """Create a DataFrame with the named table's schema, or return a given DataFrame unchanged."""
    if isinstance(rows, DataFrame):
        return rows
    if name == "classifiersetdimension":
        return frame(spark, "id bigint, jobid bigint, species string", rows)
    is_star = name in schemas.STAR_TABLES
    schema = (
        schemas.star_schema(name) if is_star else schemas.flat_schema(name, ["species"])
    )
    return frame(spark, schema, rows)


def star_tables(spark: SparkSession, **overrides) -> dict[str, DataFrame]:
    """Build the star tables. Each keyword overrides a table's rows; ``None`` omits the table."""
    return _tables(spark, STAR_ROWS | overrides)


def flat_tables(spark: SparkSession, **overrides) -> dict[str, DataFrame]:
    return _tables(spark, FLAT_ROWS | overrides)


def star_run(spark: SparkSession, **overrides) -> StarRun:
    return StarRun(DataFrameSource(spark, star_tables(spark, **overrides)))


def flat_run(spark: SparkSession, **overrides) -> FlatRun:
    return FlatRun(DataFrameSource(spark, flat_tables(spark, **overrides)))


def rules(spark: SparkSession, **sections) -> Rules:
    """Build rules from the sample catalogue. Each keyword overrides a catalogue section."""
    return Rules.of(from_document(spark, "sample", CATALOGUE | sections))


def _tables(spark: SparkSession, rows: dict) -> dict[str, DataFrame]:
    return {
        name: table(spark, name, rows[name]) for name in rows if rows[name] is not None
    }


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


def stop(*arguments: object, **options: object) -> None:
    raise Stopped
