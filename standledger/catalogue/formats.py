"""Convert catalogue tables to and from JSON documents and per-entry rows."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.catalogue.default import get_default_document
from standledger.errors import CatalogueError
from standledger.functions.columns import aggregate, select_columns
from standledger.sources.files import ClusterPath

#: Entry fields for each section, excluding ``name``.
SECTIONS = {
    "pool_collections": ("members",),
    "fluxes": ("change_type", "from_collection", "to_collection"),
    "flux_collections": ("members",),
    "stock_changes": ("terms",),
    "pool_indicators": ("pool_collection",),
}

_FILE_SCHEMA = """
    pool_collections map<string, array<string>>,
    fluxes map<string, struct<source: string, `from`: string, `to`: string>>,
    flux_collections map<string, array<string>>,
    stock_changes map<string, map<string, array<string>>>,
    pool_indicators map<string, string>,
    _unreadable string
"""
_INVALID_JSON_MESSAGE = "is not valid JSON in the five-section shape"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}

# SQL expressions that deserialise an entry's JSON value into its fields.
_DESERIALISE_EXPRS = {
    "pool_collections": "e.value AS members",
    "fluxes": """e.value.source AS change_type,
                 e.value.`from` AS from_collection, e.value.`to` AS to_collection""",
    "flux_collections": "e.value AS members",
    "stock_changes": """flatten(transform(map_entries(e.value), side -> transform(
                            coalesce(side.value, array()),
                            target -> struct(side.key AS sign, target AS collection)))) AS terms""",
    "pool_indicators": "e.value AS pool_collection",
}

# SQL expressions that serialise an entry's fields into its JSON value.
_SERIALISE_EXPRS = {
    "pool_collections": "e.members",
    "fluxes": "(e.change_type AS source, e.from_collection AS `from`, e.to_collection AS `to`)",
    "flux_collections": "e.members",
    "stock_changes": """map_from_entries(transform(
                            array_distinct(array_compact(e.terms.sign)),
                            side -> (side, filter(e.terms, t -> t.sign = side).collection)))""",
    "pool_indicators": "e.pool_collection",
}

# SQL expressions that list an entry's references as (role, target) pairs.
_TARGET_EXPRS = {
    "pool_collections": "transform(e.members, m -> ('member' AS role, m AS target))",
    "fluxes": """array(('source' AS role, e.change_type AS target),
                       ('from' AS role, e.from_collection AS target),
                       ('to' AS role, e.to_collection AS target))""",
    "flux_collections": "transform(e.members, m -> ('member' AS role, m AS target))",
    "stock_changes": "transform(e.terms, t -> (t.sign AS role, t.collection AS target))",
    "pool_indicators": "array(('collection' AS role, e.pool_collection AS target))",
}


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as a catalogue table."""
    return from_document(spark, "default", get_default_document())


def from_document(spark: SparkSession, name: str, document: Mapping) -> DataFrame:
    """Build a catalogue table from a dictionary in the JSON catalogue format."""
    query = "SELECT * FROM VALUES (:name, :text) AS file(catalogue, document)"
    return _from_documents(
        spark.sql(query, args={"name": name, "text": json.dumps(document)})
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON catalogue file. The file only needs to be accessible from the driver."""
    file = ClusterPath(spark, path)
    if not file.exists():
        raise CatalogueError(f"catalogue file {path} doesn't exist")
    try:
        document = json.loads(file.read_text())
    except ValueError as error:
        raise CatalogueError(
            f"catalogue file {path} isn't valid JSON: {error}"
        ) from error
    catalogue_df = from_document(spark, str(path), document)
    try:
        catalogue_df.first()
    except SparkRuntimeException as error:
        raise CatalogueError(
            f"catalogue file {path} {_INVALID_JSON_MESSAGE}"
        ) from error
    return catalogue_df


def read_catalogue_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read every file in a directory as a JSON catalogue, named by its path."""
    files_df = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    return _from_documents(
        select_columns(
            files_df,
            [],
            catalogue="_metadata.file_path",
            document="ltrim('\ufeff', value)",
        )
    )


def from_entries(entries_df: DataFrame) -> DataFrame:
    """Build a catalogue table from rows of ``entry_no, catalogue, section, name`` and fields."""
    section_exprs = {
        section: f"""array_sort(
            collect_list(struct(entry_no, struct(name, {", ".join(fields)}) AS entry))
            FILTER (WHERE section = '{section}')).entry"""
        for section, fields in SECTIONS.items()
    }
    return aggregate(entries_df, ["catalogue"], **section_exprs)


def to_documents(catalogues_df: DataFrame) -> DataFrame:
    """Serialise each catalogue to a JSON string, returning the columns ``catalogue, document``."""
    sections_sql = ", ".join(
        f"map_from_entries(transform({section}, e -> (e.name, {value_expr}))) AS {section}"
        for section, value_expr in _SERIALISE_EXPRS.items()
    )
    return select_columns(
        catalogues_df, ["catalogue"], document=f"to_json(struct({sections_sql}))"
    )


def get_entry_targets(catalogues_df: DataFrame) -> DataFrame:
    """Return one row per entry, with its position in the section and ``(role, target)`` pairs."""
    sections_sql = ", ".join(
        f"""transform({section}, (e, place) -> struct(
                '{section}' AS section, e.name AS name, place + 1 AS position,
                {targets_expr} AS targets))"""
        for section, targets_expr in _TARGET_EXPRS.items()
    )
    return catalogues_df.selectExpr("catalogue", f"inline(concat({sections_sql}))")


def describe(catalogues_df: DataFrame) -> DataFrame:
    """List each entry's references without resolving them. An entry with none keeps one row."""
    targets_expr = "array_distinct(filter(targets, t -> t.role IS NOT NULL AND t.target IS NOT NULL))"
    return get_entry_targets(catalogues_df).selectExpr(
        "catalogue", "section", "name", f"inline_outer({targets_expr})", "position"
    )


def _from_documents(documents_df: DataFrame) -> DataFrame:
    parsed_df = documents_df.select(
        "catalogue",
        F.from_json("document", _FILE_SCHEMA, _STRICT_JSON_OPTIONS).alias("parsed"),
    )
    validated_df = select_columns(
        parsed_df,
        ["catalogue"],
        file=f"""if(parsed IS NULL OR parsed._unreadable IS NOT NULL,
                   raise_error(catalogue || ' {_INVALID_JSON_MESSAGE}'),
                   parsed)""",
    )
    section_exprs = {
        section: f"coalesce(transform({_deduplicate_entries(f'file.{section}')}, "
        f"e -> struct(e.key AS name, {fields_sql})), array())"
        for section, fields_sql in _DESERIALISE_EXPRS.items()
    }
    return select_columns(validated_df, ["catalogue"], **section_exprs)


def _deduplicate_entries(map_expr: str) -> str:
    """Build SQL to deduplicate map entries, keeping each key's first position and last value."""
    return f"""transform(
        array_distinct(map_keys({map_expr})),
        name -> element_at(filter(map_entries({map_expr}), e -> e.key = name), -1))"""
