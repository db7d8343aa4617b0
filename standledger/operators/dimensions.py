"""Dimension lookups that resolve the ids of a star-schema run to labels.

Only dimensions fixed by the model get a broadcast hint, subject to a size check. Classifier sets,
locations and events grow with the landscape, so Spark chooses their join strategies from measured
sizes. Known hot keys are salted before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, join_on, select_columns, quote
from standledger.functions.labels import CAUSE_COLUMNS, age_range, previous_columns
from standledger.functions.salting import SALT_COLUMN, find_hot_keys, salted
from standledger.sources.files import is_broadcastable
from standledger.sources.runs import BATCH_COLUMN, StarRun, get_batch_keys

_AGE_BOUND_COLUMNS = ("age_class_start", "age_class_end")
_HOT_KEY_MIN_EVENTS = 500


def dimension(run: StarRun, table: str, key: str, /, **columns: str) -> DataFrame:
    """Prepare a fixed dimension for lookup, selecting its id as ``key`` plus the SQL ``columns``."""
    return select_columns(
        run.fixed_dimension(table), get_batch_keys(run[table]), **{key: "id"}, **columns
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on an id. If both sides are batched, ids only match within a batch."""
    batch_keys = get_batch_keys(rows, table)
    return (
        join_on(rows, table, batch_keys, how, ids=[key])
        if batch_keys
        else rows.join(table, key, how)
    )


def lookup_location(
    run: StarRun,
    rows: DataFrame,
    table: DataFrame,
    key: str = "locationdimid",
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup``, but for event-level rows that may be skewed by location.

    A large fire is recorded patch by patch at a single location. Such hot keys are detected from
    the events and salted, unless all events would fit in a single task anyway.
    Ids reused across batches are counted separately.
    """
    if is_broadcastable(run["disturbancedimension"]):
        return lookup(rows, table, key, how)
    batch_keys = get_batch_keys(rows, table)
    key_template = f"xxhash64({BATCH_COLUMN}, {{}})" if batch_keys else "{}"
    location_keys_sql = ", ".join(
        map(key_template.format, ["locationdimid", "previouslocationdimid"])
    )
    hot_keys = find_hot_keys(
        run["disturbancedimension"],
        f"explode(array({location_keys_sql}))",
        _HOT_KEY_MIN_EVENTS,
    )
    salted_dfs = salted(
        rows, table, key_template.format(key), hot_keys, deal_by="disturbancedimid"
    )
    return join_on(*salted_dfs, batch_keys, how, ids=[key, SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def lookup_event(fluxes: DataFrame, events: DataFrame, how: str = "left") -> DataFrame:
    """Join event columns to each flux row. By default, rows without an event get nulls.

    Most fluxes are annual, and joining on their null event id would send them all to one task. They
    are partitioned by location id instead, and the join condition prevents them from matching.
    """
    conditions = [
        "coalesce(disturbancedimid, locationdimid) = _event",
        "disturbancedimid IS NOT NULL",
    ]
    renames = {"disturbancedimid": "_event"}
    if get_batch_keys(fluxes, events):
        renames[BATCH_COLUMN] = "_event_batch"
        conditions.append(f"{BATCH_COLUMN} <=> _event_batch")
    joined = fluxes.join(
        events.withColumnsRenamed(renames), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*renames.values())


def enrich_locations(run: StarRun, how: str = "inner") -> DataFrame:
    """Return each location with its classifiers, year, land class, age bounds and own ``area``.

    With ``how="left"``, locations with unmatched foreign keys are retained, and ``_set_known`` is
    null for those without a classifier set.
    """
    classifier_sets = run["classifiersetdimension"]
    age_columns = dict(zip(_AGE_BOUND_COLUMNS, ("startage", "endage")))
    dimensions = {
        "datedimid": dimension(run, "datedimension", "datedimid", year="year"),
        "landclassdimid": dimension(
            run, "landclassdimension", "landclassdimid", unfccc_land_class="name"
        ),
        "ageclassdimid": dimension(
            run, "ageclassdimension", "ageclassdimid", **age_columns
        ),
        "classifiersetdimid": select_columns(
            classifier_sets,
            [*run.scope, *run.classifiers],
            classifiersetdimid="id",
            _set_known="true",
        ),
    }
    table = run["locationdimension"]
    locations = select_columns(
        table, [*get_batch_keys(table), *dimensions, "area"], locationdimid="id"
    )
    for key, dimension_df in dimensions.items():
        locations = lookup(locations, dimension_df, key, how)
    return locations


def get_valid_locations(run: StarRun) -> DataFrame:
    """Return the locations usable in reports, with their state, age bounds and own ``area``.

    A location is *valid* if its four foreign keys match and its year, land class and age bounds
    are non-null. Null classifier values are allowed.
    """
    required_columns = ["year", "unfccc_land_class", *_AGE_BOUND_COLUMNS]
    valid_locations = enrich_locations(run).where(
        " AND ".join(f"{c} IS NOT NULL" for c in required_columns)
    )
    return select_columns(
        valid_locations,
        [*run.scope, "locationdimid", *run.classifiers, *required_columns, "area"],
        age_range=age_range(*_AGE_BOUND_COLUMNS),
    )


def compute_stand_areas(run: StarRun, locations: DataFrame) -> DataFrame:
    """Sum area by stand: the locations sharing classifiers, year, land class and age bounds."""
    return aggregate(locations, _stand_keys(run), area="sum(area)")


def with_stand_area(
    run: StarRun, locations: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Replace ``area`` with the stand's area in ``locations``, or in the labelled ``rows`` if given.

    Aggregates and joins back, because a window would process a large stand in a single task.
    """
    rows, how = (locations, "inner") if rows is None else (rows, "left")
    return join_on(
        rows.drop("area"), compute_stand_areas(run, locations), _stand_keys(run), how
    )


def states(run: StarRun, locations: DataFrame) -> DataFrame:
    """Return the state of each location, keyed by ``locationdimid``."""
    return select_columns(locations, [*run.scope, "locationdimid", *run.state])


def with_previous_state(
    run: StarRun, events: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the labels of each event's previous location as ``_previous`` columns."""
    labels = [name for name in run.state if name != "year"]
    previous_exprs = dict(zip(previous_columns(labels), map(quote, labels)))
    previous_states = select_columns(
        locations, run.scope, previouslocationdimid="locationdimid", **previous_exprs
    )
    return lookup_location(run, events, previous_states, "previouslocationdimid", how)


def sum_area_by_location(run: StarRun) -> DataFrame:
    """Sum simulated ``area`` by location id. A row's own age class is only checked for existence."""
    age_classes = dimension(run, "ageclassdimension", "ageclassdimid")
    valid_age_areas = lookup(run["agearea"], age_classes, "ageclassdimid", "left_semi")
    return sum_by_ids(valid_age_areas, ["locationdimid"], area="sum(area)")


def events(run: StarRun, how: str = "inner") -> DataFrame:
    """Return disturbances with their type code and name; ``how="left"`` retains unmatched ones."""
    table = run["disturbancedimension"]
    columns = ["locationdimid", "previouslocationdimid", "disturbancetypedimid", "area"]
    disturbance_types = dimension(
        run,
        "disturbancetypedimension",
        "disturbancetypedimid",
        disturbance_code="disturbancetype",
        disturbance_type="disturbancetypename",
    )
    disturbances = select_columns(
        table, [*get_batch_keys(table), *columns], disturbancedimid="id"
    )
    return lookup(disturbances, disturbance_types, "disturbancetypedimid", how)


def get_event_causes(run: StarRun) -> DataFrame:
    """Return the code and type of each disturbance, keyed by ``disturbancedimid``."""
    events_df = events(run)
    return select_columns(
        events_df, [*get_batch_keys(events_df), "disturbancedimid", *CAUSE_COLUMNS]
    )


def with_pool_names(run: StarRun, fluxes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``from_pool`` and ``to_pool`` by looking up the source and destination pool ids."""
    for key, name in (("poolsrcdimid", "from_pool"), ("pooldstdimid", "to_pool")):
        pool_names = dimension(run, "pooldimension", key, **{name: "poolname"})
        fluxes = lookup(fluxes, pool_names, key, how)
    return fluxes


def sum_by_ids(facts: DataFrame, ids: list[str], /, **measures: str) -> DataFrame:
    """Pre-aggregate facts by ``ids`` ahead of a join, which reduces hot keys before any shuffle."""
    return aggregate(facts, [*get_batch_keys(facts), *ids], **measures)


def _stand_keys(run: StarRun) -> list[str]:
    return [
        *run.scope,
        *run.classifiers,
        "year",
        "unfccc_land_class",
        *_AGE_BOUND_COLUMNS,
    ]
