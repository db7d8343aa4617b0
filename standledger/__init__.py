"""Build forest carbon reports from raw landscape simulation output with Spark."""

from standledger.catalogue import Rules, load_rules
from standledger.errors import CatalogueError, InputError, StoreError
from standledger.operators.flat import FlatReports
from standledger.operators.star import StarReports
from standledger.operators.star_options import StarOptions
from standledger.plans.incremental import merge_disturbances, merge_fluxes
from standledger.session import session_builder
from standledger.sources.opening import open_source
from standledger.sources.runs import FlatRun, StarRun
from standledger.sources.store import TableStore

__all__ = [
    "CatalogueError",
    "FlatReports",
    "FlatRun",
    "InputError",
    "Rules",
    "StarOptions",
    "StarReports",
    "StarRun",
    "StoreError",
    "TableStore",
    "load_rules",
    "merge_disturbances",
    "merge_fluxes",
    "open_source",
    "session_builder",
]
