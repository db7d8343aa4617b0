"""Indicator catalogues, which define the pools and transfers aggregated into each reported metric.

A *catalogue table* is a DataFrame with one row per catalogue. The ``catalogue`` column holds its
name, and each of the five sections is an array column of entries in file order.

=====================  =====================================================================
``pool_collections``   ``name``, ``members`` (pool names)
``fluxes``             ``name``, ``change_type``, ``from_collection``, ``to_collection``
``flux_collections``   ``name``, ``members`` (flux names)
``stock_changes``      ``name``, ``terms`` (each a ``sign`` and a flux ``collection``)
``pool_indicators``    ``name``, ``pool_collection``
=====================  =====================================================================
"""

from standledger.catalogue.formats import (
    default_catalogue,
    from_document,
    from_entries,
    read_catalogue,
    read_catalogue_folder,
)
from standledger.catalogue.rules import Rules, load_rules

__all__ = [
    "Rules",
    "default_catalogue",
    "from_document",
    "from_entries",
    "load_rules",
    "read_catalogue",
    "read_catalogue_folder",
]
