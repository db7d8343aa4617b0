"""Load the runs and catalogues of a project folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.catalogue import Rules, from_entries, load_rules
from standledger.operators.flat import FlatReports
from standledger.operators.star import StarReports
from standledger.operators.star_options import StarOptions
from standledger.session import run_concurrently
from standledger.sources.files import Materializer, keep_nothing, scratch_folder
from standledger.sources.runs import FlatRun, Run, StarRun
from standledger.sources.tables import ParquetFolder

#: The project's default catalogue, and a sentinel name for the built-in catalogue.
LANDSCAPE = "landscape"
BUILT_IN = "<built-in>"

#: Classifier columns that the project's analyses group by.
UNIT = "forest_unit"
ZONE = "eco_zone"
SPECIES = "species"

_LOCATION_TABLES = ("datedimension", "classifiersetdimension", "locationdimension")

#: Source tables for the flux reports of a star run, excluding the location dimensions.
FLUX_TABLES = ("fluxes", "disturbancedimension")

#: Reports that depend on the catalogue and are grouped by state.
INDICATOR_REPORTS = (
    "v_flux_indicators",
    "v_flux_indicator_aggregates",
    "v_stock_change_indicators",
    "v_pool_indicators",
)


class Project:
    """A project folder. Tables named in ``preload`` are opened concurrently, the rest lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.source = ParquetFolder(spark, folder)
        self.star_run = StarRun(self.source)
        self.flat_run = FlatRun(self.source)

    def catalogues(self) -> DataFrame:
        return from_entries(self.source.read("indicator_config"))

    def rules(self, catalogue: str | None = LANDSCAPE) -> Rules:
        """Load a catalogue's rules. ``None`` returns empty rules, for reports that need none."""
        if catalogue is None:
            return Rules()
        if catalogue == BUILT_IN:
            return load_rules(self.spark)
        entries = self.source.read("indicator_config").where(
            F.col("catalogue") == catalogue
        )
        return Rules.of(from_entries(entries))

    def star(
        self,
        *preload: str,
        catalogue: str | None = LANDSCAPE,
        keep: Materializer = keep_nothing,
        **options,
    ) -> StarReports:
        rules = self._open(self.star_run, [*_LOCATION_TABLES, *preload], catalogue)
        return StarReports(self.star_run, rules, StarOptions(**options), keep)

    def flat(
        self,
        *preload: str,
        catalogue: str | None = LANDSCAPE,
        keep: Materializer = keep_nothing,
    ) -> FlatReports:
        return FlatReports(
            self.flat_run, self._open(self.flat_run, list(preload), catalogue), keep
        )

    def target(self, purpose: str) -> str:
        """Return a new folder in the cluster's shared scratch space for a query's output tables."""
        return str(scratch_folder(self.spark, purpose))

    def _open(self, run: Run, table_names: list[str], catalogue: str | None) -> Rules:
        tasks = {
            "tables": lambda: run.open(table_names),
            "rules": lambda: self.rules(catalogue),
        }
        return run_concurrently(self.spark, tasks)["rules"]
