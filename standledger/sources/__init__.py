"""Read simulation runs from Parquet, CSV, catalogs and databases, and store reports."""
