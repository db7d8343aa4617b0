"""Predefined queries over a project folder, each a function of ``(spark, folder)``.

A project folder contains Parquet tables for a baseline run in the star layout, a scenario run in
the flat layout, and the user-defined catalogues in ``indicator_config``. Queries use the
``landscape`` catalogue unless documented otherwise.

``sql/`` contains the reference SQL implementations that the queries are tested against.
"""
