"""Predefined queries. Each takes a Spark session, the input table location and optionally a ``ReportConfig``.

Queries that can be expressed in SQL have a ``<QUERY>_SQL`` constant holding a DuckDB reference
implementation for the default configuration. These are deliberately naive, using ``OR`` joins,
``NOT IN`` and windows over entire groups. Spark never runs them; the tests compare each query's
output with its reference SQL.
"""
