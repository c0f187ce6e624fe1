"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Each ``<area>_sql`` module contains the DuckDB reference SQL that the tests use to validate the ``<area>`` queries.
"""
