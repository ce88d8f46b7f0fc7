"""Queries over the stored tables. Each takes (spark, data_dir) and returns a DataFrame.

Each ``*_sql`` module holds the DuckDB reference queries used to test its sibling module.
"""
