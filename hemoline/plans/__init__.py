"""Analyses, grouped by subject area.

Each is a function from DataFrames to a DataFrame. A matching ``<name>_query(spark, data_dir)``
runs it on a directory of tables, and ``sql/<name>.sql`` contains the equivalent SQL query.
"""
