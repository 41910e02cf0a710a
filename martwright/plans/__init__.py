"""Jobs for each dataset, built from the operators.

Each dataset has a ``queries`` module whose functions take ``(spark, data_dir)`` and run one job
on a directory of Parquet tables, writing any output to a scratch warehouse. Queries that can be
expressed in SQL have a DuckDB equivalent in ``sql/<query>.sql`` next to the module.
"""
