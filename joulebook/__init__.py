"""A Spark data warehouse and reports on the relationship between energy and education by country.

The library consists of DataFrame transformations and jobs that write tables.
Each has a matching ``run_*(spark, data_dir)`` entry point that applies it to a directory of Parquet tables.
"""
