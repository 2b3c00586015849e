"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a temporary directory that exists for the
lifetime of the application. Each module has a companion ``*_sql.py`` with the equivalent DuckDB SQL.
"""
