"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A companion module ``x_sql`` provides DuckDB SQL reference implementations of module ``x`` for the tests.
"""
