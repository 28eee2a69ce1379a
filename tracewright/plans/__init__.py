"""Trace analyses. Each takes logs as DataFrames and returns a DataFrame.

`sql/` contains DuckDB SQL reference implementations of the exact analyses, which the tests compare against.
"""
