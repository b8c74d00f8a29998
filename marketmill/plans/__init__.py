"""Batch jobs, one package per domain.

Each package has DataFrame transformations, a ``queries`` module that runs them on a directory of
input tables and, where SQL can express the result, a ``duckdb_sql`` module with reference queries
for the tests.
"""
