"""Batch jobs.

Each job is a function that takes a SparkSession and ``inputs`` (see ``riskward.sources.tables``) and returns a
DataFrame. Jobs that write output also take an ``out_dir``, which defaults to a new directory in shared storage.
The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
