"""Batch jobs.

Each job takes a SparkSession and a source and returns a DataFrame. Its logic is defined alongside
it as a DataFrame transformation that can be applied to other tables. Jobs that write data accept an
``output`` folder and default to a scratch directory.

A ``.sql`` file next to a job is a reference implementation in plain DuckDB SQL, not optimized for
scale. The tests compare the results of the two.
"""
