"""Predefined queries over a directory containing the retail chain's tables as `NAME.parquet`.

Each query takes a SparkSession and that directory, uses the default settings, and returns a DataFrame. Queries
that run a job write its outputs to a new path in the cluster's shared directory. Each module has a companion
`*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
