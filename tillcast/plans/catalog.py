"""Registry of built-in queries, looked up by name."""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from tillcast.plans import (
    anomalies,
    daily,
    features,
    forecasts,
    history,
    inventory,
    reports,
    streams,
    training,
)

QUERIES = {
    name: query
    for module in (
        history,
        daily,
        features,
        anomalies,
        forecasts,
        training,
        inventory,
        reports,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return a listing of each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run the named query on `data_dir`. Write Parquet to `output` if given, otherwise show the first rows."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query named {name}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
