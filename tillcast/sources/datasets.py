"""Readers that load job inputs with an explicit schema.

A location is a Parquet file or folder, a versioned table, or a database table given as `jdbc:URL#TABLE`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.functions.dates import in_date_range
from tillcast.operators.daily import deduplicate_days
from tillcast.operators.rows import repartition_by_row_count
from tillcast.schemas import conform_to_schema, require_columns
from tillcast.sources.databases import JDBC_PREFIX, JdbcDatabase
from tillcast.sources.table import Table, is_table


def validate_parquet_schema(
    spark: SparkSession, location: str, schema: StructType
) -> None:
    """Check plain Parquet input for required columns, based on one file's schema. A folder with no files passes."""
    try:
        require_columns(spark.read.parquet(location).columns, schema, location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def open_input_table(spark: SparkSession, location: str, schema: StructType) -> Table:
    """Open a versioned table and check that it has the schema's required columns."""
    table = Table(spark, location)
    require_columns(table.schema.names, schema, location)
    return table


def read_dataset(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a dataset with the given schema. Missing optional columns are read as null."""
    if location.startswith(JDBC_PREFIX):
        url, _, table_name = location.rpartition("#")
        if not url:
            raise ValueError(
                "A database location names its table after '#', as in jdbc:URL#TABLE."
            )
        return JdbcDatabase(spark, url).read(table_name, schema)
    if is_table(spark, location):
        return conform_to_schema(
            open_input_table(spark, location, schema).read(), schema
        )
    validate_parquet_schema(spark, location, schema)
    return spark.read.schema(schema).parquet(location)


def _is_versioned(spark: SparkSession, location: str) -> bool:
    return not location.startswith(JDBC_PREFIX) and is_table(spark, location)


def read_daily_with_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Read all daily rows, repartitioned for deduplication. JDBC inputs skip repartitioning to avoid an extra scan."""
    daily_df = read_dataset(spark, location, schemas.AGGREGATED_SALES_SCHEMA)
    if location.startswith(JDBC_PREFIX):
        return daily_df
    return repartition_by_row_count(
        daily_df, schemas.SERIES_KEY, ["sale_date", "daily_id"]
    )


def read_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read daily sales with one row per store, product and date.

    Tables maintained by the jobs already have unique keys, so they skip the deduplication shuffle.
    """
    if (
        _is_versioned(spark, location)
        and "daily_id" not in Table(spark, location).schema.names
    ):
        return read_dataset(spark, location, schemas.DAILY_SALES_SCHEMA)
    return deduplicate_days(read_daily_with_duplicates(spark, location))


def read_sales(
    spark: SparkSession,
    locations: str | Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read sales transactions from one or more locations, optionally filtered to an inclusive date range."""

    def read_location(location: str) -> DataFrame:
        if not _is_versioned(spark, location):
            return read_dataset(spark, location, schemas.SALES_SCHEMA)
        table = open_input_table(spark, location, schemas.SALES_SCHEMA)
        return conform_to_schema(
            table.read_partitions(table.partitions_between(start_date, end_date)),
            schemas.SALES_SCHEMA,
        )

    sales_df = reduce(
        DataFrame.unionByName,
        map(read_location, [locations] if isinstance(locations, str) else locations),
    )
    return sales_df.filter(in_date_range("sold_at", start_date, end_date))
