"""Access to named tables in a secondary data store: a JDBC database or a folder of versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.schemas import conform_to_schema, require_columns
from tillcast.session import materialize
from tillcast.sources.table import Table

JDBC_PREFIX = "jdbc:"


class FolderDatabase:
    """A database that stores each table in a subfolder of a root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def create(self, table_name: str, schema: StructType) -> None:
        Table.create(self.spark, f"{self.location}/{table_name}", schema)

    def replace(self, table_name: str, df: DataFrame) -> int:
        """Overwrite the table and return its new row count."""
        table = Table(self.spark, f"{self.location}/{table_name}")
        table.replace(df)
        return table.read().count()

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        return conform_to_schema(
            Table(self.spark, f"{self.location}/{table_name}").read(), schema
        )


class JdbcDatabase:
    """A SQL database accessed over JDBC, with concurrent connections capped at `max_connections`."""

    def __init__(self, spark: SparkSession, url: str, max_connections: int = 16):
        self.spark = spark
        self.options = {
            "url": url,
            "numPartitions": max_connections,
            "preferTimestampNTZ": True,
        }

    def _reader(self, table_name: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            dbtable=table_name, fetchsize=10_000, **self.options
        )

    def _writer(self, table_name: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            dbtable=table_name, batchsize=1_000, **self.options
        )

    def create(self, table_name: str, schema: StructType) -> None:
        self._writer(table_name, conform_to_schema(self.spark.range(0), schema)).mode(
            "ignore"
        ).save()

    def replace(self, table_name: str, df: DataFrame) -> int:
        """Truncate and reload the table, preserving its definition, and return its new row count.

        A task that is lost just after its transaction commits is retried and inserts duplicate rows.
        JDBC cannot prevent that, so row counts are reconciled and a mismatch fails the job for a rerun.
        """
        df = materialize(df)
        self._writer(table_name, df).option("truncate", True).mode("overwrite").save()
        source_count = df.count()
        target_count = self._reader(table_name).load().count()
        if target_count != source_count:
            raise RuntimeError(
                f"{table_name} holds {target_count} rows after {source_count} were copied. Run the copy again."
            )
        return target_count

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        """Read the table in parallel, range-partitioned on the schema's first ID column present in the table."""
        table_df = self._reader(table_name).load()
        require_columns(table_df.columns, schema, f"The database table {table_name}")
        partition_column = next(
            (
                name
                for name in schema.names
                if name.endswith("_id") and name in table_df.columns
            ),
            None,
        )
        min_id, max_id = (
            table_df.agg(F.min(partition_column), F.max(partition_column)).first()
            if partition_column
            else (None, None)
        )
        if min_id == max_id:
            return conform_to_schema(table_df, schema)
        reader = self._reader(table_name).options(
            partitionColumn=partition_column, lowerBound=min_id, upperBound=max_id
        )
        return conform_to_schema(reader.load(), schema)


def open_database(spark: SparkSession, location: str) -> FolderDatabase | JdbcDatabase:
    return (
        JdbcDatabase(spark, location)
        if location.startswith(JDBC_PREFIX)
        else FolderDatabase(spark, location)
    )
