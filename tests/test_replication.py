"""Tests for replication to directory and JDBC targets. Uses Spark's embedded Derby, so no server is needed."""

import logging
import uuid

import pytest

from tests.comparing import assert_matches_sql
from tests.samples import day, values
from tillcast.plans import anomalies, inputs
from tillcast.plans.anomalies_sql import STRONGEST_ANOMALIES
from tillcast.plans.daily_sql import REPLICA_DAILY_TABLE
from tillcast.schemas import AGGREGATED_SALES_SCHEMA, SALES_SCHEMA
from tillcast.sources.databases import open_database
from tillcast.sources.datasets import read_daily_sales, read_dataset


def make_derby_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "jdbc"])
def target(request, tmp_path):
    return str(tmp_path) if request.param == "folder" else make_derby_url()


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_replicates_top_anomalies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    replica_df = anomalies.replicate_top_anomalies(spark, data_dir)
    assert_matches_sql(replica_df.drop("detected_at"), STRONGEST_ANOMALIES, data_dir)


def test_reads_jdbc_table_in_parallel(spark, awkward_dir):
    url = make_derby_url()
    open_database(spark, url).replace(
        "sales", inputs.read(spark, awkward_dir, "aggregated_sales")
    )
    assert (
        read_dataset(
            spark, f"{url}#sales", AGGREGATED_SALES_SCHEMA
        ).rdd.getNumPartitions()
        > 1
    )
    assert values(read_daily_sales(spark, f"{url}#sales")) == values(
        inputs.daily(spark, awkward_dir)
    )
    columns = '"store_id" AS "product_id", "product_id" AS "store_id", "sale_date", "total_quantity"'
    renamed_df = read_dataset(
        spark, f"{url}#(SELECT {columns} FROM sales) renamed", AGGREGATED_SALES_SCHEMA
    )
    assert values(renamed_df, "product_id") == values(
        inputs.read(spark, awkward_dir, "aggregated_sales"), "store_id"
    )
    with pytest.raises(ValueError, match="lacks the columns quantity"):
        read_dataset(spark, f"{url}#sales", SALES_SCHEMA)
    with pytest.raises(ValueError, match="names its table"):
        read_daily_sales(spark, url)
