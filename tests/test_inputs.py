"""Tests for input schema validation: jobs reject inputs missing a required column before writing any output."""

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    create_arrow_table,
    day,
    make_sale,
    make_daily_series,
    values,
    write_rows,
)
from tillcast.plans import inputs
from tillcast.schemas import DAILY_SALES_SCHEMA, SALES_SCHEMA
from tillcast.sources.datasets import read_daily_sales
from tillcast.sources.table import Table
from tillcast.streaming.totals import stream_daily_sales


def write_misnamed_sales(path):
    pq.write_table(
        create_arrow_table([make_sale(day(0), 5)], SALES_SCHEMA).rename_columns(
            {"sold_at": "timestamp"}
        ),
        path,
    )
    return str(path)


def test_missing_optional_columns_read_as_null(spark, tmp_path):
    input_path = write_rows(
        tmp_path / "narrow.parquet", make_daily_series([7]), DAILY_SALES_SCHEMA[:4]
    )
    assert values(
        read_daily_sales(spark, input_path), "total_quantity", "avg_price"
    ) == [(7, None)]
