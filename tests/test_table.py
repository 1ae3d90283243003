"""Tests for versioned Parquet tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.samples import day, create_df, make_daily_series, values, write_rows
from tillcast.schemas import DAILY_SALES_SCHEMA, DAILY_WITH_FEATURES_SCHEMA, DAY_KEY
from tillcast.sources.changes import find_compaction_start
from tillcast.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one row in each of January, February and March."""
    sales_table = Table.create(
        spark, str(tmp_path), DAILY_SALES_SCHEMA, dated_by="sale_date"
    )
    sales_table.append(
        create_df(spark, make_daily_series([1, 2, 3], offsets=[0, 31, 60]))
    )
    return sales_table


def get_quantities(df):
    return [quantity for _, quantity in values(df, "sale_date", "total_quantity")]


def test_opening_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path))


def test_create_preserves_existing_table(spark, tmp_path, table):
    assert get_quantities(
        Table.create(spark, str(tmp_path), DAILY_SALES_SCHEMA).read()
    ) == [1, 2, 3]


def test_create_rejects_location_with_plain_parquet(spark, tmp_path):
    parquet_path = write_rows(
        tmp_path / "part-0.parquet", make_daily_series([1]), DAILY_SALES_SCHEMA
    )
    for location in (str(tmp_path), parquet_path):
        with pytest.raises(FileExistsError, match="holds other files"):
            Table.create(spark, location, DAILY_SALES_SCHEMA)


def test_small_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("tillcast.sources.changes.MOST_FOLDERS", 3)
    for offset in range(1, 6):
        table.append(
            create_df(spark, make_daily_series([10 * offset], offsets=[offset]))
        )
        assert len(table.read(last=day(30)).inputFiles()) <= 3
    assert get_quantities(table.read()) == [1, 10, 20, 30, 40, 50, 2, 3]


def test_compaction_bounds_write_amplification():
    dir_sizes, rows_rewritten = [], 0
    for _ in range(100_000):
        if len(dir_sizes) >= 16 and (start := find_compaction_start(dir_sizes)) < len(
            dir_sizes
        ):
            dir_sizes[start:] = [sum(dir_sizes[start:])]
            rows_rewritten += dir_sizes[-1]
        dir_sizes.append(1)
        assert len(dir_sizes) <= 18
    assert rows_rewritten < 12 * 100_000


def test_date_range_prunes_partitions(table):
    february_df = table.read(day(31), day(59))
    assert get_quantities(february_df) == [2]
    assert len(february_df.inputFiles()) == 1
    assert get_quantities(table.read(first=day(32))) == [3]
    assert table.partitions_between(day(40), day(41)) == ["2024-02-01"]
    assert get_quantities(table.read(last=day(31))) == [1, 2]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(
        create_df(spark, make_daily_series([20, 21], offsets=[31, 32])), DAY_KEY
    )
    assert get_quantities(table.read()) == [1, 20, 21, 3]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_only_new_keys_are_appended(spark, table):
    for _ in range(2):
        table.append_new_rows(
            create_df(spark, make_daily_series([20, 21], offsets=[31, 32])), DAY_KEY
        )
    assert get_quantities(table.read()) == [1, 2, 21, 3]


def test_added_columns_are_null_in_existing_rows(spark, table):
    files_before = table.read().inputFiles()
    assert table.add_columns(DAILY_WITH_FEATURES_SCHEMA) == [
        "lag_1",
        "lag_7",
        "rolling_mean_7",
    ]
    assert table.add_columns(DAILY_WITH_FEATURES_SCHEMA) == []
    assert table.read().inputFiles() == files_before
    table.append(
        create_df(spark, make_daily_series([4], offsets=[61])).withColumn(
            "lag_1", lit(3)
        )
    )
    assert values(table.read(), "total_quantity", "lag_1") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path, table):
    failing_df = table.read().withColumn(
        "promo_flag", expr("if(total_quantity = 3, raise_error('lost'), 0)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"done": True})
    reopened = Table(spark, str(tmp_path))
    assert get_quantities(reopened.read()) == [1, 2, 3]
    assert reopened.notes == {}


def test_concurrent_write_conflict_fails_second_writer(spark, tmp_path, table):
    second_writer = Table(spark, str(tmp_path))
    table.append(create_df(spark, make_daily_series([4], offsets=[61])))
    with pytest.raises(FileExistsError, match="Another writer"):
        second_writer.append(create_df(spark, make_daily_series([5], offsets=[62])))
    assert get_quantities(Table(spark, str(tmp_path)).read()) == [1, 2, 3, 4]


def test_replace_preserves_reader_snapshot_and_superseded_files(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, make_daily_series([9])))
    assert get_quantities(snapshot_df) == [1, 2, 3]
    assert get_quantities(table.read()) == [9]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [True]


def test_opens_latest_version_after_each_commit(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), DAILY_SALES_SCHEMA[:1])
    for version, column in enumerate(DAILY_WITH_FEATURES_SCHEMA[1:], 2):
        table.add_columns([column])
        assert Table(spark, str(tmp_path)).version == version
