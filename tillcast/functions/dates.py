"""Column expressions for date ranges and forecast horizons."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, date_add, lit, sequence, transform

# Length in days of each forecast horizon period. These are not calendar weeks and months.
HORIZON_PERIOD_DAYS = {"week": 7, "month": 30}


def in_date_range(
    column: str, start_date: date | None, end_date: date | None
) -> Column:
    """Build an inclusive date range predicate for a date or timestamp column. Either bound may be None.

    The column is compared without a cast, so the predicate is pushed down to the Parquet or JDBC scan.
    """
    if start_date and end_date and start_date > end_date:
        raise ValueError(
            f"The date range starts on {start_date}, after its end on {end_date}."
        )
    condition = lit(True)
    if start_date:
        condition &= col(column) >= start_date
    if end_date and end_date < date.max:
        condition &= col(column) < end_date + timedelta(days=1)
    return condition


def horizon_period(horizon_day: Column, period: str) -> Column:
    """Return the 'week' or 'month' number of a forecast horizon day. Days and periods are 1-based."""
    return ceil(horizon_day / HORIZON_PERIOD_DAYS[period]).cast("int")


def validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1 day, not {horizon}.")


def date_sequence(start_date: Column, horizon: int) -> Column:
    """Return an array of `horizon` consecutive dates beginning at `start_date`."""
    validate_horizon(horizon)
    return transform(
        sequence(lit(0), lit(horizon - 1)), lambda offset: date_add(start_date, offset)
    )
