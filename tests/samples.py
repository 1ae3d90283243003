"""Builders for small test tables. All rows are synthetic, and malformed rows are intentional."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.models.demand_model import TENSOR_SHAPES
from tillcast.plans.inputs import TABLES
from tillcast.schemas import DAILY_SALES_SCHEMA

MONDAY = date(2024, 1, 1)
HUGE_ID = 2**62


def day(offset: int, start: date = MONDAY) -> date:
    return start + timedelta(days=offset)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = DAILY_SALES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assign_ids(rows: Iterable[dict], id_column: str) -> list[dict]:
    """Return the rows with increasing, non-consecutive IDs in `id_column`."""
    return [{**row, id_column: 3 * i + 1} for i, row in enumerate(rows)]


def make_daily_series(
    quantities: Sequence[int | None],
    store_id: int = 1,
    product_id: int = 1,
    start: date = MONDAY,
    offsets: Sequence[int] | None = None,
    price: str | None = "2.00",
) -> list[dict]:
    """Build daily rows for one store and product, on consecutive days unless `offsets` from `start` are given."""
    unit_price = price and Decimal(price)
    return [
        {
            "store_id": store_id,
            "product_id": product_id,
            "sale_date": day(offset, start),
            "total_quantity": quantity,
            "total_revenue": (
                None if quantity is None or price is None else quantity * unit_price
            ),
            "avg_price": unit_price,
        }
        for offset, quantity in zip(
            offsets or range(len(quantities)), quantities, strict=True
        )
    ]


def make_sale(
    sold_on: date,
    quantity: int,
    store_id: int = 1,
    product_id: int = 1,
    price: str = "2.00",
) -> dict:
    sold_at = (
        sold_on
        if isinstance(sold_on, datetime)
        else datetime.combine(sold_on, time(12))
    )
    return {
        "product_id": product_id,
        "store_id": store_id,
        "quantity": quantity,
        "price": Decimal(price),
        "sold_at": sold_at,
    }


def make_message(sale: dict, days_late: int = 0) -> dict:
    fields = {name: sale[name] for name in ("product_id", "store_id", "quantity")}
    payload = json.dumps(
        {
            **fields,
            "price": float(sale["price"]),
            "timestamp": sale["sold_at"].isoformat(),
        }
    )
    return {
        "received_at": sale["sold_at"] + timedelta(days=days_late),
        "payload": payload,
    }


def make_model_rows(seed: int = 5) -> list[dict]:
    """Build tensor rows for an untrained model, with weights large enough that every input affects the output."""
    rng = np.random.default_rng(seed)
    tensors = {
        name: rng.uniform(-0.3, 0.3, shape) for name, shape in TENSOR_SHAPES.items()
    }
    tensors["x_mean"], tensors["y_mean"] = np.array(
        [20, 20, 20, 20, 5, 3, 0.3, 6]
    ), np.array([8.0])
    tensors["x_scale"], tensors["y_scale"] = np.array(
        [12, 12, 12, 9, 3, 2, 0.5, 3]
    ), np.array([30.0])
    return [
        {
            "tensor_name": name,
            "dims": list(tensor.shape),
            "weights": tensor.ravel().tolist(),
        }
        for name, tensor in tensors.items()
    ]


def _make_edge_case_days(rng: random.Random) -> list[dict]:
    end_date = date(2015, 8, 4)

    def make_recent_series(
        quantities: list[int | None], store_id: int, product_id: int, **options
    ) -> list[dict]:
        return make_daily_series(
            quantities,
            store_id,
            product_id,
            day(1 - len(quantities), end_date),
            **options,
        )

    def sample_quantities(count: int) -> list[int]:
        return [
            rng.choice([rng.randint(0, 40)] * 12 + [-3, 0, 230]) for _ in range(count)
        ]

    rows = [
        row
        for count in (1, 2, 13, 14, 20, 21, 22, 23)
        for row in make_recent_series(sample_quantities(count), 2, count)
    ]
    rows += make_recent_series(sample_quantities(300), 1, 1, price="3.49")
    rows += make_daily_series(
        sample_quantities(70),
        1,
        2,
        date(2015, 3, 1),
        sorted(rng.sample(range(157), 70)),
        "9.99",
    )
    rows += make_daily_series(
        sample_quantities(9),
        1,
        3,
        date(2013, 1, 1),
        [0, 1, 90, 200, 400, 401, 700, 850, 945],
    )
    rows += make_recent_series(
        [*sample_quantities(30), None, *sample_quantities(21)], 3, 1
    ) + make_recent_series([*sample_quantities(30), None, *sample_quantities(20)], 3, 2)
    rows += make_recent_series(
        sample_quantities(40), 3, 3, price=None
    ) + make_recent_series([5, -5] * 5 + [None] * 8, 3, 4)
    rows += make_recent_series([*sample_quantities(20), 4, -4, 3, -3, 0, -2, 2], 3, 5)
    rows += (
        make_recent_series([7] * 25, 4, 1)
        + make_recent_series([-6], 5, 1)
        + make_recent_series([None] * 3, 6, 1)
    )
    rows += make_recent_series(sample_quantities(24), HUGE_ID, -5) + make_recent_series(
        sample_quantities(3), -7, HUGE_ID
    )
    rows += [
        {**row, "promo_flag": 1, "day_of_week": 9, "total_revenue": None}
        for row in make_recent_series(sample_quantities(30), 8, 8)
    ]
    rows = [
        row
        for row in rows
        if not (row["sale_date"] == date(2015, 8, 1) and row["product_id"] in (2, 13))
    ]
    duplicates = [
        {**row, "total_quantity": rng.choice([row["total_quantity"], 17])}
        for row in rng.sample(rows, 25)
    ]
    duplicates += [
        {**rows[200], "total_quantity": quantity} for quantity in range(300)
    ] + [{**rows[150], "total_quantity": None}]
    return assign_ids(rows + duplicates, "daily_id")


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    series_keys = [(1, 1)] * 8 + [
        (1, 2),
        (1, 3),
        (2, 13),
        (3, 4),
        (4, 1),
        (6, 1),
        (8, 8),
        (9, 1),
        (HUGE_ID, -5),
    ]
    sales = [
        make_sale(
            day(rng.randrange(35), date(2015, 8, 1)),
            rng.randint(-2, 30),
            *rng.choice(series_keys),
            price,
        )
        for price in rng.choices(["0.00", "0.99", "1.01", "12.35"], k=700)
    ]
    day_boundaries = [
        datetime(2015, 8, 1),
        datetime(2015, 8, 1, 23, 59, 59, 999_999),
        datetime(2015, 8, 2),
    ]
    sales += [
        make_sale(sold_at, 3, *key)
        for sold_at in day_boundaries
        for key in [(1, 2), (1, 3), (2, 13)]
    ] + sales[:5]
    return [
        *sales,
        make_sale(date(2015, 8, 9), 4, 10, 1),
        make_sale(date(2015, 8, 9), -4, 10, 1, "1.00"),
    ]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = [
        f"{store_id},{day(offset, date(2015, 6, 1))},{offset % 7 + 1},{rng.choice([*range(90, 120), 0, 900])},"
        f"{rng.randrange(9)},{int(offset % 7 < 6)},{offset % 2},"
        for store_id, num_days in [(1, 45), (2, 19), (3, 5), (4, 1)]
        for offset in range(num_days)
    ]
    lines += [
        *[
            None,
            "",
            "1,2015-06-01,1",
            "Store,Date,DayOfWeek,Sales,Customers,Open,Promo,Remark",
        ],
        *[
            "1,2015-06-02,2,50,5,0,0,closed after all",
            "1,2015-06-07,7,101,8,1,0,open after all",
        ],
        *[
            '"5", "2015-06-01" ,+1,0050,-4,1,0,"a, ""b"""',
            f"{HUGE_ID},2015-06-01,1,2147483647,1,1,1",
        ],
        *[
            "6,2015-02-29,1,5,1,1,0,",
            "6,2015-6-1,1,5,1,1,0,",
            "6,2015-06-01,1,2147483648,1,1,0,",
        ],
        *[
            "6,2015-06-01,1,5.0,1,1,0,",
            '6,2015-06-01,1,"5,1,1,0,',
            '6,2015-06-01,1," 5",1,1,0,',
        ],
        *[
            "7,2015-06-01,1,5,1,2,0,",
            "7,2015-06-02,2,1,200,1,0,two\n7,2015-06-03,3,5,1,1,0,lines",
        ],
    ]
    return assign_ids(({"line_text": line} for line in lines), "line_id")


def _make_edge_case_forecasts(rng: random.Random) -> list[dict]:
    base_date = date(2015, 6, 1)
    runs = [
        (1, 1, base_date, 90),
        (1, 1, base_date, 40),
        (1, 1, day(9, base_date), 7),
        (1, 2, base_date, 90),
        (3, 4, day(44, base_date), 20),
    ]
    rows = [
        {
            "store_id": store_id,
            "product_id": product_id,
            "last_actual_date": origin,
            "predicted_date": day(days_ahead, origin),
            "predicted_demand": rng.choice(
                [Decimal(rng.randint(-200, 4000)) / 100] * 9 + [None, Decimal(0)]
            ),
            "created_at": rng.choice([datetime(2015, 6, 2, 1, 2, 3, 4), None]),
        }
        for store_id, product_id, origin, horizon in runs
        for days_ahead in range(horizon + 1)
    ]
    rows += [
        {**rows[5], "last_actual_date": None},
        {**rows[9], "predicted_demand": None},
    ]
    return assign_ids(rows, "forecast_id")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with nulls, duplicates, ties, gaps, short and constant series, extreme IDs and a hot key."""
    rng = random.Random(11)
    sales = _make_edge_case_sales(rng)
    invalid_payloads = [
        None,
        "",
        "[]",
        "{}",
        '{"product_id": 1',
        make_message(sales[0])["payload"].replace("1", '"1"', 1),
    ]
    messages = [
        make_message(sale, rng.choice([0, 0, 0, -1, 3]))
        for sale in sales
        if sale["sold_at"].day <= 4
    ]
    messages += [
        {"received_at": datetime(2015, 8, 5), "payload": payload}
        for payload in invalid_payloads
    ]
    scores = [
        None,
        "0",
        "2",
        "-2",
        "3",
        "-3",
        "3.0001",
        "-3.0001",
        "2.0005",
        "-2.0005",
        "9.5",
        "9.5",
    ]
    anomalies = [
        {
            "store_id": rng.choice([1, 1, 1, *range(2, 14)]),
            "product_id": rng.choice([7, 1234, -5]),
            "anomaly_flag": rng.choice([True, True, True, False, None]),
            "z_score": score and Decimal(score),
            "detected_at": rng.choice([datetime(2015, 8, 1, 2, 0, 0, 417_263), None]),
        }
        for score in scores * 8
    ]
    requested_keys = (
        [(1, 1)] * 20
        + [(2, count) for count in (1, 13, 14, 20, 21)]
        + [(3, 2), (3, 3), (77, 77), (5, 1)]
    )
    requests = [(i % 3, *key) for i, key in enumerate(requested_keys)]
    requests += [(8, 1, 1), (8, 0, 1), (9, 1, None), (9, 88, 1)]
    unscored_anomaly = {"store_id": 50, "product_id": 1, "anomaly_flag": True}
    profile = {
        "store_id": 1,
        "store_name": ' Straße, "Nord" ',
        "store_format": None,
        "district": "",
        "floor_area": 90,
    }
    return {
        "aggregated_sales": _make_edge_case_days(rng),
        "pos_transactions": sales,
        "pos_messages": assign_ids(messages, "message_id"),
        "store_day_lines": _make_edge_case_lines(rng),
        "store_profiles": [
            *[{**profile, "store_id": store_id} for store_id in (1, 1, None, 99)],
            {"store_id": 2},
        ],
        "saved_forecasts": _make_edge_case_forecasts(rng),
        "saved_anomalies": assign_ids([*anomalies, unscored_anomaly], "anomaly_id"),
        "forecast_requests": assign_ids(
            (
                dict(zip(("batch_id", "store_id", "product_id"), request))
                for request in requests
            ),
            "request_id",
        ),
        "demand_model": make_model_rows(),
    }
