"""Tests for decoding and publishing POS messages. All payloads are synthetic, and malformed ones are intentional."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql
from tests.samples import values
from tillcast.plans import inputs, streams
from tillcast.schemas import MESSAGES_SCHEMA, SALES_SCHEMA
from tillcast.sources.table import Table

VALID_FIELDS = {
    "product_id": "7",
    "store_id": "11",
    "quantity": "4",
    "price": "21.2",
    "timestamp": '"2015-08-05T17:51:52.315739"',
}

JSON_TOKENS = [
    *[
        "0",
        "-0",
        "-3",
        "007",
        "+1",
        "1.0",
        "1e2",
        "1.",
        ".5",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" + "0" * 40,
    ],
    *[
        "1.005",
        "-1.005",
        "2.675",
        "1.00499999999999999999999",
        "1005e-3",
        "1E-9",
        "12345678.9",
        "1e999",
        "1e-999",
    ],
    *["99999999.99", "99999999.994", "99999999.995", "100000000", "NaN", "Infinity"],
    *['"1"', '" 1"', '"1.5"', '""', '"a\\"b"', '"\\\\"', '"\\x"', '"\t"', "'1'"],
    *["true", "null", "[1]", '{"a": 1, "a": 2}'],
    *[
        "[1,,2]",
        '{"a" 1}',
        '"2015-08-05T17:51:52"',
        '"2015-08-05T00:00:00.1"',
        '"\\u0032015-08-05T17:51:52"',
    ],
    *[
        '"2015-08-05T17:51:52.1234567"',
        '"2015-08-05 17:51:52"',
        '"2015-08-05T17:51:52Z"',
        '"2015-08-05"',
    ],
    *[
        '"2015-02-29T10:00:00"',
        '"2016-02-29T10:00:00"',
        '"2015-08-05T24:00:00"',
        '"2015-06-30T23:59:60"',
    ],
    *[
        '"0000-01-01T00:00:00"',
        '"0001-01-01T00:00:00"',
        '"9999-12-31T23:59:59.999999"',
        '"1582-10-10T00:00:00"',
    ],
    *[
        '" 2015-08-05T17:51:52"',
        '"2015-08-05T17:51:52\\n"',
        '"2015-08-05T17:51:52."',
        '"２015-08-05T17:51:52"',
    ],
]


def make_payload(*extra_fields: tuple[str, str], **overrides: str) -> str:
    return (
        "{"
        + ", ".join(
            f'"{name}": {token}'
            for name, token in [*(VALID_FIELDS | overrides).items(), *extra_fields]
        )
        + "}"
    )


def reference_decode_payload(payload: str | None) -> tuple | str:
    """Decode a payload with Python's JSON parser and return the sale tuple or the rejection reason."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    product_id, store_id, quantity, price, timestamp = fields = [
        body.get(name) for name in VALID_FIELDS
    ]
    if None in fields:
        return "missing_field"
    for value, bits in [(product_id, 63), (store_id, 63), (quantity, 31)]:
        if type(value) is not int or not -(2**bits) <= value < 2**bits:
            return "bad_value"
    if type(price) not in (int, Decimal) or Decimal(price).copy_abs() >= Decimal(
        "99999999.995"
    ):
        return "bad_value"
    if not (
        isinstance(timestamp, str)
        and re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", timestamp, re.ASCII
        )
    ):
        return "bad_value"
    try:
        sold_at = datetime.fromisoformat(timestamp)
    except ValueError:
        return "bad_value"
    return (
        product_id,
        store_id,
        quantity,
        Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP),
        sold_at,
    )


@st.composite
def edited_payloads(draw):
    extra_field = st.tuples(
        st.sampled_from([*VALID_FIELDS, "x"]), st.sampled_from(JSON_TOKENS)
    )
    payload = make_payload(*draw(st.lists(extra_field, max_size=2)))
    for _ in range(draw(st.integers(0, 2))):
        offset = draw(st.integers(0, len(payload)))
        payload = (
            payload[:offset]
            + draw(st.text('{}[]",:\\ -.0159e', max_size=2))
            + payload[offset + draw(st.integers(0, 2)) :]
        )
    return payload


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_published_messages_decode_to_source_sales(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    published_df = streams.publish_transactions(spark, data_dir)
    assert_matches_sql(
        published_df.drop("payload"),
        f"SELECT {', '.join(SALES_SCHEMA.names)} FROM pos_transactions",
        data_dir,
    )
    for payload, *sale in published_df.collect():
        assert list(json.loads(payload)) == list(VALID_FIELDS)
        assert reference_decode_payload(payload) == tuple(sale)
