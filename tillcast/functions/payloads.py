"""JSON encoding and decoding of sale payloads, executed in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillcast.schemas import SALES_SCHEMA

# Fields of a point-of-sale message, in the same order as the corresponding sales columns.
PAYLOAD_FIELDS = ("product_id", "store_id", "quantity", "price", "timestamp")
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_INTEGER_PATTERN = r"-?+(?:0|[1-9]\d*+)"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_VALUE_PATTERNS = (
    _INTEGER_PATTERN,
    _INTEGER_PATTERN,
    _INTEGER_PATTERN,
    _INTEGER_PATTERN + r"(?:\.\d{1,9}+)?+",
    f'"{_TIMESTAMP_PATTERN}"',
)
_FAST_PATH_PATTERN = (
    r"\A\{"
    + ", ?+".join(
        f'"{name}": ?+{value}' for name, value in zip(PAYLOAD_FIELDS, _VALUE_PATTERNS)
    )
    + r"}\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Spark's JSON parser is limited to 1,000 digits, 1,000 nesting levels and 50,000-character field names.
_JSON_PARSER_LIMIT = 900
_MAX_COLLAPSE_DEPTH = 10_000

_ESCAPE_PATTERN = r"""\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
_SHORT_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f\[\]{{}}]|{_ESCAPE_PATTERN}){{0,64}}+"'
_NEXT_OTHER_STRING_PATTERN = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN})*+)"(?:[^"\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+"'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SCALAR_PATTERN = rf"{_WHITESPACE_PATTERN}(?:{_SHORT_STRING_PATTERN}|{_INTEGER_PATTERN}(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null){_WHITESPACE_PATTERN}"
_MEMBER_PATTERN = f"{_WHITESPACE_PATTERN}{_SHORT_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_SCALAR_PATTERN}"
_SCALARS, _MEMBERS = (
    f"(?:{part}(?:,{part})*+|{_WHITESPACE_PATTERN})"
    for part in (_SCALAR_PATTERN, _MEMBER_PATTERN)
)
_INNERMOST_CONTAINER_PATTERN = (
    rf"(?<=[:,\[]){_WHITESPACE_PATTERN}(?:\[{_SCALARS}]|\{{{_MEMBERS}}})"
)


def encode_sale_payload() -> Column:
    """Serialize a sales row as single-line JSON, preserving microsecond precision."""
    fields = struct(*PAYLOAD_FIELDS[:-1], col("sold_at").alias("timestamp"))
    return to_json(fields, {"timestampNTZFormat": TIME_FORMAT})


def decode_payload(payload: Column) -> Column:
    """Decode a payload into a struct of the five sales columns (null where invalid) and a `fault` code.

    `fault` is 'malformed' unless the payload is exactly one JSON object, and 'missing_field' if a field
    is absent or null. Nearly all payloads contain only the five fields in the standard order. These take a
    fast path that splits on delimiters, which is several times faster than JSON parsing.
    """
    parsed = transform(array(_truncate_to_parser_limits(payload)), _decode_json)[0]
    return when(
        payload.rlike(_FAST_PATH_PATTERN), _decode_fast_path(payload)
    ).otherwise(parsed)


def _truncate_to_parser_limits(payload: Column) -> Column:
    """Truncate oversized extra fields to fit the JSON parser's limits. Malformed payloads remain malformed.

    Strings that cannot be a sale field are replaced with "~" and digit runs are truncated to 300 digits. While
    nesting may exceed the limit, the innermost arrays and objects are replaced with `true`.
    """
    strings_replaced = regexp_replace(payload, _NEXT_OTHER_STRING_PATTERN, '$1"~"')
    truncated = regexp_replace(
        strings_replaced, rf"(\d{{{_JSON_PARSER_LIMIT // 3}}})\d++", "$1"
    )

    def collapse_level(acc: Column, _: Column) -> Column:
        collapsed = array(
            regexp_replace(acc[0], _INNERMOST_CONTAINER_PATTERN, "true"), acc[0]
        )
        return when(acc[0] != acc[1], collapsed).otherwise(acc)

    def collapse_nesting(text: Column) -> Column:
        levels = least(
            regexp_count(text, lit(r"[\[{]")) - _JSON_PARSER_LIMIT,
            lit(_MAX_COLLAPSE_DEPTH),
        )
        return aggregate(
            array_repeat(lit(0), levels), array(text, lit("")), collapse_level
        )[0]

    return when(
        octet_length(payload) > _JSON_PARSER_LIMIT,
        transform(array(truncated), collapse_nesting)[0],
    ).otherwise(payload)


def _build_sale_struct(values: list[Column], fault: Column) -> Column:
    columns = [
        value.try_cast(field.dataType.simpleString()).alias(field.name)
        for value, field in zip(values, SALES_SCHEMA)
    ]
    return struct(*columns, fault.alias("fault"))


def _decode_fast_path(payload: Column) -> Column:
    numbers = [
        substring_index(substring_index(payload, ",", position), ":", -1)
        for position in (1, 2, 3, 4)
    ]
    timestamp = substring_index(substring_index(payload, '"', -2), '"', 1)
    return _build_sale_struct([*numbers, timestamp], lit(None))


def _decode_json(payload: Column) -> Column:
    """Strictly decode any payload. `from_json` alone would ignore trailing text and coerce "1.5" to 1.5.

    To distinguish strings from numbers, a space is inserted after every double quote: JSON ignores it between
    tokens, but every string now starts with one and no number does. To detect trailing text, the payload is
    wrapped in an array with a sentinel holding its hash, which is only the second element if nothing else
    follows the object.
    """
    sentinel = xxhash64(payload).cast("string")
    spaced_payload = replace(payload, lit('"'), lit('" '))
    envelope = concat(
        lit('{"pair":['), spaced_payload, lit(',{" timestamp":'), sentinel, lit("}]}")
    )
    fields_ddl = ", ".join(f"` {name}`: string" for name in PAYLOAD_FIELDS)
    parsed = from_json(
        envelope,
        f"pair array<struct<{fields_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def decode(result: Column) -> Column:
        body = get(result["pair"], 0)
        is_single_object = (
            result["broken"].isNull()
            & body.isNotNull()
            & (get(result["pair"], 1)[" timestamp"] == sentinel)
        )
        *numbers, timestamp = raw_values = [body[f" {name}"] for name in PAYLOAD_FIELDS]
        *integers, price = [when(~text.startswith(" "), text) for text in numbers]
        values = [
            *integers,
            _parse_exact_price(price, payload),
            when(timestamp.rlike(rf"\A {_TIMESTAMP_PATTERN}\z"), timestamp),
        ]
        fault = when(
            size(array_compact(array(*raw_values))) < len(raw_values), "missing_field"
        )
        return when(is_single_object, _build_sale_struct(values, fault)).otherwise(
            _build_sale_struct([lit(None)] * 5, lit("malformed"))
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(array(parsed), decode)[0]


def _parse_exact_price(price_text: Column, payload: Column) -> Column:
    """Parse the price, re-reading it as a decimal if it needs rounding, since `price_text` went through a double."""
    approximate = price_text.try_cast("decimal(12,2)")
    exact = when(
        approximate.isNotNull(), from_json(payload, "price decimal(13,2)")["price"]
    )
    return when(price_text.rlike(r"\A-?\d+(\.\d\d?)?\z"), approximate).otherwise(exact)
