"""Tests for payload validation and parsing. All payloads, including the corrupt ones, are synthetic."""

import itertools
import json
import math
import random
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedstats.functions.json_text import replace_json_number
from feedstats.operators.messages import parse_messages
from feedstats.operators.requests import normalise_params
from feedstats.schemas import FEED_FIELDS, NUMBER
from tests.checks import rows_of

_PARSED_COLUMNS = ("reason", "number", "time_text", "hash_text", "found_by")
_RATE_PAYLOAD = '{"rate": 7000.5, "timestamp": "t"}'

EXPECTED_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    " ": "malformed_json",
    _RATE_PAYLOAD[:-1]: "malformed_json",
    _RATE_PAYLOAD + "}": "malformed_json",
    _RATE_PAYLOAD + " x": "malformed_json",
    _RATE_PAYLOAD + ",1": "malformed_json",
    _RATE_PAYLOAD + "]": "malformed_json",
    _RATE_PAYLOAD + _RATE_PAYLOAD: "malformed_json",
    _RATE_PAYLOAD + "\n" + _RATE_PAYLOAD: "malformed_json",
    "﻿" + _RATE_PAYLOAD: "malformed_json",
    _RATE_PAYLOAD.replace('"', "'"): "malformed_json",
    '{"rate": 1, "timestamp": "t",}': "malformed_json",
    '{"rate": 1 "timestamp": "t"}': "malformed_json",
    '{"rate": NaN, "timestamp": "t"}': "malformed_json",
    '{"rate": 01, "timestamp": "t"}': "malformed_json",
    '{"rate": 1., "timestamp": "t"}': "malformed_json",
    '{"rate": 1, "timestamp": "a\nb"}': "malformed_json",
    '}\n1\n"t\n\n': "malformed_json",
    "null": "not_object",
    "7": "not_object",
    json.dumps(_RATE_PAYLOAD): "not_object",
    f"[{_RATE_PAYLOAD}]": "not_object",
    "{}": "missing_key",
    '{"rate": null}': "missing_key",
    '{"RATE": 1, "timestamp": "t"}': "missing_key",
    '{"inner": {"rate": 1}, "timestamp": "t"}': "missing_key",
    '{"rate": 1, "timestamp": "t", "rate": null}': "null_numeric",
    '{"rate": null, "timestamp": 5}': "null_numeric",
    '{"rate": 1, "timestamp": "t", "rate": "1"}': "type_mismatch",
    '{"rate": 1, "timestamp": "t", "timestamp": 1}': "type_mismatch",
    '{"rate": "NaN", "timestamp": "t"}': "type_mismatch",
    '{"rate": true, "timestamp": "t"}': "type_mismatch",
    '{"rate": 1e400, "timestamp": "t"}': "type_mismatch",
    f'{{"rate": 1{"0" * 400}, "timestamp": "t"}}': "type_mismatch",
    '{"rate": 7000, "timestamp": null}': None,
    '{"rate": "x", "timestamp": "", "rate": -1E-2}': None,
    '{"r\\u0061te": 1, "timestamp": "rate"}': None,
    f" \n{_RATE_PAYLOAD}\r\n": None,
    _RATE_PAYLOAD[:-1] + ', "more": 1' * 5_000 + "}": None,
    _RATE_PAYLOAD[:-1] + f', "long": "{"x" * 200_000}"}}': None,
}


def parse_in_spark(spark, messages, *columns):
    feeds, payloads = zip(*messages)
    raw_table = pa.table(
        {
            "seq": range(len(feeds)),
            "feed": feeds,
            "msg_value": pa.array(payloads, pa.string()),
        }
    )
    return [
        row[1:]
        for row in rows_of(
            parse_messages(spark.createDataFrame(raw_table).repartition(2)),
            "seq",
            *columns,
        )
    ]


def parse_in_python(feed, payload):
    """Parse and validate a payload with Python's json module, as a reference for the Spark parser."""

    def reject(reason):
        return reason, None, None, None, None

    fields = FEED_FIELDS[feed]
    if not (payload or "").strip(" \t\r\n"):
        return reject("empty")
    try:
        parsed = json.loads(payload, parse_int=float, parse_constant=int)
    except ValueError:
        return reject("malformed_json")
    if not isinstance(parsed, dict):
        return reject("not_object")
    if any(field.required and field.key not in parsed for field in fields):
        return reject("missing_key")
    column_values = {field.column: parsed.get(field.key) for field in fields}
    number = column_values.pop("number")
    if number is None:
        return reject("null_numeric")
    is_finite = isinstance(number, float) and math.isfinite(number)
    if not is_finite or not all(
        isinstance(value, str | None) for value in column_values.values()
    ):
        return reject("type_mismatch")
    return None, number, *map(column_values.get, _PARSED_COLUMNS[2:])


def assert_matches_python_parser(spark, messages):
    actual = parse_in_spark(spark, messages, *_PARSED_COLUMNS)
    assert [
        (message, row)
        for message, row in zip(messages, actual)
        if row != parse_in_python(*message)
    ] == []


def test_payloads_get_expected_rejection_reasons(spark):
    actual = parse_in_spark(
        spark, [("rate", payload) for payload in EXPECTED_REASONS], "reason"
    )
    assert {
        payload: reason for payload, (reason,) in zip(EXPECTED_REASONS, actual)
    } == EXPECTED_REASONS


def test_validation_is_independent_of_whitespace_and_field_count(spark):
    nested_json = "[" * 1_100 + "{}" + "]" * 1_100
    edge_cases = (
        f'"rate": 0.{"3" * 1_200}',
        f'"rate": 0.{"0" * 1_200}25e1201',
        f'"rate": -1{"0" * 1_200}',
        f'"rate": 0{"1" * 1_200}',
        f'"other": 1{"0" * 1_200}',
        f'"{"k" * 55_000}": 1',
        f'"{"k" * 55_000}\\x": 1',
        f'"deep": {nested_json}',
        f'"deep": [{nested_json}, "]", {nested_json}]',
        f'"timestamp": {nested_json}',
        f'"deep": {nested_json.replace("{}", "1,")}',
        f'"deep": {nested_json.replace("{}]", "{}}")}',
        f'"deep": {nested_json[1:]}',
        f'"deep": {nested_json[:-700]}',
        '"deep": ' + '{"a":' * 3_000 + "1" + "}" * 3_000,
    )
    payloads = [
        padding
        + '{"rate": 1, "timestamp": "t", '
        + "".join(f'"k{n}": 1, ' for n in range(extra_field_count))
        + edge_case
        + "}"
        for edge_case, extra_field_count, padding in itertools.product(
            edge_cases, (0, 13, 14), ("", " ")
        )
    ]
    assert_matches_python_parser(spark, [("rate", payload) for payload in payloads])


def test_negative_zero_is_normalised_regardless_of_whitespace(spark):
    actual = parse_in_spark(
        spark,
        [
            ("rate", padding + '{"rate": -0.0, "timestamp": "t"}')
            for padding in ("", " ")
        ],
        "number",
    )
    assert [repr(number) for (number,) in actual] == ["0.0", "0.0"]


def test_json_number_is_replaced_in_place_without_adding_keys(spark):
    templates = (
        '{"n":%s}',
        '{"in": {"n": 1}, "\\u006e" :\n %s , "s": "\\"n\\": 3"}',
        '{"n": "x", "n": %s, "l": ["n", 4]}',
    )
    input_df = spark.createDataFrame(
        pa.table({"text": [template % "-0e5" for template in templates]})
    )
    assert rows_of(
        input_df.select(replace_json_number("text", "n", lit(2.5)))
    ) == sorted((template % "2.5",) for template in templates)


def test_null_differs_from_quoted_null_and_last_duplicate_key_wins(spark):
    literals = ("null", '"null"', '""', '"a"', "true", "nul", "nullx", "NULL")
    payloads = (
        f'{{"rate": 1, "timestamp": {first}, "{key}": {second}}}'
        for first, key, second in itertools.product(
            literals, ("timestamp", "rate", "other"), literals
        )
    )
    assert_matches_python_parser(spark, [("rate", payload) for payload in payloads])


def test_event_time_is_parsed_only_from_valid_utc_timestamps(spark):
    invalid_values = (
        "2023-02-29T00:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T09:30:60Z",
        "0000-01-01T00:00:00Z",
        None,
    )
    invalid_formats = (
        "2024-03-01T09:30:00",
        "2024-03-01T09:30:00.0Z",
        "2024-03-01T09:30:00Z\n",
        "2024-3-01T09:30:00Z",
    )
    timestamps = (
        "2024-02-29T23:59:59Z",
        "2024-03-10T02:30:00Z",
        *invalid_values,
        *invalid_formats,
    )
    actual = parse_in_spark(
        spark,
        [
            ("rate", json.dumps({"rate": 1, "timestamp": timestamp}))
            for timestamp in timestamps
        ],
        "event_time",
    )
    assert [event_time for (event_time,) in actual] == [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        *[None] * 9,
    ]


def test_fuzzed_payloads_match_python_parser(spark):
    rng = random.Random(1)
    messages = []
    for _ in range(20_000):
        feed, fields = rng.choice(list(FEED_FIELDS.items()))
        members = [
            f'"{f.key}": '
            + (rng.choice(("0", "-10.5", "2e3")) if f.kind == NUMBER else '"a"')
            for f in fields
        ]
        members += rng.sample([*members, '"other": 1', '"": ""'], rng.randrange(3))
        payload = "{" + ", ".join(rng.sample(members, len(members))) + "}"
        for _ in range(rng.randrange(3)):
            index = rng.choice(
                [
                    n
                    for n, character in enumerate(payload + " ")
                    if not character.isalpha()
                ]
            )
            mutation = rng.choice(("", *'"\\{}[],: \n\t\x00\x7f -+.0e1é'))
            payload = payload[:index] + mutation + payload[index + rng.randrange(2) :]
        messages.append((feed, payload))
    assert_matches_python_parser(spark, messages)


@st.composite
def generated_messages(draw):
    feed = draw(st.sampled_from(list(FEED_FIELDS)))
    numbers = st.floats() | st.integers()
    json_values = st.recursive(
        st.none() | st.booleans() | numbers | st.text(), st.lists, max_leaves=3
    )
    members = {
        field.key: draw(numbers if field.kind == NUMBER else st.text())
        for field in FEED_FIELDS[feed]
    }
    members |= draw(
        st.dictionaries(
            st.sampled_from(list(members)) | st.text(), json_values, max_size=1
        )
    )
    return feed, json.dumps(members, ensure_ascii=draw(st.booleans()))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(generated_messages(), min_size=20, max_size=40))
def test_generated_json_objects_match_python_parser(spark, messages):
    assert_matches_python_parser(spark, messages)


def test_normalise_params_stringifies_values_and_uses_defaults_for_non_objects(spark):
    params = [
        '{"n": 12345678901234567890, "x": 0.0000001, "on": true, "no": null, "s": "1\\"2"}',
        "{}",
        "[1]",
        None,
    ]
    requests_df = spark.createDataFrame(pa.table({"id": range(4), "params": params}))
    actual = (
        normalise_params(requests_df, {"refresh": "false"})
        .orderBy("id")
        .select("options", "defaulted")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (
            {
                "n": "12345678901234567890",
                "x": "0.0000001",
                "on": "true",
                "no": None,
                "s": '1"2',
            },
            False,
        ),
        ({}, False),
        ({"refresh": "false"}, True),
        ({"refresh": "false"}, True),
    ]
