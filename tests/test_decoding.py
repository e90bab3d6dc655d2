"""Tests for JSON, timestamp and envelope decoding. Payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.odd_shop import make_topic_messages, write_tables
from tests.support import (
    create_df,
    create_messages_df,
    collect_records,
    fetch_sql_records,
    collect_sorted_tuples,
)
from wakeline.functions.json import get_field
from wakeline.functions.times import parse_time
from wakeline.operators.decode import (
    LENIENT,
    JsonFormat,
    validate_messages,
    decode,
    parse_messages,
    with_raw_json_fields,
)
from wakeline.operators.schemaless import to_timestamped_documents
from wakeline.plans.decoding import (
    change_envelope_decode,
    json_lenient_decode,
    json_schemaless_decode,
    json_strict_check,
    json_strict_decode,
)
from wakeline.sinks.quarantine import Quarantine
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import COUNTER_TOPIC, GAUGE_TOPIC, MESSAGE_ID
from wakeline.sql_fragments import CHANGE_EVENTS_SQL

SCHEMA = {"metric": "string", "value": "bigint"}

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "{bad",
    "[1]",
    "[{}]",
    '"{}"',
    "null",
    "{'a':1}",
    "{a:1}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"raw\ttab"}',
    '{"a":1} junk',
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    '{"a":1},0] {}',
    '{"a":1}}',
    '{"a":1} // note',
    '﻿{"a":1}',
]


def decode_column(spark, payloads, column, schema=SCHEMA, json_format=LENIENT):
    decoded_df = decode(create_messages_df(spark, payloads), schema, json_format)
    return [row[column] for row in collect_records(decoded_df.orderBy("msg_offset"))]


def test_payload_must_be_exactly_one_json_object(spark):
    assert decode_column(
        spark, [*INVALID_JSON_OBJECTS, "{}", ' \r\n\t{"value":1}\n '], "value"
    ) == [None, 1]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_validation_of_corrupted_json_matches_strict_parser(spark, rng):
    def make_corrupted_payload() -> str:
        text = '{"alpha":[1,-2.5e3,null],"beta":{"gamma":"x\\n\\u00e9"},"delta":true}'
        text = rng.choice(
            [
                text,
                text.replace("null", '[[{"deep":[[],{}]},[0]]]'),
                text.replace("beta", "b\\u0065ta"),
            ]
        )
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *"{}[],:\"\\ \n\x01-+.e0'/"])
            + text[pos + rng.choice([0, 1, 3]) :]
        )

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    messages_df = create_messages_df(
        spark, [make_corrupted_payload() for _ in range(500)]
    )
    for parsed_df in (
        parse_messages(messages_df),
        with_raw_json_fields(messages_df, ["beta.gamma", "delta"]),
    ):
        actual = collect_sorted_tuples(parsed_df, "payload", "is_object")
        assert [(text, is_object(text)) for text, _ in actual] == actual


def test_decodes_integer_fields(spark):
    cases = {
        "12": 12,
        "-3.9": -3,
        "1.234567e18": 1_234_567 * 10**12,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        "1e400": None,
        "1e-400": 0,
        '" +012 "': 12,
        '"\\t12"': None,
        '"12\\n"': None,
        '"１２"': None,
        '"3.5"': None,
        '"9223372036854775808"': None,
        '""': None,
        "true": None,
        "[1]": None,
        "null": None,
    }
    assert decode_column(
        spark, [f'{{"value":{text}}}' for text in cases], "value"
    ) == list(cases.values())


def test_decodes_string_fields(spark):
    cases = {
        '" a\\u00e9\\n"': " aé\n",
        '"null"': "null",
        "null": None,
        "7": "7",
        "7.0": "7.0",
        "12345678.5": "12345678.5",
        "9" * 45: "9" * 45,
        "false": "false",
        '{"z": 1, "a": [ ]}': '{"z":1,"a":[]}',
    }
    assert decode_column(
        spark, [f'{{"metric":{text}}}' for text in cases], "metric"
    ) == list(cases.values())


def test_field_names_are_case_sensitive_and_unescaped(spark):
    payloads = [
        '{"Value":1}',
        '{"v\\u0061lue":2}',
        '{"inner":{"value":3}}',
        '{"VALUE":1,"value":4}',
    ]
    assert decode_column(spark, payloads, "value") == [None, 2, None, 4]


def test_unpaired_surrogate_does_not_affect_other_fields(spark):
    assert decode_column(spark, ['{"metric":"\\ud800","value":3}'], "value") == [3]


def test_validation_reports_verdict_and_missing_fields(spark):
    payloads = [
        '{"metric":7,"value":"12"}',
        '{"metric":"x","value":null}',
        "{}",
        '{"value":"abc"}',
        "[1]",
    ]
    validated_df = validate_messages(create_messages_df(spark, payloads), SCHEMA)
    assert collect_sorted_tuples(
        validated_df, "msg_offset", "verdict", "missing_fields"
    ) == [
        (0, "ok", ""),
        (1, "ok", ""),
        (2, "missing_field", "metric,value"),
        (3, "bad_value", "metric"),
        (4, "malformed", None),
    ]


@pytest.mark.parametrize(
    ("payload", "fail_on_missing", "problem"),
    [
        ("{bad", False, "malformed"),
        ('{"value":"abc"}', False, "bad_value"),
        ('{"value":1}', True, "missing_field"),
    ],
)
def test_strict_decoding_raises_even_if_no_field_is_used(
    spark, payload, fail_on_missing, problem
):
    messages_df = create_messages_df(spark, ['{"metric":"x","value":null}', payload])
    with pytest.raises(
        PySparkException, match=f"{problem} message at partition 0, offset 1"
    ):
        decode(messages_df, SCHEMA, JsonFormat(fail_on_missing=fail_on_missing)).count()
    with pytest.raises(PySparkException, match=f"{problem} message"):
        decode(
            messages_df, SCHEMA, JsonFormat(fail_on_missing=fail_on_missing)
        ).dropna().count()


@pytest.mark.parametrize(
    ("fail_on_missing", "verdict"),
    [(False, "passes_strict"), (True, "passes_complete")],
)
def test_strict_check_agrees_with_strict_decoding(
    spark, odd_dir, tmp_path, fail_on_missing, verdict
):
    valid_ids_df = json_strict_check(spark, odd_dir).filter(verdict).select(*MESSAGE_ID)
    messages_df = ParquetSource(spark, odd_dir).topic(GAUGE_TOPIC)
    messages_df.join(valid_ids_df, MESSAGE_ID).write.parquet(
        str(tmp_path / f"{GAUGE_TOPIC}.parquet")
    )
    strict_df = json_strict_decode(
        spark, str(tmp_path), fail_on_missing=fail_on_missing
    )
    assert collect_sorted_tuples(strict_df) == collect_sorted_tuples(
        json_lenient_decode(spark, str(tmp_path))
    )
    with pytest.raises(PySparkException, match="message at partition"):
        json_strict_decode(spark, odd_dir, fail_on_missing=fail_on_missing).collect()


def test_strict_decoding_allows_missing_fields_by_default(spark):
    assert decode_column(
        spark, ['{"metric":"x"}', '{"value":"12"}'], "value", json_format=JsonFormat()
    ) == [None, 12]


@pytest.mark.parametrize(
    "options",
    [{"ignore_errors": True, "fail_on_missing": True}, {"time_format": "sql"}],
)
def test_rejects_invalid_format_options(options):
    with pytest.raises(ValueError):
        JsonFormat(**options)


def test_parses_sql_timestamps(spark):
    valid_cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59.999999999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
        "0001-01-01 00:00:00.5": datetime(1, 1, 1, 0, 0, 0, 500_000),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    timestamp = "2025-03-01 00:00:00"
    invalid_cases = [
        timestamp + suffix for suffix in ("Z", "+08:00", ".", ".0123456789", " ", "\n")
    ]
    invalid_cases += [
        "2025-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01T00:00:00",
        timestamp[:10],
    ]
    input_df = create_df(
        spark, [(text,) for text in [*valid_cases, *invalid_cases]], "text string"
    )
    assert dict(
        collect_sorted_tuples(input_df.withColumn("time", parse_time("text", "SQL")))
    ) == {**valid_cases, **dict.fromkeys(invalid_cases)}


def test_time_format_applies_to_timestamp_fields(spark):
    payloads = [{"at": "2025-03-01T08:00:00"}, {"at": "2025-03-01 08:00:00"}]
    iso_format = JsonFormat(ignore_errors=True, time_format="ISO-8601")
    assert decode_column(
        spark, payloads, "at", {"at": "timestamp_ntz"}, iso_format
    ) == [datetime(2025, 3, 1, 8), None]


def test_schemaless_decoding_extracts_leaf_values_at_any_depth(spark, tmp_path, output):
    nested_payload = '{"a":' + "[" * 15 + '"end"' + "]" * 15 + "}"
    numeric_payload = (
        f'{{"half":-0.0000005,"long":{10**31 + 1},"huge":{10**32},"quoted":"1"}}'
    )
    data_dir = write_tables(
        tmp_path,
        {
            COUNTER_TOPIC: make_topic_messages(
                [nested_payload, numeric_payload, "{}", "{bad", None]
            )
        },
    )
    assert collect_sorted_tuples(
        json_schemaless_decode(spark, data_dir, output=output).drop(
            "topic_partition", "msg_offset"
        )
    ) == [
        ("/a" + "/0" * 15, "string", "end", None),
        ("/half", "number", None, Decimal("-0.000001")),
        ("/huge", "number", None, None),
        ("/long", "number", None, 10**31 + 1),
        ("/quoted", "string", "1", None),
    ]
    quarantined_df = Quarantine(spark, output, "schemaless_decode").read()
    assert collect_sorted_tuples(quarantined_df, "msg_offset", "payload") == [
        (3, "{bad"),
        (4, None),
    ]
    with pytest.raises(PySparkException, match="malformed message"):
        json_schemaless_decode(spark, data_dir, fail_on_malformed=True)


def parse_json_exact(text: str) -> object:
    return json.loads(text, parse_float=Decimal, object_pairs_hook=sorted)


DEEPLY_NESTED_ARRAY = "[" * 20 + "]" * 20
EDGE_CASE_OBJECTS = [
    " { \r\n } ",
    '{"time":null}',
    '{"a":"\\"time\\":1,\\\\","b":{"time":2,"c":["}",{"time":3}]},\n "time" : {"x":[1,","]} ,"Time":"time"}',
    f'{{"long":{10**50 + 1},"huge":1e400,"fine":0.{"1" * 45},"time":"$1"}}',
    f'{{"long":{10**50 + 1},"节点":"😀"}}',
    f'{{"deep":{DEEPLY_NESTED_ARRAY},"time":1}}',
    f'{{"time":{DEEPLY_NESTED_ARRAY},"a":1}}',
    '{"t\\u0069me":5,"a":null}',
    json.dumps(
        {
            "trace": "at line\n" * 50_000,
            **{f"f{n}": [n] for n in range(20_000)},
            "time": 0,
        }
    ),
]


def test_timestamping_sets_time_and_preserves_other_fields(spark):
    for row in collect_records(
        to_timestamped_documents(
            parse_messages(create_messages_df(spark, EDGE_CASE_OBJECTS)), 77.9
        )
    ):
        input_fields = dict(parse_json_exact(row["payload"]))
        assert parse_json_exact(row["doc"]) == sorted(
            {**input_fields, "time": 77}.items()
        )
        assert (row["field_count"], row["replaced_time"]) == (
            len({*input_fields, "time"}),
            "time" in input_fields,
        )
        assert len(row["doc"].splitlines()) == 1


def test_get_field_extracts_complete_value(spark):
    parsed_df = parse_messages(
        create_messages_df(spark, [*EDGE_CASE_OBJECTS, f'{{"time":[{10**50 + 1}]}}'])
    )
    for payload, field_json in collect_sorted_tuples(
        parsed_df.select("payload", get_field("members", "time"))
    ):
        assert (field_json and [parse_json_exact(field_json)]) == (
            [value for name, value in parse_json_exact(payload) if name == "time"]
            or None
        )


def test_envelope_decoding_matches_reference_sql(spark, data_dir, output):
    def normalize_events(rows):
        key_columns = ("topic_partition", "msg_offset", "op", "table_name", "pos", "id")
        return sorted(
            (tuple(row[name] for name in key_columns), json.loads(row["row_json"]))
            for row in rows
        )

    events = collect_records(change_envelope_decode(spark, data_dir, output=output))
    assert normalize_events(events) == normalize_events(
        fetch_sql_records(data_dir, f"FROM {CHANGE_EVENTS_SQL}")
    )

    input_messages = fetch_sql_records(
        data_dir,
        "SELECT topic_partition, msg_offset FROM change_messages WHERE payload IS NOT NULL",
    )
    invalid_ids = {tuple(row.values()) for row in input_messages} - {
        (row["topic_partition"], row["msg_offset"]) for row in events
    }
    quarantined_df = Quarantine(spark, output, "envelope_decode").read()
    assert sorted(
        collect_sorted_tuples(quarantined_df, "topic_partition", "msg_offset")
    ) == sorted(invalid_ids)
