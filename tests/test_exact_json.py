"""Test JSON-reading jobs with valid synthetic messages of extreme depth, size and precision."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.odd_shop import make_topic_messages, write_tables
from tests.support import collect_sorted_tuples
from wakeline.plans.decoding import (
    change_envelope_decode,
    json_field_profile,
    json_lenient_decode,
    json_schemaless_decode,
    json_strict_check,
)
from wakeline.sources.schemas import CHANGE_TOPIC, COUNTER_TOPIC, GAUGE_TOPIC
from wakeline.streaming.archives import append_documents_stream
from wakeline.streaming.windows import window_fold_stream

LONG_NAME, LONG_NUMBER = "n" * 50_001, "7" * 1100
EDGE_CASE_MEMBERS = (
    f'"huge":1e400,"fine":1.234567890123456789e18,"{LONG_NAME}":{LONG_NUMBER}'
)
DEPTHS = [1, 4, 5, 6, 9, 1000]

INTEGERS = {
    "9007199254740993e0": 9007199254740993,
    "9.223372036854775807e18": 9223372036854775807,
    "-92233720368547758089E-1": -9223372036854775808,
    "9.223372036854775808e+18": None,
    "0." + "9" * 40: 0,
    "-0." + "0" * 1200 + "42e1202": -42,
    "12" + "0" * 1100 + "e-1100": 12,
    "0e" + "9" * 30: 0,
    "1e" + "9" * 400: None,
    "-1e-" + "9" * 400: 0,
    LONG_NUMBER: None,
    '"' + "0" * 1100 + '5"': 5,
}


def nest_in_arrays(depth: int, inner: str = "1e400") -> str:
    return "[" * depth + inner + "]" * depth


@pytest.fixture
def topic(tmp_path):
    return lambda name, payloads: write_tables(
        tmp_path, {name: make_topic_messages(payloads)}
    )


@pytest.mark.parametrize("depth", [1, 1000])
def test_values_decode_exactly_regardless_of_other_fields(spark, topic, depth):
    data_dir = topic(
        GAUGE_TOPIC,
        [
            f'{{"deep":{nest_in_arrays(depth)},{EDGE_CASE_MEMBERS},"value":{literal}}}'
            for literal in INTEGERS
        ],
    )
    values = dict(
        collect_sorted_tuples(
            json_lenient_decode(spark, data_dir), "msg_offset", "value"
        )
    )
    assert values == dict(enumerate(INTEGERS.values()))
    verdicts = dict(
        collect_sorted_tuples(
            json_strict_check(spark, data_dir), "msg_offset", "verdict"
        )
    )
    assert verdicts == {
        offset: "bad_value" if value is None else "missing_field"
        for offset, value in values.items()
    }


@pytest.mark.parametrize("depth", [1, 1000])
def test_string_fields_preserve_json_literals(spark, topic, depth):
    literals = [
        "10000000.0",
        "1e400",
        "-0",
        "12345678901234567890.0",
        "12345678901234567891.0",
    ]
    literals += [LONG_NUMBER, nest_in_arrays(depth)]
    cases = {
        **{literal: literal for literal in literals},
        '{ "a b" :\n[ 1.50 , "\\" ]" ] }': '{"a b":[1.50,"\\" ]"]}',
    }
    data_dir = topic(
        GAUGE_TOPIC,
        [
            f'{{"deep":{nest_in_arrays(depth)},"resource_id":{literal}}}'
            for literal in cases
        ],
    )
    actual = dict(
        collect_sorted_tuples(
            json_lenient_decode(spark, data_dir), "msg_offset", "resource_id"
        )
    )
    assert actual == dict(enumerate(cases.values()))


def test_decodes_string_over_twenty_million_characters(spark, topic):
    data_dir = topic(
        GAUGE_TOPIC, ['{"metric":"\\n' + "x" * 20_000_000 + '","value":3}']
    )
    assert collect_sorted_tuples(
        json_lenient_decode(spark, data_dir).selectExpr("length(metric)", "value")
    ) == [(20_000_001, 3)]


def test_detects_malformed_deeply_nested_json(spark, topic):
    malformed = [
        nest_in_arrays(1000)[:-1],
        nest_in_arrays(1000) + "]",
        nest_in_arrays(1000, "1,"),
        nest_in_arrays(1000, "{]"),
        nest_in_arrays(1000, "01"),
    ]
    data_dir = topic(
        GAUGE_TOPIC,
        [
            *(f'{{"a":{text}}}' for text in malformed),
            f'{{"a":{nest_in_arrays(1000)}}} x',
        ],
    )
    assert set(
        collect_sorted_tuples(json_strict_check(spark, data_dir), "verdict")
    ) == {("malformed",)}


def test_append_documents_preserves_other_fields(spark, topic):
    other_fields = [
        f'"deep":{nest_in_arrays(depth)},{EDGE_CASE_MEMBERS}'
        for depth in DEPTHS
        for _ in range(2)
    ]
    payloads = [
        f'{{{fields},"{name}":1}}'
        for fields, name in zip(other_fields, ["time", "t\\u0069me"] * len(DEPTHS))
    ]
    result_df = append_documents_stream(spark, topic(GAUGE_TOPIC, payloads))
    expected_docs = [f'{{{fields},"time":1741392000}}' for fields in other_fields]
    assert dict(collect_sorted_tuples(result_df, "msg_offset", "doc")) == dict(
        enumerate(expected_docs)
    )
    assert set(collect_sorted_tuples(result_df, "field_count", "replaced_time")) == {
        (5, True)
    }


def test_window_fold_preserves_other_fields(spark, topic):
    other_fields = [
        f'"metric":"{depth}","deep":{nest_in_arrays(depth)},{EDGE_CASE_MEMBERS}'
        for depth in DEPTHS
    ]
    payloads = [
        f'{{{fields},"v\\u0061lue":{value}}}'
        for value in ("1e1", "9007199254741003e0")
        for fields in other_fields
    ]
    actual = collect_sorted_tuples(
        window_fold_stream(spark, topic(COUNTER_TOPIC, payloads)), "doc", "time"
    )
    time = actual[0][1]
    assert {doc for doc, _ in actual} == {
        f'{{{fields},"value":9007199254740993,"time":{time}}}'
        for fields in other_fields
    }


def test_change_envelope_preserves_full_row_images(spark, topic):
    images = [
        f'{{"id":"1","deep":{nest_in_arrays(depth)},{EDGE_CASE_MEMBERS}}}'
        for depth in DEPTHS
    ]
    source = '{"table":"t","pos":9007199254740993}'
    payloads = [
        f'{{"\\u0061fter":{image},"source":{source},"op":"c"}}' for image in images
    ]
    actual = collect_sorted_tuples(
        change_envelope_decode(spark, topic(CHANGE_TOPIC, payloads)),
        "msg_offset",
        "pos",
        "id",
        "row_json",
    )
    assert actual == [
        (offset, 9007199254740993, "1", image) for offset, image in enumerate(images)
    ]


def test_schemaless_decode_and_field_profile_at_any_depth(spark, topic):
    inner = (
        '{"a/\\u007e":9007199254740993e0,"up":-0.0000005e0,"down":0.0000004'
        + "9" * 40
        + ',"none":[ ],"s":"],"}'
    )
    data_dir = topic(
        COUNTER_TOPIC,
        [
            f'{{"deep":{nest_in_arrays(depth, "true," + inner)},{EDGE_CASE_MEMBERS}}}'
            for depth in DEPTHS
        ],
    )
    actual = collect_sorted_tuples(
        json_schemaless_decode(spark, data_dir).drop("topic_partition")
    )
    for offset, depth in enumerate(DEPTHS):
        path = "/deep" + "/0" * (depth - 1)
        assert {row[1]: row[2:] for row in actual if row[0] == offset} == {
            f"{path}/0": ("boolean", "true", None),
            f"{path}/1/a~1~0": ("number", None, 9007199254740993),
            f"{path}/1/up": ("number", None, Decimal("-0.000001")),
            f"{path}/1/down": ("number", None, 0),
            f"{path}/1/none": ("array", None, None),
            f"{path}/1/s": ("string", "],", None),
            "/huge": ("number", None, None),
            "/fine": ("number", None, 1234567890123456789),
            f"/{LONG_NAME}": ("number", None, None),
        }
    profile = collect_sorted_tuples(
        json_field_profile(spark, data_dir), "field_name", "kind", "messages"
    )
    assert profile == [
        ("deep", "array", 6),
        *[(name, "number", 6) for name in ("fine", "huge", LONG_NAME)],
    ]
