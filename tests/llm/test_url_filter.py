"""Test effective-dated URL blocklists and allowlists. All URLs and lists here are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, collect_records, collect_sorted_tuples
from wakeline.llm.url_filter import apply_url_rules, build_validity_intervals

ENTRY_SCHEMA = """list_name string, scope string, pattern string, action string,
    effective_at timestamp_ntz, expires_at timestamp_ntz"""


def day_to_timestamp(day: float | None) -> datetime | None:
    return None if day is None else datetime(2025, 3, 1) + timedelta(days=day)


def create_entries_df(spark, rows):
    return create_df(
        spark,
        [
            (*row[:4], day_to_timestamp(row[4]), day_to_timestamp(row[5]))
            for row in rows
        ],
        ENTRY_SCHEMA,
    )


def create_captures_df(spark, rows):
    indexed_rows = [
        (index, url, day_to_timestamp(day)) for index, (url, day, *_) in enumerate(rows)
    ]
    return create_df(
        spark, indexed_rows, "number int, url string, fetched_at timestamp_ntz"
    )


def assert_filter_decisions(spark, entries, cases) -> None:
    decisions = dict(
        collect_sorted_tuples(
            apply_url_rules(
                create_captures_df(spark, cases), create_entries_df(spark, entries)
            ),
            "number",
            "blocked",
        )
    )
    assert [
        (url, day, decisions[index]) for index, (url, day, _) in enumerate(cases)
    ] == cases


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "domain", "WWW.A.example.", "block", 1, None),
        ("spam", "domain", "a.example", "block", 1, 2),
        ("spam", "domain", "a.example", "remove", 3, None),
        ("spam", "domain", "a.example", "remove", 5, None),
        ("spam", "domain", "a.example", "allow", 5, 9),
        ("spam", "domain", "a.example", "block", 7, 8),
        ("spam", "domain", "a.example", "block", 10, 10),
        (None, "path", "https://a.example/x//y/?q", "block", 2, None),
        ("spam", "domain", None, "block", 1, None),
        ("spam", "regex", "a.example", "block", 1, None),
        ("spam", "domain", "a.example", None, 2, None),
        ("spam", "domain", "a.example", "remove", None, None),
    ]
    assert collect_sorted_tuples(
        build_validity_intervals(create_entries_df(spark, entries * 2))
    ) == [
        ("", "path", "a.example/x/y", "block", day_to_timestamp(2), None),
        (
            "spam",
            "domain",
            "a.example",
            "allow",
            day_to_timestamp(5),
            day_to_timestamp(7),
        ),
        (
            "spam",
            "domain",
            "a.example",
            "block",
            day_to_timestamp(1),
            day_to_timestamp(3),
        ),
        (
            "spam",
            "domain",
            "a.example",
            "block",
            day_to_timestamp(7),
            day_to_timestamp(8),
        ),
    ]


def test_url_matching_effective_dates_and_rule_precedence(spark):
    entries = [
        ("spam", "domain", "bad.example", "block", 1, None),
        ("spam", "domain", "bad.example", "remove", 5, None),
        ("other", "domain", "bad.example", "allow", 4, None),
        ("spam", "domain", "docs.bad.example", "allow", 2, 3),
        ("spam", "path", "good.example/ads", "block", 0, None),
        ("spam", "url", "good.example/ads/ok?id=1", "allow", 0, None),
        ("spam", "domain", "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.example/", 0.999, False),
        ("http://bad.example/", 1, True),
        ("http://bad.example/", 4.999, True),
        ("http://bad.example/", 5, False),
        (" HTTPS://user:word@WWW.Deep.Bad.Example.:8080?x#y", 2, True),
        ("http://notbad.example/", 2, False),
        ("http://bad.example.good.example/", 2, False),
        ("http://bad.example@good.example/bad.example", 2, False),
        ("http://docs.bad.example/a", 2, False),
        ("http://docs.bad.example/a", 3, True),
        ("good.example/ads", 2, True),
        ("//good.example//ads/" + "deep/" * 20_000, 2, True),
        ("http://good.example/adsense", 2, False),
        ("http://good.example/ADS", 2, False),
        ("http://good.example/ads/ok/?utm_source=a&id=1&gclid=b#top", 2, False),
        ("http://good.example/ads/ok?id=2", 2, True),
        ("http://[::1]:80/", 2, True),
        ("http://bad.example/", None, False),
        *[(url, 2, False) for url in (None, "", "http://", "not a url")],
    ]
    assert_filter_decisions(spark, entries, cases)


def test_skewed_domain_with_long_rule_history(spark, as_if_large):
    rng = random.Random(0)
    entries = [
        (
            list_name,
            "domain",
            host,
            rng.choice(["block", "remove"]),
            day,
            rng.choice([None, day + 2]),
        )
        for list_name, host in [
            ("a", "hot.example"),
            ("b", "hot.example"),
            ("a", "cold.example"),
        ]
        for day in rng.sample(range(300), 60)
    ]

    def is_blocked(host: str, day: int) -> bool:
        history = sorted(
            (entry for entry in entries if entry[2] == host and entry[4] <= day),
            key=lambda e: e[4],
        )
        latest_entries = {entry[0]: entry for entry in history}.values()
        return any(
            action == "block" and (expiry_day is None or day < expiry_day)
            for *_, action, _, expiry_day in latest_entries
        )

    hosts = ["hot.example"] * 8 + ["cold.example", "x.example"]
    captures = [
        (rng.choice(hosts), rng.randrange(50), rng.randrange(300)) for _ in range(900)
    ]
    cases = [
        (f"http://{host}/{page}", day, is_blocked(host, day))
        for host, page, day in captures
    ]
    assert_filter_decisions(spark, entries, cases + cases[:1] * 400)


def test_preserves_extra_columns_and_duplicates_without_python_udfs(spark):
    single_capture_df = create_captures_df(spark, [("http://bad.example/", 1)])
    captures = with_clashing_columns(
        single_capture_df.union(single_capture_df),
        "host",
        "pattern",
        "blocked",
        "capture",
        "rest",
    )
    entries = with_clashing_columns(
        create_entries_df(spark, [("spam", "domain", "example", "block", 0, None)]),
        "url",
        "host",
    )
    result_df = apply_url_rules(captures, entries)
    assert result_df.columns == [*captures.columns, "rule"]
    assert (
        collect_sorted_tuples(result_df, "host", "blocked", "rule.list_name")
        == [("extra", True, "spam")] * 2
    )
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "InArrow", "Pandas")
    )


def test_empty_tables(spark):
    entries = [("spam", "domain", "example", "block", 0, None)]
    captures = [("http://bad.example/", 1)]
    assert (
        collect_records(
            apply_url_rules(
                create_captures_df(spark, []), create_entries_df(spark, entries)
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        apply_url_rules(
            create_captures_df(spark, captures), create_entries_df(spark, [])
        ),
        "blocked",
    ) == [(False,)]
