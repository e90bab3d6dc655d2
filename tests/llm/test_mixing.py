"""Test source mixing against a slot-by-slot reference scheduler and check its one-block error bound."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import read_sample_rows, with_clashing_columns
from tests.support import create_df, collect_records, sample_dir, collect_sorted_tuples
from wakeline.llm import mixing
from wakeline.llm.mixing import (
    Mixture,
    earliest_deadline_first,
    mix_documents,
    schedule_blocks,
)
from wakeline.llm.queries import source_mix
from wakeline.session import configured

SCHEMA = "doc_id bigint, source string, text string"


def reference_schedule(quotas: list[int], num_slots: int) -> list[int]:
    weights = [Fraction(quota, sum(quotas)) for quota in quotas]
    scheduled_counts = Counter()
    order = []
    for slot in range(num_slots):
        released = [
            n
            for n, weight in enumerate(weights)
            if weight and math.floor(scheduled_counts[n] / weight) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda n: math.ceil((scheduled_counts[n] + 1) / weights[n]),
            )
        )
        scheduled_counts[order[-1]] += 1
    return order


def assert_within_one_block(order: list, weights: dict) -> None:
    counts = Counter()
    for num_slots, scheduled_source in enumerate(order, 1):
        counts[scheduled_source] += 1
        assert all(
            abs(counts[source] - weight * num_slots) < 1
            for source, weight in weights.items()
        )


def create_corpus_df(spark, doc_counts: dict[str | None, int]):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_df(
        spark,
        [(n, source, "x" * (n * 7 % 23)) for n, source in enumerate(sources)],
        SCHEMA,
    )


@given(st.lists(st.integers(0, 25), min_size=1, max_size=8).filter(any))
def test_periodic_schedule_matches_reference(quotas):
    lane_by_slot = {
        slot: lane
        for lane, slots in enumerate(earliest_deadline_first(quotas))
        for slot in slots
    }
    order = [lane_by_slot[slot % sum(quotas)] for slot in range(2 * sum(quotas))]
    assert order == reference_schedule(quotas, len(order))
    assert_within_one_block(
        order, {lane: Fraction(quota, sum(quotas)) for lane, quota in enumerate(quotas)}
    )


def test_mix_by_count_stops_when_a_source_is_exhausted(spark):
    doc_counts = {"a": 40, "b": 7, "c": 30, "left out": 5}
    documents = with_clashing_columns(
        create_corpus_df(spark, doc_counts), "slot", "size", "document"
    )
    mixed_df = mix_documents(
        documents, Mixture({"a": 0.5, "b": 0.3, "c": 0.2}), block_size=1, size=F.lit(1)
    )
    expected_order = ["abc"[lane] for lane in reference_schedule([5, 3, 2], 40)]
    eighth_b_slot = [
        slot for slot, source in enumerate(expected_order) if source == "b"
    ][7]
    assert (
        mixed_df.columns == documents.columns
        and [row["source"] for row in collect_records(mixed_df)]
        == expected_order[:eighth_b_slot]
    )


def test_segments_fill_blocks_and_cover_documents(spark):
    doc_sizes = {
        row["doc_id"]: len(row["text"]) + 1 for row in read_sample_rows("documents")
    }
    segments = sorted(
        collect_records(source_mix(spark, sample_dir())),
        key=lambda segment: (segment["slot"], segment["offset"]),
    )
    length_by_doc = Counter()
    length_by_slot = Counter()
    slots_by_source = defaultdict(dict)
    for segment in segments:
        assert (segment["start"], segment["offset"]) == (
            length_by_doc[segment["doc_id"]],
            length_by_slot[segment["slot"]],
        )
        assert segment["release"] <= segment["slot"] < segment["deadline"]
        length_by_doc[segment["doc_id"]] += segment["length"]
        length_by_slot[segment["slot"]] += segment["length"]
        slots_by_source[segment["source"]][segment["block"]] = segment["slot"]
    assert length_by_doc == doc_sizes
    assert all(
        length_by_slot[slots[block]] == 8192
        for slots in slots_by_source.values()
        for block in range(len(slots) - 1)
    )
    mix = {
        segment["slot"]: segment["source"] for segment in segments if segment["in_mix"]
    }
    assert list(mix) == list(range(len(mix))) and len(mix) > 0.85 * len(length_by_slot)
    assert_within_one_block(
        list(mix.values()),
        {segment["source"]: segment["weight"] for segment in segments},
    )


def test_tempered_weights_downsample_dominant_source_and_keep_small_sources(spark):
    small_sources = {"a": 300, "b": 300, "c": 198, "tiny": 1, None: 1}
    documents = create_corpus_df(spark, {"hot": 3200, **small_sources})
    mixture = Mixture.tempered(documents, size=F.lit(1))
    tempered_amount = round(4000 / 6 * 4.8**0.5)
    assert dict(mixture.amounts.collect()) == {"hot": tempered_amount, **small_sources}
    mixed_counts = Counter(
        row["source"]
        for row in collect_records(
            mix_documents(documents, mixture, block_size=1, size=F.lit(1))
        )
    )
    assert (
        mixed_counts.pop("hot") == pytest.approx(tempered_amount, abs=15)
        and mixed_counts == small_sources
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_many_small_sources_are_fully_included_and_within_one_block(spark, block_size):
    small_sources = {f"s{n}": 1 + n % 5 for n in range(3000)}
    documents = create_corpus_df(spark, {"hot": 4500, **small_sources})
    segments = collect_records(
        schedule_blocks(
            documents, Mixture.tempered(documents, size=F.lit(1)), block_size, F.lit(1)
        )
    )
    tempered_amount = round((13_500 / 3001 * 4500) ** 0.5)
    mixed_counts = Counter(
        segment["source"] for segment in segments if segment["in_mix"]
    )
    assert (
        tempered_amount <= mixed_counts.pop("hot") < tempered_amount + 2 * block_size
        and mixed_counts == small_sources
    )

    quotas = {
        source: math.ceil(amount / block_size)
        for source, amount in {"hot": tempered_amount, **small_sources}.items()
    }
    period = sum(quotas.values())
    block_counts = Counter()
    for slot, segment in sorted(
        {segment["slot"]: segment for segment in segments}.items()
    ):
        weight = Fraction(quotas[segment["source"]], period)
        block = block_counts[segment["source"]]
        assert (segment["weight"], segment["block"]) == (float(weight), block)
        assert (segment["release"], segment["deadline"]) == (
            math.floor(block / weight),
            math.ceil((block + 1) / weight),
        )
        assert (
            abs(block - weight * slot) < 1 and abs(block + 1 - weight * (slot + 1)) < 1
        )
        block_counts[segment["source"]] += 1
    mixed_slots = sorted(
        slot
        for slot, _ in {
            (segment["slot"], segment["source"])
            for segment in segments
            if segment["in_mix"]
        }
    )
    assert mixed_slots == list(range(len(mixed_slots)))


def test_long_period_scheduled_in_chunks_matches_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 7)
    monkeypatch.setattr(mixing, "MAX_PERIOD", 7)
    doc_counts = {None: 1} | {
        f"s{n:02}": count
        for n, count in enumerate([*[1] * 20, 2, 2, 2, 3, 7, 7, 19, 40])
    }
    documents = create_corpus_df(spark, doc_counts)
    mixed_df = mix_documents(
        documents, Mixture.tempered(documents, 1, F.lit(1)), block_size=1, size=F.lit(1)
    )
    expected_order = reference_schedule(
        list(doc_counts.values()), sum(doc_counts.values())
    )
    assert [row["source"] for row in collect_records(mixed_df)] == [
        list(doc_counts)[source] for source in expected_order
    ]


@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(1, 3)), min_size=1, max_size=5)
)
def test_backlog_determines_scheduled_block_counts_before_each_slot(lanes):
    quotas, source_counts = zip(*lanes)
    lane_by_source = [
        lane for lane, count in enumerate(source_counts) for _ in range(count)
    ]
    order = [
        lane_by_source[n]
        for n in reference_schedule(
            [quotas[lane] for lane in lane_by_source],
            math.sumprod(quotas, source_counts),
        )
    ]
    for slot in range(1, len(order)):
        actual = mixing._count_scheduled_blocks(
            quotas,
            source_counts,
            mixing._compute_min_backlogs(quotas, source_counts, range(slot)),
        )
        assert actual == [order[:slot].count(lane) for lane in range(len(lanes))]


def test_result_depends_on_seed_but_not_on_partitioning(spark):
    documents = create_corpus_df(spark, {"a": 300, "b": 100, None: 50})
    mixture = Mixture({"a": 2, "b": 1}, others=1)
    baseline = collect_sorted_tuples(schedule_blocks(documents, mixture, 50))
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_sorted_tuples(
                schedule_blocks(documents.repartition(5), mixture, 50)
            )
            == baseline
        )
    assert (
        collect_sorted_tuples(schedule_blocks(documents, mixture, 50, seed=1))
        != baseline
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, None, ""),
        (2, None, ""),
        (None, "a", "no id"),
        (3, "a", "x" * 99_999),
    ]
    segments = collect_records(
        schedule_blocks(
            create_df(spark, rows, SCHEMA), Mixture({"a": 1}, others=1), block_size=1000
        )
    )
    assert Counter(segment["doc_id"] for segment in segments) == {1: 1, 2: 1, 3: 100}
    assert sorted(
        (segment["slot"], segment["length"])
        for segment in segments
        if segment["in_mix"]
    ) == [
        (0, 1000),
        (1, 1),
        (1, 1),
        (2, 1000),
    ]


def test_missing_source_or_empty_input_returns_no_rows(spark):
    assert mix_documents(
        create_corpus_df(spark, {"b": 5}), Mixture({"a": 1, "b": 1})
    ).isEmpty()
    assert mix_documents(
        create_corpus_df(spark, {}), Mixture.tempered(create_corpus_df(spark, {}))
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": 2, "b": -1}, {"a": 1, "b": math.pi}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights).quotas()
