"""Tests for connected components and the memory-mapped arrays shared across tasks."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from tests.llm.corpus import compute_component_roots
from tests.support import create_df, collect_sorted_tuples
from wakeline.llm.batches import splitmix64
from wakeline.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from wakeline.llm.hash_arrays import HashTable, assign_shards, store_shard
from wakeline.llm.mapped import fetch_to_local_cache, memory_map_arrays, store_arrays


def get_non_root_nodes(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = compute_component_roots({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_contraction_preserves_connectivity(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(zip(*contract_to_stars(left, right))) == get_non_root_nodes(edges)


@pytest.mark.parametrize("links_per_task", [90, 1_000_000])
def test_long_paths_and_large_stars(spark, as_if_large, links_per_task):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (999, 1000),
        (2**62, -(2**62)),
    ]
    oriented_edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges + edges[:5]], EDGE_SCHEMA
    )
    assert dict(
        collect_sorted_tuples(connected_components(oriented_edges_df, links_per_task))
    ) == get_non_root_nodes(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, [], EDGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize(("entries", "tail_bits"), [(1, 32), (7, 64), (20_000, 32)])
def test_hash_table_finds_only_stored_keys(tmp_path, entries, tail_bits):
    hashes = np.sort(splitmix64(np.arange(entries, dtype=np.uint64)))
    values = np.array([np.arange(entries) % 300, np.arange(entries) % 2 * 2**40 + 1])
    files = {}
    for shard in set(assign_shards(hashes, 3).tolist()):
        in_shard = assign_shards(hashes, 3) == shard
        files[shard] = (
            f"{tmp_path}/{store_shard(str(tmp_path), hashes[in_shard], values[:, in_shard], tail_bits)}"
        )
    table = HashTable.open(files, shards=3, width=2)
    assert np.array_equal(table.find(hashes[::-1]), values[:, ::-1])
    absent = np.r_[
        splitmix64(np.arange(entries, entries + 20_000, dtype=np.uint64)),
        np.array([0, 2**64 - 1], np.uint64),
    ]
    assert not table.find(absent).any()


def test_remote_arrays_are_fetched_once(spark, tmp_path):
    name = store_arrays(
        str(tmp_path), {"numbers": np.arange(5), "none": np.empty(0, np.uint16)}
    )
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    cached_path = fetch_to_local_cache(remote_fs, name)
    assert (
        Path(cached_path).parent != tmp_path
        and fetch_to_local_cache(fs.SubTreeFileSystem("/nowhere", remote_fs), name)
        == cached_path
    )
    assert {
        key: array.tolist() for key, array in memory_map_arrays(cached_path).items()
    } == {"numbers": [0, 1, 2, 3, 4], "none": []}
