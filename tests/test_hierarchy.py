"""Test root resolution and subtree totals against a brute-force traversal from each node."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.support import create_df, sort_rows, collect_sorted_tuples
from wakeline.operators.hierarchy import find_roots, compute_subtree_totals

ParentMap = dict[str, str | None]


def make_chain(prefix: str, length: int, head_parent: str | None) -> ParentMap:
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else head_parent for n in range(length)
    }


def make_edge_case_graph() -> ParentMap:
    rng = random.Random(3)
    return {
        **make_chain("deep", 600, None),
        **make_chain("adrift", 5, "silent"),
        **make_chain("ring", 12, "ring11"),
        **make_chain("tail", 40, "ring5"),
        **make_chain("quad", 4, "quad3"),
        **{f"leaf{n}": "deep0" for n in range(300)},
        **{f"any{n}": f"any{rng.randrange(65)}" for n in range(60)},
        "self": "self",
        "": None,
    }


GRAPHS = {
    "tangle": make_edge_case_graph(),
    "only a loop": make_chain("ring", 7, "ring6"),
    "only roots": {"a": None, "b": None},
}


def get_ancestor_path(parents: ParentMap, node: str) -> list[str]:
    path = {node: None}
    while (node := parents.get(node)) is not None and node not in path:
        path[node] = None
    return list(path)


@pytest.mark.parametrize("graph", GRAPHS)
def test_roots_match_reference_traversal(spark, as_if_large, graph):
    parents, expected = GRAPHS[graph], []
    for node, parent in parents.items():
        *descendants, last_ancestor = get_ancestor_path(parents, node)
        root_info = (
            last_ancestor,
            len(descendants),
            "rooted" if last_ancestor in parents else "unknown_root",
        )
        expected.append(
            (
                node,
                parent,
                *(
                    root_info
                    if parents.get(last_ancestor) is None
                    else (None, None, "cycle")
                ),
            )
        )
    assert collect_sorted_tuples(
        find_roots(create_df(spark, parents.items(), "id string, parent_id string"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("graph", GRAPHS)
def test_subtree_totals_match_reference_traversal(spark, as_if_large, graph):
    parents, rng = GRAPHS[graph], random.Random(4)
    node_metrics = [
        (node, metric) for node in parents for metric in "xy" if rng.random() < 0.7
    ]
    values = [
        (node, metric, rng.choice([-7, 1, 2**63 - 1])) for node, metric in node_metrics
    ]
    subtree_values = defaultdict(list)
    for node, metric, value in values:
        for ancestor in get_ancestor_path(parents, node):
            subtree_values[ancestor, metric].append(value)

    edges_df = create_df(spark, parents.items(), "id string, parent_id string")
    totals_df = compute_subtree_totals(
        edges_df,
        create_df(spark, values, "id string, metric string, value bigint"),
        ["metric"],
    )
    assert sorted(collect_sorted_tuples(totals_df)) == sorted(
        (*key, len(v), sum(v), max(v)) for key, v in subtree_values.items()
    )
