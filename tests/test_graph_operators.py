"""Tests for the graph and lookup operators."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from roamtrace.operators.graphs import (
    connected_components,
    pagerank,
    find_shortest_paths,
)
from roamtrace.operators.reshape import (
    MAX_DIMENSIONS_SETTING,
    repeat_rows,
    collect_sorted_distinct,
    translate,
)
from roamtrace.queries import movement
from tests.comparing import query_duckdb, collect_sorted_rows
from tests.made_up import make_dataframe


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [
        *pairwise(chain),
        *star,
        (201, 202),
        (202, 200),
        (200, 201),
        (200, 201),
        (300, 300),
    ]
    actual = collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a bigint, b bigint"))
    )
    nodes = [*range(1, 40), *range(101, 200), 201, 202]
    assert actual == [(node, node // 100 * 100) for node in nodes]


def exact_pagerank(edges: list[tuple], damping: float) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, probability in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(nodes)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix, teleport_probs
    )
    return dict(zip(nodes, scores, strict=True))


def test_pagerank_with_self_loop_and_dangling_node(spark):
    edges = [
        ("a", "a", 0.2),
        ("a", "b", 0.8),
        ("b", "a", 0.5),
        ("b", "", 0.5),
        ("c", "a", 1.0),
    ]
    edges_df = make_dataframe(
        spark, edges, "source string, target string, probability double"
    )
    actual = dict(collect_sorted_rows(pagerank(edges_df)))
    assert actual == pytest.approx(exact_pagerank(edges, 0.85), rel=1e-7)


def test_zone_rank(spark, data_dir, empty_dir):
    transitions = query_duckdb("zone_transitions", data_dir)
    expected = exact_pagerank(
        collect_sorted_rows(transitions, "from_zone", "to_zone", "probability"), 0.85
    )
    assert dict(
        collect_sorted_rows(movement.zone_rank(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-7)
    assert movement.zone_rank(spark, empty_dir).isEmpty()


def test_shortest_paths_break_ties_lexicographically(spark):
    edges = ["ac", "ab", "ab", "bz", "cd", "ze", "de", "ee", "qa"]
    edges_df = make_dataframe(spark, edges, "source string, target string")
    pairs_df = make_dataframe(
        spark, product("abcdez?", repeat=2), "source string, target string"
    )
    paths = {
        a + b: "".join(via)
        for a, b, via in collect_sorted_rows(find_shortest_paths(edges_df, pairs_df))
    }
    direct_paths = dict.fromkeys(["ab", "ac", "bz", "cd", "de", "ze"], "")
    assert paths == {
        **direct_paths,
        "ad": "c",
        "az": "b",
        "ae": "bz",
        "be": "z",
        "ce": "d",
    }


def test_translate_preserves_order_duplicates_and_nulls(spark):
    rows = [(1, ["b", "?", None, '"', "b"]), (2, []), (3, None), (4, ["b"]), (4, ["b"])]
    df = spark.createDataFrame(rows, "id int, keys array<string>")
    lookup_df = make_dataframe(
        spark, [('"', "따옴표"), ("b", "B")], "key string, value string"
    )
    actual = collect_sorted_rows(
        translate(df, "keys", lookup_df, "values"), "id", "values"
    )
    assert actual == [
        (1, ["B", None, None, "따옴표", "B"]),
        (2, []),
        (3, None),
        *[(4, ["B"])] * 2,
    ]


def test_repeat_rows_numbers_the_copies(spark):
    counts = {"none": 0, "one": 1, "many": 20_001}
    repeated_df = repeat_rows(
        make_dataframe(spark, counts.items(), "name string, n bigint"), "n", "copy"
    )
    expected = [(name, copy) for name, n in counts.items() for copy in range(1, n + 1)]
    assert collect_sorted_rows(repeated_df, "name", "copy") == sorted(expected)


def test_collect_sorted_distinct_raises_instead_of_truncating(spark, configure):
    configure(MAX_DIMENSIONS_SETTING, 3)
    with pytest.raises(ValueError, match="more than 3"):
        collect_sorted_distinct(spark.range(4), "id")
