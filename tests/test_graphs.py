import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col, when

from lakelayers.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.hierarchy import resolve_ancestors, build_tree_paths
from tests.support import to_multiset


def test_connected_components_match_reference_with_long_chain(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        *pairwise(nodes[:200]),
        *((rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(120)),
    ]
    edges += [edges[0], edges[1][::-1], (nodes[-1], nodes[-1])]

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    nodes_df = literal_frame(spark, [(node,) for node in nodes], "id int")
    result_df = connected_components(
        nodes_df, "id", literal_frame(spark, edges, "a int, b int")
    )
    assert to_multiset(result_df) == Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_shared_value_edges_link_members_to_min_id_and_skip_nulls(spark):
    members_df = spark.range(2000).withColumn("address", when(col("id") < 1000, 7))
    assert to_multiset(
        build_edges_by_shared_value(members_df, "id", "address")
    ) == Counter((member, 0) for member in range(1, 1000))


def trace_ancestors(parents, node):
    lineage = []
    while node is not None:
        if node not in parents:
            return "orphan", lineage
        if node in lineage:
            return "loop", lineage
        lineage.insert(0, node)
        node = parents[node]
    return "ok", lineage


def test_resolve_ancestors_matches_reference_traversal(spark):
    rng = random.Random(4)
    parents = {node: rng.choice([None, 999, *range(60)]) for node in range(60)}
    parents |= {100: None, **{node: node - 1 for node in range(101, 230)}}
    parents |= {
        300: 300,
        301: 300,
        310: 311,
        311: 312,
        312: 310,
        313: 312,
        320: 999,
        321: 320,
    }
    actual = resolve_ancestors(
        literal_frame(spark, list(parents.items()), "id int, parent int"),
        "id",
        "parent",
    ).collect()

    assert sorted(row.id for row in actual) == sorted(parents)
    for row in actual:
        status, lineage = trace_ancestors(parents, row.id)
        assert row.tree_status == status
        assert (
            row.lineage == lineage
            if status == "ok"
            else sorted(row.lineage) == sorted(lineage)
        )


def test_only_rooted_nodes_have_a_path(spark):
    nodes_df = literal_frame(
        spark, [(1, None), (2, 1), (3, 2), (4, 4), (5, 9)], "id int, parent int"
    )
    assert to_multiset(build_tree_paths(nodes_df, "id", "parent")) == Counter(
        [
            (1, "ok", 1, 0, "1"),
            (2, "ok", 1, 1, "1/2"),
            (3, "ok", 1, 2, "1/2/3"),
            (4, "loop", None, None, None),
            (5, "orphan", None, None, None),
        ]
    )
