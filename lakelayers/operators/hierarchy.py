"""Parent-child hierarchies of any depth, which may contain orphans or cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from lakelayers.functions.columns import classify
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import RollingCheckpoint

OK = "ok"
ORPHAN = "orphan"
CYCLE = "loop"


def resolve_ancestors(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's ``tree_status`` and ``lineage``: its ancestors, topmost first, and itself, without duplicates.

    The status is ``ok`` if the parent chain ends at a root, ``orphan`` if it ends at an id with no row, and ``loop``
    if it enters a cycle. Keys must be unique and non-null.

    Uses pointer jumping: in each iteration, a node merges in the lineage of its nearest unvisited ancestor. This
    doubles the lineage length, so a chain of length n takes about log2(n) iterations.
    """
    state = nodes.select(
        key,
        array(key).alias("lineage"),
        col(parent).alias("_next"),
        when(isnull(parent), OK).alias("tree_status"),
    )
    checkpoint = RollingCheckpoint()
    while True:
        state, metrics = checkpoint.store_observing(
            state, unsettled=count_if(isnull("tree_status"))
        )
        if not metrics["unsettled"]:
            return state.drop("_next")
        state = state.filter(isnotnull("tree_status")).unionByName(
            _extend_ancestors(state, key)
        )


def build_tree_paths(
    nodes: DataFrame, key: str, parent: str, separator: str = "/"
) -> DataFrame:
    """Return each node's ``tree_status`` and, if ``ok``, its ``root``, ``tree_depth`` and ``path`` from the root."""
    lineage = when(col("tree_status") == OK, col("lineage"))
    return resolve_ancestors(nodes, key, parent).select(
        key,
        "tree_status",
        lineage[0].alias("root"),
        (array_size(lineage) - 1).alias("tree_depth"),
        array_join(lineage.cast("array<string>"), separator).alias("path"),
    )


def _extend_ancestors(state: DataFrame, key: str) -> DataFrame:
    unresolved = state.filter(isnull("tree_status"))
    ancestors = state.select(
        col(key).alias("_next"),
        struct("lineage", "_next", "tree_status").alias("_above"),
    )
    joined = lookup_join(
        unresolved, ancestors, ["_next"], spread_by=[key], census=unresolved
    )

    ancestor = col("_above")
    lineage = coalesce(array_union(ancestor["lineage"], "lineage"), "lineage")
    has_cycle = array_contains(lineage, ancestor["_next"])
    status = classify(
        [(ancestor.isNull(), ORPHAN), (has_cycle, CYCLE)], ancestor["tree_status"]
    )
    return joined.select(
        key,
        lineage.alias("lineage"),
        ancestor["_next"].alias("_next"),
        status.alias("tree_status"),
    )
