"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Edges are stored as ``(high, low)`` id pairs. Neither step increases the edge count, long chains shrink geometrically,
and at convergence every node points directly to the smallest id in its component.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import RollingCheckpoint


def build_edges_by_shared_value(
    nodes: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Build edges connecting all keys with the same non-null ``value_col``. ``nodes`` should be cheap to scan.

    Each key is connected only to the smallest, so a value shared by n keys yields n - 1 edges rather than all pairs.
    """
    nodes = drop_null_rows(nodes, [key, value_col]).select(
        col(key).alias("high"), value_col
    )
    min_keys = nodes.groupBy(value_col).agg(
        F.min("high").alias("low"), count("*").alias("_members")
    )
    hubs = min_keys.filter(col("_members") > 1)
    edges = lookup_join(
        nodes, hubs, [value_col], "inner", spread_by=["high"], census=nodes
    )
    return edges.filter(col("high") != col("low")).select("high", "low")


def connected_components(nodes: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Return each node's ``group_id`` (the smallest key in its component) and ``group_size``.

    ``links`` is an undirected edge list with two columns of node keys. An isolated node is a component of size one.
    """
    stars = _contract_to_stars(links)
    sizes = stars.groupBy("low").agg((count("*") + 1).alias("group_size"))
    members = lookup_join(
        stars, sizes, ["low"], "inner", spread_by=["high"], census=stars
    )
    components = members.unionByName(
        sizes.withColumn("high", col("low"))
    ).withColumnRenamed("high", key)
    return nodes.join(components, key, "left").select(
        key,
        coalesce("low", key).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    cols = links.columns
    checkpoint = RollingCheckpoint()
    ordered = links.select(
        greatest(*cols).alias("high"),
        least(*cols).alias("low"),
        lit(True).alias("moved"),
    )
    links, _ = _materialize_edges(ordered.filter(col("high") != col("low")), checkpoint)

    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        links, changed_count = _materialize_edges(next(steps)(links), checkpoint)
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return links


def _materialize_edges(
    links: DataFrame, checkpoint: RollingCheckpoint
) -> tuple[DataFrame, int]:
    """Deduplicate and checkpoint the edges, and count those that the step changed."""
    deduplicated = links.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    materialized, metrics = checkpoint.store_observing(
        deduplicated, moved=count_if("moved")
    )
    return materialized.drop("moved"), metrics["moved"]


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbour(links).withColumnRenamed("high", "low")
    joined = lookup_join(
        links, min_neighbours, ["low"], spread_by=["high"], census=links
    )
    return joined.select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest one, keeping only the node's edge to that one."""
    joined = lookup_join(
        links, _min_neighbour(links), ["high"], "inner", spread_by=["low"], census=links
    )
    is_changed = col("low") != col("smallest")
    return joined.select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        is_changed.alias("moved"),
    )
