"""Recommend the available products that each customer is most likely to buy next.

A product's probability is its share of the customer's purchases, smoothed with pseudocounts from two priors: purchases
in the customer's *taste group* and global popularity. Taste groups are communities in the customer-product graph,
detected by label propagation. The prior strengths are tuned to maximize the likelihood of a holdout of recent
purchases, given the earlier ones. The groups are then refit on all purchases.

The top ``k`` is exact without pairing products or scoring the full catalogue per customer. Products that a customer has
not bought rank the same across the whole group, so the only candidates are the group's top ``k`` and the customer's
previous purchases.
"""

from __future__ import annotations

import itertools
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    log,
    posexplode,
)

from lakelayers.functions.columns import as_column, constant_array
from lakelayers.operators.cleaning import drop_null_rows, top_k_per_key
from lakelayers.operators.frames import combine_columns_by_key
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import materialize, materialize_with_metrics

CUSTOMER = "customer_id"
PRODUCT = "product_id"
GROUP = "taste_group"

HOLDOUT_DAYS = 183
# Grid search values for the total pseudocounts of the group and global priors.
PRIOR_STRENGTHS = (4.0, 16.0, 64.0, 256.0)
# A customer's weight saturates beyond about this many purchases, so resellers cannot dominate a group.
SATURATION = 20


def filter_available_products(products: DataFrame, as_of: date) -> DataFrame:
    """Return silver products, excluding those known to launch after ``as_of`` or to be off sale by then."""
    is_unavailable = (col("sell_start_date") > as_of) | (
        least("sell_end_date", "discontinued_date") <= as_of
    )
    return products.filter(~is_unavailable.eqNullSafe(True))


def product_recommendations(
    sales: DataFrame, products: DataFrame, as_of: date, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products available at ``as_of`` for each customer with an earlier or undated sale.

    Customers with no dated purchase of a known product fall back to the best sellers.
    """
    order_lines = sales.filter(
        (col("order_date") < as_of) & (coalesce("order_qty", lit(1)) > 0)
    )
    is_holdout = col("order_date") >= as_of - timedelta(days=HOLDOUT_DAYS)
    order_counts = materialize(
        drop_null_rows(order_lines, [PRODUCT])
        .select(CUSTOMER, PRODUCT, "sales_order_id", is_holdout.alias("held_out"))
        .distinct()
        .groupBy(CUSTOMER, PRODUCT)
        .agg(
            count_if(~col("held_out")).alias("earlier"),
            count_if("held_out").alias("later"),
        )
    )

    train_graph = _PurchaseGraph(
        order_counts.select(CUSTOMER, PRODUCT, col("earlier").alias("orders"))
    )
    strengths = _tune_prior_strengths(
        train_graph, train_graph.customer_groups(), order_counts
    )

    full_graph = _PurchaseGraph(
        order_counts.select(
            CUSTOMER, PRODUCT, (col("earlier") + col("later")).alias("orders")
        )
    )
    buyers = (
        sales.filter(~(col("order_date") >= as_of).eqNullSafe(True))
        .select(CUSTOMER)
        .distinct()
    )
    return _get_top_products(
        full_graph,
        buyers,
        filter_available_products(products, as_of).select(PRODUCT),
        strengths,
        k,
    )


class _PurchaseGraph:
    """Bipartite customer-product graph with edge weights derived from order counts."""

    def __init__(self, counts: DataFrame):
        counts = counts.filter(col("orders") > 0)
        self.totals = counts.groupBy(CUSTOMER).agg(F.sum("orders").alias("total"))
        mass = col("orders") / (col("total") + SATURATION)
        weighted = _lookup(counts, self.totals, [CUSTOMER]).withColumn("mass", mass)
        edges, metrics = materialize_with_metrics(
            weighted.drop("total"), mass=F.sum("mass")
        )
        self.edges = edges.withColumn("mass", col("mass") / (metrics["mass"] or 1.0))
        self.popularity = self.edges.groupBy(PRODUCT).agg(F.sum("mass").alias("mass"))

    def customer_groups(self) -> DataFrame:
        """Assign each customer a taste group by label propagation, starting from one group per product."""
        initial_groups = self.popularity.select(
            PRODUCT, col(PRODUCT).alias(GROUP), "mass"
        )
        return self.adopt(
            CUSTOMER, self.adopt(PRODUCT, self.adopt(CUSTOMER, initial_groups))
        )

    def adopt(self, node_col: str, neighbours: DataFrame) -> DataFrame:
        """Return each ``node_col`` node with its mass and the most over-represented group among its neighbours."""
        neighbour_col = PRODUCT if node_col == CUSTOMER else CUSTOMER
        labelled = _lookup(
            self.edges, neighbours.select(neighbour_col, GROUP), [neighbour_col]
        )
        votes = labelled.groupBy(node_col, GROUP).agg(F.sum("mass").alias("votes"))
        node_mass = self.edges.groupBy(node_col).agg(F.sum("mass").alias("mass"))
        group_mass = neighbours.groupBy(GROUP).agg(F.sum("mass").alias("group_mass"))
        votes = lookup_join(votes, group_mass, [GROUP], "inner", spread_by=[node_col])
        votes = lookup_join(
            votes, node_mass, [node_col], "inner", spread_by=[GROUP], census=self.edges
        )
        score = col("votes") * log(col("votes") / (col("mass") * col("group_mass")))
        assignments = top_k_per_key(
            votes,
            [node_col],
            [_to_single_precision(score).desc(), asc(GROUP)],
            1,
            "_rank",
        )
        return materialize(assignments.select(node_col, GROUP, "mass"))

    def group_shares(self, customer_groups: DataFrame) -> DataFrame:
        """Compute ``group_share``, each product's share of a group's weighted purchases."""
        labelled = _lookup(
            self.edges, customer_groups.select(CUSTOMER, GROUP), [CUSTOMER]
        )
        product_mass = labelled.groupBy(GROUP, PRODUCT).agg(F.sum("mass").alias("mass"))
        group_mass = customer_groups.groupBy(GROUP).agg(
            F.sum("mass").alias("group_mass")
        )
        shares = lookup_join(
            product_mass, group_mass, [GROUP], "inner", spread_by=[PRODUCT]
        )
        return materialize(
            shares.select(
                GROUP, PRODUCT, (col("mass") / col("group_mass")).alias("group_share")
            )
        )


def _tune_prior_strengths(
    train_graph: _PurchaseGraph, customer_groups: DataFrame, order_counts: DataFrame
) -> tuple[float, float]:
    """Grid search the prior strengths in a single pass, maximizing the holdout log-likelihood."""
    customers = customer_groups.drop("mass").join(train_graph.totals, CUSTOMER)
    holdout = _lookup(order_counts.filter(col("later") > 0), customers, [CUSTOMER])
    holdout = lookup_join(
        holdout,
        train_graph.popularity,
        [PRODUCT],
        "inner",
        spread_by=[CUSTOMER],
        census=order_counts,
    )
    holdout = lookup_join(
        holdout,
        train_graph.group_shares(customer_groups),
        [GROUP, PRODUCT],
        spread_by=[CUSTOMER],
    )

    grid = list(itertools.product(PRIOR_STRENGTHS, repeat=2))
    log_likelihoods = [
        F.sum(
            col("later")
            * log(_smoothed_probability(col("earlier"), _prior_pseudocount(pair), pair))
        )
        for pair in grid
    ]
    return max(
        zip((value or 0.0 for value in holdout.agg(*log_likelihoods).first()), grid)
    )[1]


def _get_top_products(
    graph: _PurchaseGraph,
    buyers: DataFrame,
    available_products: DataFrame,
    strengths: tuple[float, float],
    k: int,
) -> DataFrame:
    customer_groups = graph.customer_groups()
    popularity = materialize(graph.popularity.join(available_products, PRODUCT, "semi"))
    best_seller_rows = popularity.orderBy(
        _to_single_precision("mass").desc(), PRODUCT
    ).take(k)
    best_sellers = constant_array([row[PRODUCT] for row in best_seller_rows], "bigint")

    # A product that a group never bought can only reach the group's top k through global popularity.
    global_candidates = (
        customer_groups.select(GROUP)
        .distinct()
        .withColumn(PRODUCT, explode(best_sellers))
    )
    shares = graph.group_shares(customer_groups)
    candidates = combine_columns_by_key([GROUP, PRODUCT], shares, global_candidates)
    priors = lookup_join(
        candidates, popularity, [PRODUCT], "inner", spread_by=[GROUP], census=shares
    )
    priors = materialize(
        priors.select(GROUP, PRODUCT, _prior_pseudocount(strengths).alias("prior"))
    )
    group_top_k = top_k_per_key(
        priors,
        [GROUP],
        [_to_single_precision("prior").desc(), asc(PRODUCT)],
        k,
        "_rank",
    ).drop("_rank")

    customers = customer_groups.drop("mass").join(graph.totals, CUSTOMER)
    history_candidates = _lookup(graph.edges.drop("mass"), customers, [CUSTOMER])
    history_candidates = lookup_join(
        history_candidates, priors, [GROUP, PRODUCT], "inner", spread_by=[CUSTOMER]
    )
    group_candidates = lookup_join(
        customers,
        group_top_k,
        [GROUP],
        "inner",
        spread_by=[CUSTOMER],
        census=customer_groups,
    )
    scored = (
        history_candidates.unionByName(group_candidates.withColumn("orders", lit(0)))
        .groupBy(CUSTOMER, PRODUCT)
        .agg(
            F.max(_smoothed_probability(col("orders"), col("prior"), strengths)).alias(
                "probability"
            ),
            (F.max("orders") > 0).alias("bought_before"),
        )
    )
    ranked = top_k_per_key(
        scored,
        [CUSTOMER],
        [_to_single_precision("probability").desc(), asc(PRODUCT)],
        k,
        "recommendation_rank",
    )
    cold_start = buyers.join(customer_groups, CUSTOMER, "anti").select(
        CUSTOMER, posexplode(best_sellers)
    )
    fallback = cold_start.select(
        CUSTOMER,
        (col("pos") + 1).alias("recommendation_rank"),
        col("col").alias(PRODUCT),
        constant_array([row["mass"] for row in best_seller_rows], "double")[
            col("pos")
        ].alias("probability"),
        lit(False).alias("bought_before"),
    )
    return fallback.unionByName(ranked)


def _prior_pseudocount(strengths: tuple[float, float]) -> Column:
    """Return a product's combined pseudocount from the group and global priors."""
    group_strength, global_strength = strengths
    return group_strength * coalesce("group_share", lit(0.0)) + global_strength * col(
        "mass"
    )


def _smoothed_probability(
    orders: Column, prior: Column, strengths: tuple[float, float]
) -> Column:
    return (orders + prior) / (col("total") + sum(strengths))


def _to_single_precision(score: Column | str) -> Column:
    """Cast a score to single precision so that floating-point summation order does not affect tie-breaking."""
    return as_column(score).cast("float")


def _lookup(pairs: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join materialized customer-product rows to a lookup table."""
    return lookup_join(
        pairs, lookup, keys, "inner", spread_by=[CUSTOMER, PRODUCT], census=pairs
    )
