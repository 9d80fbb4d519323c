"""Connected components, spanning forests and matchings for graphs whose edges are stock pairs.

Each operator shrinks the graph in distributed iterations until no edges remain. A node's edges are
only reduced through partial aggregation, so even a hub with a third of all edges causes no task skew.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    scratch_table,
    union_all,
)
from relval.functions.pairs import PAIR, explode_legs


class _UnionFind:
    """Disjoint sets of nodes."""

    def __init__(self):
        self.parent = {}

    def root(self, node: str) -> str:
        parent = self.parent
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def link(self, first: str, second: str) -> bool:
        """Merge the sets containing the two nodes and return whether they were disjoint."""
        first = self.root(first)
        second = self.root(second)
        self.parent[max(first, second)] = min(first, second)
        return first != second


def _merge_ends(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Relabel edge endpoints using the (node, group) mapping in ``groups`` and drop edges within a group."""
    attribute_columns = [name for name in edges.columns if name not in PAIR]
    return (
        edges.join(groups.toDF("stock1", "group1"), "stock1")
        .join(groups.toDF("stock2", "group2"), "stock2")
        .where("group1 != group2")
        .selectExpr(
            "least(group1, group2) AS stock1",
            "greatest(group1, group2) AS stock2",
            *attribute_columns,
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two columns of ``edges`` with a representative node of its ``component``.

    Each iteration contracts every node into the first node of its neighbourhood under a new pseudo-random order.
    This takes a logarithmic number of iterations regardless of graph diameter (Łącki et al., 2018).
    """
    remaining_edges = materialize_with_metrics(edges.toDF(*PAIR))
    contractions = []
    while remaining_edges.rows or not contractions:
        leaders = materialize_with_metrics(
            remaining_edges.frame.selectExpr(
                "explode(array(stock1, stock2)) AS node", *PAIR
            )
            .selectExpr("node", "explode(array(stock1, stock2)) AS neighbour")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(neighbour, xxhash64(neighbour, {len(contractions)})) AS leader"
                )
            )
        )
        contractions.append(leaders)
        remaining_edges = materialize_with_metrics(
            _merge_ends(remaining_edges.frame, leaders.hinted()).distinct(),
            scratch_table,
        )

    labels = contractions.pop()
    for leaders in reversed(contractions):
        propagated_labels = leaders.frame.join(
            labels.hinted().toDF("leader", "component"), "leader", "left"
        )
        labels = materialize_with_metrics(
            propagated_labels.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        )
    return labels.frame.toDF("node", "component")


def assign_clusters(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ticker's cluster ID (the minimum ticker in its connected component), cluster size and degree."""
    degrees = (
        edges.select(explode_legs()).groupBy("ticker").agg(F.count("*").alias("degree"))
    )
    nodes = materialize(
        tickers.join(
            find_connected_components(edges.select(*PAIR)).toDF("ticker", "component"),
            "ticker",
            "left",
        )
        .join(degrees, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(component, ticker) AS component",
            "coalesce(degree, 0) AS degree",
        )
    )
    cluster_stats = nodes.groupBy("component").agg(
        F.min("ticker").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return nodes.join(cluster_stats, "component").select(
        "ticker", "cluster_id", "cluster_size", "degree"
    )


def find_maximum_spanning_forest(edges: DataFrame, weight: str) -> DataFrame:
    """Return the edges of the maximum spanning forest, breaking ties by the first pair in byte order.

    An edge that closes a cycle within a sorted batch cannot be in the forest, so most edges are pruned before
    any shuffle. Borůvka iterations then select each tree's heaviest outgoing edge and merge the trees it connects.
    """
    edges = edges.where(
        F.col(weight).isNotNull() & (F.col("stock1") != F.col("stock2"))
    )
    # Merging trees relabels `stock1` and `stock2`, so `leg1` and `leg2` preserve the original pair.
    edges = edges.selectExpr(
        *PAIR, f"-{weight} AS cost", "stock1 AS leg1", "stock2 AS leg2"
    )
    sort_columns = ["cost", "leg1", "leg2"]
    min_cost_edge = F.min(F.struct(*sort_columns, *PAIR)).alias("edge")

    def drop_cycle_edges(batch: pd.DataFrame) -> pd.DataFrame:
        forest, batch = _UnionFind(), batch.sort_values(sort_columns)
        return batch[
            [
                forest.link(*endpoints)
                for endpoints in zip(batch["stock1"], batch["stock2"])
            ]
        ]

    remaining_edges = materialize_with_metrics(
        edges.mapInPandas(lambda batches: map(drop_cycle_edges, batches), edges.schema)
    )
    forest_edges = [remaining_edges.frame.where(F.lit(False))]
    while remaining_edges.rows:
        best_edge_per_tree = (
            remaining_edges.frame.select("*", explode_legs())
            .groupBy("ticker")
            .agg(min_cost_edge)
        )
        forest_edges.append(materialize(best_edge_per_tree.select("edge.*").distinct()))
        contracted_edges = _merge_ends(
            remaining_edges.frame,
            broadcast_if_small(
                find_connected_components(forest_edges[-1].select(*PAIR))
            ),
        )
        remaining_edges = materialize_with_metrics(
            contracted_edges.groupBy(*PAIR).agg(min_cost_edge).select("edge.*"),
            scratch_table,
        )
    return union_all(forest_edges).selectExpr(
        "leg1 AS stock1", "leg2 AS stock2", f"-cost AS {weight}"
    )


def find_greedy_matching(edges: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Greedily select edges with no shared endpoints, in order of ``sort_columns``, which must break all ties.

    An edge that ranks first at both endpoints is always in the matching. Each iteration therefore selects all
    such edges at once and drops every edge incident to a matched ticker (Preis, 1999).
    """
    first_edge = F.min(
        F.struct(
            *sort_columns, *(name for name in edges.columns if name not in sort_columns)
        )
    ).alias("edge")
    remaining_edges = materialize_with_metrics(edges)
    matched_edges = [remaining_edges.frame.where(F.lit(False))]
    while remaining_edges.rows:
        best_edge_per_ticker = (
            remaining_edges.frame.select("*", explode_legs())
            .groupBy("ticker")
            .agg(first_edge)
        )
        mutual_best_edges = materialize_with_metrics(
            best_edge_per_ticker.groupBy("edge")
            .count()
            .where("count = 2")
            .select("edge.*")
        )
        matched_edges.append(mutual_best_edges.frame)
        matched_tickers = mutual_best_edges.hinted().select(F.explode(F.array(*PAIR)))
        first_leg_unmatched = remaining_edges.frame.join(
            matched_tickers.toDF("stock1"), "stock1", "left_anti"
        )
        remaining_edges = materialize_with_metrics(
            first_leg_unmatched.join(
                matched_tickers.toDF("stock2"), "stock2", "left_anti"
            )
        )
    return union_all(matched_edges)
