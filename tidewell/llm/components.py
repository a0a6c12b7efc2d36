"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.skew import find_hot_keys, salted_join, summarize_by_key
from tidewell.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` connected to another, with the smallest reachable node id as its ``component``.

    ``edges`` has two integer columns. Each iteration labels every node with the lowest-ranked of itself and its
    neighbours, then merges nodes with the same label. The first ranks by id, which collapses stars centred on their
    smallest id. Later ones rank at random, so even a path graph converges in a logarithmic number of iterations.
    """
    labels = materialize(_contract_graph(materialize(_edges(edges)), 0))
    components = summarize_by_key(labels, "name", F.min("node").alias("component"))
    return salted_join(
        labels, components, "name", find_hot_keys(components, "name"), "node"
    ).select("node", "component")


def _edges(pairs: DataFrame) -> DataFrame:
    without_self_loops = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _contract_graph(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each ``node`` with its component's representative node, in the ``name`` column."""

    def build_sort_key(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(iteration)) if iteration else F.col(node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("first"),
    )
    node_summary = summarize_by_key(
        endpoints, "node", F.min("first")["id"].alias("name")
    )
    hot_keys = find_hot_keys(node_summary, "node")
    labels = node_summary.select("node", "name")

    relabelled_edges = salted_join(edges, labels.toDF("a", "new_a"), "a", hot_keys, "b")
    relabelled_edges = salted_join(
        relabelled_edges, labels.toDF("b", "new_b"), "b", hot_keys, "a"
    )
    contracted_edges = materialize(
        _edges(relabelled_edges.select("new_a", "new_b")).distinct()
    )
    if contracted_edges.isEmpty():
        return labels
    final_labels = _contract_graph(contracted_edges, iteration + 1).toDF(
        "name", "last_name"
    )
    relabelled_nodes = salted_join(
        labels, final_labels, "name", hot_keys, "node", "left"
    )
    return relabelled_nodes.select(
        "node", F.coalesce("last_name", "name").alias("name")
    )
