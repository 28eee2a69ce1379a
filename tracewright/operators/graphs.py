"""Find tree roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to a scratch table. Its joins are plain shuffle joins, so adaptive
query execution can split skewed partitions when many nodes point to the same node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from tracewright.operators.frames import union_by_name
from tracewright.sources.scratch import materialize

_MAX_POINTER_JUMPS = 48


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find each node's `root` and the number of `hops` to it, given rows of (node, parent, parent_is_root, ...).

    Every non-root parent must have its own row. Uses pointer jumping: each iteration points unresolved
    nodes to their ancestor's ancestor, so a chain of length n takes log2(n) iterations.
    """
    state = parent_links.withColumnsRenamed(
        {"parent": "root", "parent_is_root": "_done"}
    )
    state = state.withColumn("hops", lit(1).cast("long"))
    is_done = col("_done")
    for _ in range(_MAX_POINTER_JUMPS):
        state = materialize(state)
        if state.filter(~is_done).isEmpty():
            return state.drop("_done")
        ancestors = state.select(
            col("node").alias("root"), struct("root", "hops", "_done").alias("_next")
        )
        updates = {
            "root": col("_next.root"),
            "hops": col("hops") + col("_next.hops"),
            "_done": col("_next._done"),
        }
        state = union_by_name(
            state.filter(is_done),
            state.filter(~is_done)
            .join(ancestors, "root")
            .withColumns(updates)
            .drop("_next"),
        )
    raise ValueError("the parent links contain a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edges (a, b), labelling each component by its smallest node.

    Each iteration links every node to the minimum of itself and its neighbours, then contracts the
    resulting trees to their roots. Any two iterations at least halve the nodes of an unresolved component.
    """
    min_node = least("a", "b")
    max_node = greatest("a", "b")
    labels = None
    while True:
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_node.alias("parent")
        )
        parent_links = endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
        roots = find_roots(
            parent_links.withColumn("parent_is_root", col("parent") == col("node"))
        ).select("node", "root")
        labels = (
            roots.toDF("node", "component")
            if labels is None
            else _replace_with_roots(labels, "component", roots)
        )
        contracted_edges = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        ).filter(col("a") != col("b"))
        edges = materialize(
            contracted_edges.select(min_node.alias("a"), max_node.alias("b")).distinct()
        )
        if edges.isEmpty():
            return labels


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)
