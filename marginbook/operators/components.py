"""Find the connected components of a graph from its edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain: each step
rehashes the nodes and merges every node into its lowest-ranked neighbour. This removes a constant
fraction of the nodes on average, so even a long chain takes a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.skew import lookup_join
from marginbook.runtime.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every `node` with its `component`, identified by a representative node.

    `edge_list` must have two columns of the same type. Nodes with only self-loops are omitted.
    """
    edges = _stage_edges(edge_list.toDF("a", "b"))
    merges = []
    while not edges.isEmpty():
        merges.append(
            stage(_find_merge_targets(edges, step=len(merges)), "merge-targets")
        )
        edges = _stage_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = stage(_relabel(merge, "component", labels), "components")
    return labels


def _stage_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(undirected.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    # The first step ranks nodes by value, so a star centred on its lowest node contracts in one step.
    rank_exprs = [
        f"struct({f'xxhash64({step}, {endpoint})' if step else 0} AS rank, {endpoint} AS target)"
        for endpoint in "ab"
    ]
    min_rank_expr = f"least({', '.join(rank_exprs)})"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_rank_expr} AS ranked")
        .groupBy("node")
        .agg(F.expr("min(ranked).target AS component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabelled = lookup_join(
        df, labels.select("node", "component").toDF(column, "_label"), column, "left"
    )
    return relabelled.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
