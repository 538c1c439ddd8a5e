"""Connected components by randomized contraction.

Each iteration hashes the nodes with a new seed, maps each node to a leader (the node with the lowest
hash among itself and its neighbours), and rewrites the edges to connect leaders. The graph shrinks by a
constant factor on average, so a chain of n nodes takes about log n iterations, each cheaper than the last.
See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lakelevel.operators.skew import HOT_KEY_ROWS, lookup_join
from lakelevel.scratch import materialize, materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` in a two-column edge list with its ``component``.

    The component id is an arbitrary node in that component.
    """
    edges, n_edges = materialize_counted(_simplify_edges(edges.toDF("a", "b")))
    iterations = []
    while True:
        leaders = materialize(_elect_leaders(edges, seed=len(iterations)))
        iterations.append((leaders, n_edges))
        contracted = _follow(
            _follow(edges, "a", leaders, n_edges), "b", leaders, n_edges
        )
        edges, n_edges = materialize_counted(_simplify_edges(contracted))
        if n_edges == 0:
            break

    components, _ = iterations.pop()
    for leaders, n_edges in reversed(iterations):
        components = _follow(leaders, "leader", components, n_edges)
    return components.toDF("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("leader")
    )


def _follow(rows: DataFrame, name: str, leaders: DataFrame, n_edges: int) -> DataFrame:
    """Replace the node in column ``name`` with its leader, if it has one."""
    lookup = leaders.toDF(name, "__leader")
    if n_edges < HOT_KEY_ROWS:
        joined = rows.join(lookup, name, "left")
    else:
        joined = lookup_join(rows, lookup, [name], "left")
    return joined.withColumn(name, coalesce("__leader", name)).select(*rows.columns)
