"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from abasto.operators.skew import join_lookup
from abasto.session import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for a two-column edge list.

    The smallest id of each component is omitted. Each step is a min aggregation and a salted join
    and never collects a node's neighbours, so a component can be arbitrarily large.
    """
    high = greatest(*pairs.columns)
    low = least(*pairs.columns)
    edges = pairs.filter(high != low).select(high.alias("high"), low.alias("low"))
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
    return edges.select(col("high").alias("id"), col("low").alias("component_id"))


def _with_parent(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``parent``: the smallest id among each edge's ``endpoint`` node and its neighbours."""
    parents = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("parent")
    )
    joined = join_lookup(edges, parents, [endpoint], "left")
    return joined.withColumn("parent", coalesce("parent", endpoint))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its parent."""
    return (
        _with_parent(edges, "low").select("high", col("parent").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its parent."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parent = _with_parent(edges, "high")
    return edges_with_parent.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_high = col("end") == "high"
    role_count = count_if(is_high) + bool_or(~is_high).cast("long")
    return (
        not endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
    )
