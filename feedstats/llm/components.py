"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from feedstats.folders import materialize
from feedstats.operators.groups import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(id, root)``, return one row per node with the minimum id in its component as ``root``.

    The roots themselves are omitted. The number of iterations is logarithmic in the component size, and no step
    increases the edge count.
    """
    oriented_edges = edges.select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter("id != root").distinct(), "links")
    while True:
        has_multiple_roots, has_chains = _find_star_violations(edges)
        if not has_multiple_roots and not has_chains:
            return edges
        if has_multiple_roots:
            edges = materialize(_small_star(edges), "links")
        edges = materialize(_large_star(edges), "links")


def _find_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple roots, and whether any root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (id, upper)")
    node_stats = endpoints.groupBy("id").agg(
        F.sum("upper").alias("roots"), (F.min("upper") == 0).alias("is_root")
    )
    return node_stats.selectExpr(
        "bool_or(roots > 1)", "bool_or(roots > 0 AND is_root)"
    ).first()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined = salted_join(edges, _get_min_roots(edges), ["id"], ["root"])
    return joined.selectExpr(
        "if(root = least, id, root) AS id", "least AS root"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its root's minimum root, if there is one."""
    joined = salted_join(
        edges,
        _get_min_roots(edges).withColumnRenamed("id", "root"),
        ["root"],
        ["id"],
        "left",
    )
    return joined.select("id", coalesce("least", "root").alias("root")).distinct()
