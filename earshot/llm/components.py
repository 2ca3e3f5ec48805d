"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.joins import salted_join
from earshot.sources.staging import stage, staging_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    Edges connect columns ``a`` and ``b``. Self-loops are dropped, as are nodes with no other edge.

    Each iteration contracts the graph by mapping every node to the minimum of itself and its
    neighbours. The ordering alternates between id, which collapses stars in one step, and hash,
    which shortens chains by a constant factor. The number of iterations is therefore logarithmic,
    regardless of the graph's diameter.
    """
    with staging_scope() as scope:
        edges, mappings = stage(edges.select("a", "b").filter("a != b")), []
        for step in count():
            order = (
                F.struct(F.xxhash64("b", F.lit(step)), "b") if step % 2 else F.col("b")
            )
            endpoints = edges.selectExpr(
                "explode(array(a, b)) AS node", "array(a, b) AS ends"
            )
            nbrs = endpoints.selectExpr("node", "explode(ends) AS b")
            mappings.append(
                stage(nbrs.groupBy("node").agg(F.min_by("b", order).alias("target")))
            )
            edges = _relabel_endpoint(
                _relabel_endpoint(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
            )
            edges = stage(edges.filter("a != b"))
            if edges.isEmpty():
                break

        roots = mappings.pop()
        for mapping in reversed(mappings):
            pairs = _relabel_endpoint(mapping.toDF("a", "b"), "b", "a", roots)
            roots = stage(pairs.selectExpr("a AS node", "b AS target"))
        min_nodes = stage(roots.groupBy("target").agg(F.min("node").alias("component")))
        return scope.keep(
            stage(salted_join(roots, min_nodes, "target", ["node"]).drop("target"))
        )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, other: str, mapping: DataFrame
) -> DataFrame:
    """Replace ``endpoint`` with its target in ``mapping``, if any, and deduplicate the edges."""
    joined = salted_join(
        edges, mapping.toDF(endpoint, "target"), endpoint, [other], "left"
    )
    return joined.select(
        other, F.coalesce("target", endpoint).alias(endpoint)
    ).distinct()
