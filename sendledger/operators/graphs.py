"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero
from sendledger.operators.joins import (
    null_safe_join,
    union_by_name,
    add_group_aggregates,
)
from sendledger.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given one (``node``, ``parent``) row per non-root node.

    Both are null for a node whose path leads into a cycle. Each iteration uses pointer jumping to extend
    every unresolved path by its ancestor's path, doubling its length. While any unresolved path leads to
    a root, each iteration resolves at least one, so an iteration that resolves none leaves only cycles.
    ``edges`` is read twice.
    """
    initial_depth = F.lit(1).cast("bigint").alias("depth")
    active_paths = edges.select(
        "node",
        F.col("parent").alias("root"),
        initial_depth,
        F.lit(False).alias("ended"),
    )
    resolved_paths = []
    while True:
        paths = materialize(
            _pointer_jump(active_paths, union_by_name(active_paths, *resolved_paths))
        )
        active_paths = paths.filter(~F.col("ended"))
        resolved_paths.append(paths.filter("ended"))
        any_resolved, all_resolved = paths.agg(
            F.bool_or("ended"), F.bool_and("ended")
        ).first()
        if all_resolved or not any_resolved:
            return union_by_name(*resolved_paths, active_paths.select("node")).drop(
                "ended"
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component as ``root``, given (``node``, ``other``) edges.

    The roots themselves are omitted. Each iteration applies the large-star and small-star steps of Kiveris
    et al. (2014) until only stars remain: it replaces each edge's smaller endpoint with that endpoint's
    smallest neighbour, then links each node's smaller neighbours to their minimum. The edge count never grows.
    """
    edges = _canonicalize_edges(edges)
    while True:
        min_neighbours = (
            edges.groupBy("node").agg(F.min("other")).toDF("other", "smallest")
        )
        large_star_edges = null_safe_join(
            edges, min_neighbours, ["other"], "left"
        ).select("node", F.coalesce("smallest", "other"))
        edges_with_min = add_group_aggregates(
            large_star_edges.toDF("node", "other"),
            ["node"],
            F.min("other").alias("smallest"),
        )
        larger_endpoint = F.when(
            F.col("other") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("other"))
        edges = materialize(
            edges_with_min.select(
                larger_endpoint.alias("node"), F.col("smallest").alias("other")
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")


def _pointer_jump(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    ancestor_paths = all_paths.select(
        F.col("node").alias("root"), F.struct("root", "depth", "ended").alias("onward")
    )
    return active_paths.join(ancestor_paths, "root", "left").select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + coalesce_zero("onward.depth")).alias("depth"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge has degree 1."""
    endpoints = union_by_name(
        edges.select("node", F.lit(True).alias("is_upper")),
        edges.select(F.col("other").alias("node")),
    )
    violation_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_upper") & (F.count("*") > 1)).alias("is_tangled")
    )
    return violation_flags.filter("is_tangled").count() == 0
