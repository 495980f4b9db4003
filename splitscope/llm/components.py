"""Connected components of a table of links, without a graph in any one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.session import release_finished, work_path


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder; Spark then knows their size and sends small tables to all tasks in joins."""
    path = work_path(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _roots(parents: DataFrame) -> DataFrame:
    """``node, component``: where each node ends up by following ``node, component`` to ever smaller nodes.

    Every turn doubles the length of the way that a node has gone.
    """
    while True:
        further = parents.toDF("component", "next")
        moved = _stored(parents.join(further, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")))
        parents = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return parents


def _renamed(links: DataFrame, names: DataFrame) -> DataFrame:
    """Links ``a, b`` between the components of their ends, the larger name first; links inside one go."""
    ends = links.join(names.toDF("a", "_a"), "a", "left").join(names.toDF("b", "_b"), "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
    return ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links`` (columns ``a, b``) tie to another; a component is named by its smallest node.

    Each turn ties every node to its smallest neighbour, if that is smaller than
    itself, follows these ties to their ends and goes on with the links that are left
    between different ends. Only minima are gathered by node, so a node with very
    many links is no bottleneck.
    """
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    found = links.where("false").toDF("node", "component")
    while not links.isEmpty():
        roots = _roots(_stored(links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")))
        tied = found.join(roots.toDF("component", "root"), "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        found = _stored(tied.unionAll(roots))
        links = _stored(_renamed(links, roots))
        release_finished(links.sparkSession)
    names = found.select("component").distinct()
    return _stored(found.unionAll(names.select("component", "component")))


def join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components of ``found`` (``node, component``) after adding ``links``; only links between components are solved."""
    between = _stored(_renamed(links, found))
    if between.isEmpty():
        return found
    merged = connected_components(between)
    moved = found.join(merged.toDF("component", "target"), "component", "left").select(
        "node", F.coalesce("target", "component").alias("component"))
    return _stored(moved.unionAll(merged.join(found, "node", "left_anti")))
