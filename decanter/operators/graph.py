"""Connected components of a graph given as a table of edges, and product
families as components of the item-description graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Joins every larger neighbour of a node to the node's least neighbour."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Joins a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node that points anywhere points at one root only."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 or out = 1 and into = 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its least node.

    ``edges`` has two columns of one type, in any direction; rows with a null
    are ignored. Alternates large-star and small-star steps until each node
    points at its root, which takes a number of rounds logarithmic in the
    longest path in practice, whatever the order of the labels. A step is an
    aggregation and a join, so a node with very many neighbours is split over
    tasks. Each round is written to the shared folder and read back, which
    keeps plans and size estimates small.
    """
    a, b = edges.columns
    current = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "edges",
    )
    while not _only_stars(current):
        current = stored(_small_star(_large_star(current)), "edges")
    roots = current.select(F.col("v").alias("node")).distinct()
    alone = edges.select(F.col(a).alias("node")).where(F.col(a) == F.col(b)).distinct().join(
        current.select(F.col("u").alias("node")).unionByName(roots), "node", "left_anti"
    )
    return (
        current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .unionByName(roots.unionByName(alone).withColumn("component", F.col("node")))
    )


def description_components(sales: DataFrame) -> DataFrame:
    """Per non-NULL item number: the least item number of its component and
    the numbers of items and descriptions in that component.

    Items are linked through the least item of each description they share, so
    a description with many items costs one edge per item, not one per pair.
    """
    pairs = stored(
        sales.where(F.col("item_number").isNotNull()).select("item_number", "description").distinct(), "items"
    )
    described = pairs.where(F.col("description").isNotNull())
    first = described.groupBy("description").agg(F.min("item_number").alias("first_item"))
    edges = described.join(first, "description").select("item_number", "first_item")
    found = connected_components(edges)
    labels = stored(
        pairs.select("item_number").distinct()
        .join(found, F.col("item_number") == F.col("node"), "left")
        .select("item_number", F.coalesce("component", "item_number").alias("component_id")),
        "components",
    )
    items = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("items"))
    descriptions = (
        first.join(labels, F.col("first_item") == F.col("item_number"))
        .groupBy("component_id").agg(F.count(F.lit(1)).alias("descriptions"))
    )
    return (
        labels.join(items, "component_id")
        .join(descriptions, "component_id", "left")
        .select("item_number", "component_id", "items", F.coalesce("descriptions", F.lit(0).cast("bigint")).alias("descriptions"))
    )
