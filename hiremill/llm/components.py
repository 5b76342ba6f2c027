"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two integer columns. Each round points every node's larger, then its
    smaller neighbours to the smallest node it knows, until every link ends at its
    component's smallest node. The rounds grow with the logarithm of the longest path.
    A round's links are written to the shared folder, never held on the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = materialize(links, "links")
    seen = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(nearest, "a")
        links = materialize(smaller.select("b", "low").where("b > low").union(nearest).distinct().toDF("a", "b"), "links")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        links.select("b", "b").distinct())
