"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows. A node's neighbours are aggregated to their minimum and never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.operators.joins import Lookup, join_lookup
from roundstats.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map `node` to `component`, the smallest node it is connected to.

    `edges` has two columns of non-null node ids. The smallest node of each component is omitted from the result.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if not min_neighbours.n_rows:
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, min_neighbours))


def _find_min_neighbours(edges: DataFrame) -> Lookup:
    """Find the minimum neighbour of each node that has a smaller neighbour and a degree above 1.

    An empty result means convergence: every component is a star centred on its smallest node.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    unconverged = nodes.filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
    return Lookup.of(unconverged.select(F.col("node").alias("low"), "least"))


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = Lookup.of(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = join_lookup(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return materialize(new_edges.distinct())
