"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, the edge count never grows, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame

from lendgauge.functions.columns import aliased_columns
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group nodes that share a link, directly or transitively.

    Takes rows of `node` and `link`. Returns `node`, `component` (its minimum node) and `size` for every node
    that is connected to another. The members of a link are only ever paired with its minimum node.
    """
    memberships = materialize(memberships, "links")
    link_bounds = memberships.groupBy("link").agg(
        *aliased_columns(low="min(node)", highest="max(node)")
    )
    edges = salted_join(
        memberships, link_bounds.filter("low < highest"), ["link"], "node"
    )
    stars = _contract_to_stars(
        edges.filter("node > low").selectExpr("node as high", "low")
    )

    sizes = stars.groupBy(*aliased_columns(component="low")).agg(
        *aliased_columns(size="count(*) + 1")
    )
    leaves = salted_join(
        stars.selectExpr("high as node", "low as component"),
        sizes,
        ["component"],
        "node",
    )
    return sizes.selectExpr("component as node", "component", "size").unionByName(
        leaves
    )


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Given `(high, low)` edges, map each `node` that can reach a lower one to its minimum reachable node, `lowest`."""
    return _contract_to_stars(edges).selectExpr("high as node", "low as lowest")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `(high, low)` edges until each node points directly to the minimum node of its component."""
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_tangled="any(points_down) and count(*) > 1")
    )
    return nodes.filter("is_tangled").isEmpty()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(*aliased_columns(**{node_alias: "high"})).agg(
        *aliased_columns(lowest="min(low)")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the higher neighbours of each node to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), ["low"], "high", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) as low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), ["high"], "low")
    return joined.selectExpr("if(low = lowest, high, low) as high", "lowest as low")
