"""Connected components of a graph given by its links.

Two nodes are linked directly, or through a shared attribute (phones that share a
client IP); components are the transitive closure of that link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.session import materialize


def _nearer(pairs: DataFrame) -> DataFrame:
    """Link the neighbours of every node, and the node itself, to the least of them.

    ``pairs`` are ``u, v`` rows. The minima are combined inside each task before they
    move, and they are stored as a table before the join, so adaptive execution can
    split the neighbours of a node that has very many.
    """
    least = materialize(pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least_neighbours")
    return pairs.join(least, "u").select(F.col("v"), F.col("m"), F.col("u"))


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, least``: every node that has a link, with the least node it can reach.

    In each round every node first links its larger neighbours to the least node among its
    neighbours and itself, and then links itself and its smaller neighbours to the least
    of those. Links only ever move to smaller nodes and the number of links does not grow, so the
    rounds end without a limit, after about the logarithm of the longest chain, when
    every link leads straight to the least node of its component. Each round's links are a
    table in the checkpoint folder. A node with very many neighbours is spread over tasks.
    """
    links = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearer(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(larger, "larger_links")
        smaller = _nearer(larger)
        moved = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smaller.select("u", F.col("m").alias("v"))
        )
        links = materialize(moved.where("u != v").distinct(), "links")
        last, state = state, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == last:
            break
    roots = links.select(F.col("v").alias("u"), "v").distinct()
    return links.union(roots).select(F.col("u").alias("node"), F.col("v").alias("least"))


def connected_components(edges: DataFrame, node: str = "phone", via: str = "ip") -> DataFrame:
    """``node, grp``: each node with the least node (byte order) of its component.

    Nodes get numeric ids that follow their byte order (a parallel range sort, then
    ids that grow across the sorted tasks), so the least id is the least node. Every
    node of an attribute is linked to the attribute's least node, so no pairs of nodes are
    formed, and ``linked_groups`` joins these links.
    """
    pairs = materialize(edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct(), "pairs")
    ordered = pairs.select("n").distinct().orderBy("n")
    nodes = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), "nodes")
    numbered = materialize(pairs.join(nodes, "n").select("id", "v"), "edges")
    least = materialize(numbered.groupBy("v").agg(F.min("id").alias("m")), "least_nodes")
    groups = materialize(linked_groups(numbered.join(least, "v").select("id", "m"), "id", "m"), "groups")
    labels = nodes.join(groups, F.col("id") == F.col("node"), "left").select("n", F.coalesce("least", "id").alias("least"))
    names = nodes.select(F.col("id").alias("least"), F.col("n").alias("grp"))
    return labels.join(names, "least").select(F.col("n").alias(node), "grp")


def component_sizes(components: DataFrame, node: str = "phone") -> DataFrame:
    """Add ``size``: the number of nodes in each node's component.

    The components and their sizes are stored as tables before they are joined, so
    adaptive execution can split a component that holds most nodes.
    """
    components = materialize(components, "components")
    sizes = materialize(components.groupBy("grp").agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return components.join(sizes, "grp").select(node, "grp", "size")
