"""Graph algorithms on the bipartite user-item rating graph.

Small tables are materialized before they are joined to the edges. Spark then knows their size and
can split skewed partitions, which it cannot do when joining directly against an aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, when, xxhash64

from factorloom.model import ENTITY_KEYS, ITEM, PAIR_KEYS, SIDES, USER, Side
from factorloom.operators.ratings import entity_counts
from factorloom.sources.storage import ScratchSpace, materialize


def find_k_core(ratings: DataFrame, min_partners: int) -> DataFrame:
    """Return the ratings in the k-core, the largest subgraph with all degrees >= ``min_partners``.

    Nodes below the minimum degree are removed iteratively. Each iteration only decrements their
    neighbors' degrees, so the edges are written once.
    """
    with ScratchSpace(ratings.sparkSession) as scratch:
        edges = scratch.save(ratings.select(*PAIR_KEYS).distinct())
        degrees = scratch.save(entity_counts(edges))
        is_low_degree = col("n_ratings") < min_partners
        while not degrees.filter(is_low_degree).isEmpty():
            degree_terms = degrees.filter(~is_low_degree)
            for side in SIDES:
                removed_edges = edges.join(
                    _ids(degrees.filter(is_low_degree), side), side.key, "left_semi"
                )
                decrements = removed_edges.selectExpr(
                    f"'{side.other.name}'", side.other.key, "-1"
                )
                degree_terms = degree_terms.union(decrements)
            # Nodes that were already removed have only negative rows here.
            degree, is_present = (
                F.sum("n_ratings").alias("n_ratings"),
                F.max("n_ratings") > 0,
            )
            updated = degree_terms.groupBy(*ENTITY_KEYS).agg(
                degree, is_present.alias("present")
            )
            degrees = scratch.save(
                updated.filter("present").drop("present"), replacing=degrees
            )
        core_nodes = materialize(degrees)
    core_ratings = ratings
    for side in SIDES:
        core_ratings = core_ratings.join(_ids(core_nodes, side), side.key, "left_semi")
    return core_ratings.select(*ratings.columns)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each id's connected component, labeled by its lowest user id, and the component size.

    Every item is first merged into one of its users. The user graph is then reduced by randomized
    contraction, so even a long chain takes a logarithmic number of iterations.
    """
    with ScratchSpace(ratings.sparkSession) as scratch:
        item_nodes = scratch.save(
            ratings.groupBy("item_id").agg(F.min("user_id").alias("node"))
        )
        edges = ratings.join(item_nodes, "item_id").selectExpr(
            "user_id AS a", "node AS b"
        )
        user_nodes = ratings.selectExpr(
            "'user' AS side", "user_id AS entity_id", "user_id AS node"
        )
        members = user_nodes.distinct().union(
            item_nodes.selectExpr("'item'", "item_id", "node")
        )
        members = materialize(
            remap_values(members, "node", _contract_graph(edges, scratch))
        )
    is_user = col("side") == USER.name
    component_sizes = members.groupBy("node").agg(
        F.min(when(is_user, col("entity_id"))).alias("component_id"),
        count_if(is_user).alias("n_users"),
        count_if(col("side") == ITEM.name).alias("n_items"),
    )
    return members.join(materialize(component_sizes), "node").drop("node")


def _contract_graph(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return an ``(old, new)`` mapping from each connected node to its component's label."""
    mappings = []
    while True:
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = scratch.save(edges.distinct())
        if edges.isEmpty():
            break
        # Map each node to the node with the lowest hash among itself and its neighbors.
        candidates = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (old, new)")
        min_hash_node = min_by("new", xxhash64(lit(len(mappings)), "new")).alias("new")
        mappings.append(scratch.save(candidates.groupBy("old").agg(min_hash_node)))
        edges = remap_values(remap_values(edges, "a", mappings[-1]), "b", mappings[-1])
    labels = mappings.pop() if mappings else edges.toDF("old", "new")
    for mapping in reversed(mappings):
        labels = scratch.save(remap_values(mapping, "new", labels))
    return labels


def remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using an ``(old, new)`` mapping, keeping unmapped values."""
    joined = df.join(
        mapping.selectExpr(f"old AS {column}", "new AS _new"), column, "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _ids(entities: DataFrame, side: Side) -> DataFrame:
    return entities.filter(col("side") == side.name).select(
        col("entity_id").alias(side.key)
    )
