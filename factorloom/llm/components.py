"""Connected components of a graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by

from factorloom.functions.arrays import splitmix64_hash
from factorloom.functions.draws import hash_bucket
from factorloom.llm.workspace import Workspace
from factorloom.operators.graph import remap_values


def find_connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_block: int = 500_000
) -> DataFrame:
    """Return ``(old, new)`` rows mapping nodes connected by edges ``(a, b)`` to one component id.

    Edges are hash-partitioned into evenly sized blocks, regardless of node degree. Each block
    contracts its local components to the node with the lowest random priority, and the contracted
    graph is repartitioned. Even a long chain takes only a logarithmic number of iterations.
    """
    mappings = []
    while True:
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = workspace.save(edges.distinct() if mappings else edges)
        n_blocks = max(1, math.ceil(edges.count() / edges_per_block))
        blocks = edges.withColumns(
            {"block": hash_bucket(n_blocks, "a", "b"), "seed": lit(len(mappings))}
        )
        merged = blocks.groupBy("block").applyInArrow(
            _merge, "old long, new long, draw long"
        )
        if n_blocks == 1:
            break
        representative = min_by("new", "draw").alias("new")
        mappings.append(workspace.save(merged.groupBy("old").agg(representative)))
        edges = remap_values(remap_values(edges, "a", mappings[-1]), "b", mappings[-1])
    components = workspace.save(merged.drop("draw"))
    for mapping in reversed(mappings):
        components = workspace.save(
            remap_values(mapping, "new", components), replacing=components
        )
    return components


def _merge(block: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
    )
    seed = np.uint64(block["seed"][0].as_py() << 56)
    priorities = splitmix64_hash(nodes.view(np.uint64) ^ seed).view(np.int64)
    order = np.argsort(priorities)
    nodes = nodes[order]
    priorities = priorities[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)

    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"old": nodes, "new": nodes[root], "draw": priorities[root]})
