"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the lowest-ranked node among itself and its neighbours, then drops the resulting
self-loops. With a new pseudo-random ranking each time, at most three quarters of the nodes remain on average, so even
a long chain converges in a logarithmic number of iterations. Each iteration is materialized to shared scratch storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from millwright.operators.joins import hot_key_hashes, join_lookup
from millwright.sources.scratch import materialize, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another. `edges` must have two non-null integer columns."""
    remaining = write_scratch(_drop_self_loops(edges))
    mappings = []
    while remaining.count:
        node_labels = materialize(
            _label_by_min_neighbour(remaining.rows, len(mappings))
        )
        hot_hashes = hot_key_hashes(node_labels, ["node"], counted_in="degree")
        mappings.append(node_labels.drop("degree"))
        contracted = remaining.rows
        for _ in ("one end", "the other"):
            joined = join_lookup(
                contracted,
                mappings[-1],
                ["node"],
                row_id="neighbour",
                hot_hashes=hot_hashes,
            )
            contracted = joined.select(
                col("neighbour").alias("node"), col("component").alias("neighbour")
            ).distinct()
        remaining = write_scratch(_drop_self_loops(contracted))

    labels = mappings.pop() if mappings else remaining.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            row_id="node",
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").filter(col("node") != col("neighbour"))


def _label_by_min_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's `degree` and `component`, the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by node id, which contracts any star centred on its smallest node in a single step.
    """
    endpoints = [col("node"), col("neighbour")]
    ranks = [
        xxhash64(endpoint, lit(iteration)) if iteration else endpoint
        for endpoint in endpoints
    ]
    min_node = when(ranks[0] <= ranks[1], endpoints[0]).otherwise(endpoints[1])
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"),
        min_node.alias("first"),
        least(*ranks).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        min_by("first", "rank").alias("component"), count("*").alias("degree")
    )
