"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.staging import (
    broadcast_if_small,
    materialise,
    measure,
    write_scratch_table,
)

_ID_RANKED_PASSES = 2


def _contract_graph(edges_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Map each node to its minimum-rank neighbour (or itself), and return the mapping and the contracted edges."""
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranks = {
        endpoint: f"xxhash64({endpoint}, {seed})" if seed >= _ID_RANKED_PASSES else "0"
        for endpoint in adjacency_df.columns
    }
    candidates = (
        f"named_struct('rank', {rank}, 'id', {endpoint})"
        for endpoint, rank in ranks.items()
    )
    mapping_df, metrics = measure(
        adjacency_df.groupBy("node").agg(
            *to_columns(component=f"min(least({', '.join(candidates)})).id")
        ),
        nodes="count(*)",
    )
    for endpoint in ("a", "b"):
        lookup_df = broadcast_if_small(
            mapping_df.toDF(endpoint, f"new_{endpoint}"), metrics["nodes"]
        )
        edges_df = lookup_join(edges_df, lookup_df, endpoint, "inner")
    contracted_df = edges_df.filter("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return mapping_df, contracted_df.distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node of its ``component``.

    The first passes rank nodes by ID, which resolves components whose minimum node is close to all others.
    Later passes rank by a reseeded hash, shrinking the graph by a constant factor on average, so
    even a long chain converges in a logarithmic number of passes.
    """
    edges_df = materialise(edges_df.toDF("a", "b"))
    mappings = []
    for seed in count():
        mapping_df, contracted_df = _contract_graph(edges_df, seed)
        mappings.append(mapping_df)
        edges_df, edge_count = write_scratch_table(contracted_df)
        if not edge_count:
            break
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("component", "later"), "component"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels_df
