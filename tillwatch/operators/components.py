"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.scratch import materialize, release, releasing


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every connected `node` with its `component`, identified by one representative node.

    `input_edges` holds undirected edges as `node` and `neighbour`. In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant fraction each time, so even a chain of n nodes takes about log n iterations. The hash changes
    only every second iteration, so after a hub merges, all its neighbours can join it in the next one.
    """
    edges = materialize(_to_symmetric_edges(input_edges))
    mappings = []
    while not edges.isEmpty():
        candidate = F.explode(F.array("node", "neighbour")).alias("choice")
        rank = F.struct(
            F.xxhash64(F.lit(f"order {len(mappings) // 2}"), "choice"), "choice"
        )
        mapping = materialize(
            edges.select("node", candidate)
            .groupBy("node")
            .agg(F.min(rank)["choice"].alias("component"))
        )
        mappings.append(mapping)
        canonical_edges = edges.filter(F.col("node") < F.col("neighbour"))
        contracted = _relabel(
            _relabel(canonical_edges, "node", "neighbour", mapping),
            "neighbour",
            "node",
            mapping,
        )
        previous_edges = edges
        edges = materialize(_to_symmetric_edges(contracted))
        release(previous_edges)

    if not mappings:
        release(edges)
        return create_empty_df(
            input_edges.sparkSession, edges.toDF("node", "component").schema
        )
    with releasing() as keep:
        labels = keep(
            reduce(
                lambda acc, mapping: _relabel(mapping, "component", "node", acc),
                reversed(mappings),
            )
        )
    release(edges, *mappings)
    return labels


def _to_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, excluding self-loops."""
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(both_directions)
        .distinct()
    )


def _relabel(
    rows: DataFrame, column: str, salt_column: str, labels: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(
        rows, labels.toDF(column, "label"), [column], [salt_column], "left"
    )
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")
