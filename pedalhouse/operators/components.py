"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pedalhouse.storage import materialize, materialize_and_measure, release

_ENDPOINT_COLUMNS = ("lesser_end", "greater_end")

# A dense graph contracts to its minimum-hash node within a few passes if the seed stays fixed.
PASSES_BEFORE_RESEED = 4


def connected_components(
    edges: DataFrame, endpoint_cols: Sequence[str], graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node in it) and ``component_size``.

    ``endpoint_cols`` names the two node columns of ``edges``; the non-null ``graph_keys`` identify
    independent graphs. Each pass merges every node into its minimum-hash neighbour and rewrites
    the edges between the merged nodes. Later passes reseed the hash, which shrinks even a path
    graph by a constant factor, so the number of passes is logarithmic. No task collects all of a
    node's edges.
    """
    is_non_loop = col(_ENDPOINT_COLUMNS[0]) != col(_ENDPOINT_COLUMNS[1])
    edges, metrics = materialize_and_measure(
        edges.select(*graph_keys, *_sort_endpoints(endpoint_cols)).distinct(),
        "links",
        open=count_if(is_non_loop),
    )
    merge_history: list[DataFrame] = []
    while metrics["open"] or not merge_history:
        seed = max(len(merge_history) + 1, PASSES_BEFORE_RESEED)
        merge_history.append(
            materialize(_find_min_neighbours(edges, graph_keys, seed), "merges")
        )
        contracted = edges.filter(is_non_loop)
        for endpoint in _ENDPOINT_COLUMNS:
            contracted = _relabel(contracted, endpoint, merge_history[-1], graph_keys)
        contracted, metrics = materialize_and_measure(
            contracted.filter(is_non_loop)
            .select(*graph_keys, *_sort_endpoints(_ENDPOINT_COLUMNS))
            .distinct(),
            "links",
            open=count("*"),
        )
        release(edges)
        edges = contracted

    # Resolve merges in reverse order so each join is no larger than the graph in that pass.
    members = merge_history[-1]
    for merges in reversed(merge_history[:-1]):
        members = _relabel(merges, "merged_into", members, graph_keys)
    members = materialize(members, "members")
    release(edges, *merge_history)
    components = members.groupBy(*graph_keys, "merged_into").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    # AQE can split a giant component's skewed partition only if the other join side is a plain scan.
    components = materialize(components, "components")
    return members.join(components, [*graph_keys, "merged_into"]).drop("merged_into")


def _sort_endpoints(endpoint_cols: Sequence[str]) -> list[Column]:
    return [
        least(*endpoint_cols).alias(_ENDPOINT_COLUMNS[0]),
        greatest(*endpoint_cols).alias(_ENDPOINT_COLUMNS[1]),
    ]


def _find_min_neighbours(
    edges: DataFrame, graph_keys: Sequence[str], seed: int
) -> DataFrame:
    min_endpoint = least(
        *[
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
            for endpoint in _ENDPOINT_COLUMNS
        ]
    )
    return (
        edges.select(
            *graph_keys,
            explode(array(*_ENDPOINT_COLUMNS)).alias("node"),
            min_endpoint.alias("lesser")
        )
        .groupBy(*graph_keys, "node")
        .agg(F.min("lesser")["name"].alias("merged_into"))
    )


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    labels = merges.select(*graph_keys, "node", "merged_into").toDF(
        *graph_keys, column, "label"
    )
    return (
        df.join(labels, [*graph_keys, column], "left")
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )
