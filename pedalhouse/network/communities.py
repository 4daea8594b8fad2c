"""Community detection for service districts: groups of stations within which most trips stay.

Communities are first merged greedily by modularity gain (Clauset, Newman and Moore, 2004), then
refined by Louvain local moves (Blondel, Guillaume, Lambiotte and Lefebvre, 2008). Both phases run
as iterative joins and are guaranteed to terminate: each merge iteration reduces the number of
communities, and local moves are accepted only if they increase modularity. The result is
deterministic.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pedalhouse.functions.stations import normalize_route
from pedalhouse.network.components import ENDPOINT_COLUMNS
from pedalhouse.operators.components import connected_components
from pedalhouse.storage import materialize, materialize_and_measure, release

# Communities below this fraction of the total degree are too small for merge order to matter, so
# they can be merged in parallel.
LOW_DEGREE_FRACTION = 0.02

MOVE_RATE_PER_THOUSAND = 700


def station_communities(trips: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return each station's ``trip_ends`` and ``community``, labelled by its minimum member.

    Round trips are ignored, and every community is connected. The search stops when the total
    gain of all candidate moves is at most ``tolerance`` times the current modularity.
    """
    routes, metrics = materialize_and_measure(
        trips.groupBy(*normalize_route("departure_station", "return_station"))
        .agg(F.count("*").alias("weight"))
        .filter(col("station_a") != col("station_b")),
        "routes",
        total_degree=zeroifnull(F.sum("weight")) * 2,
    )
    total_degree = metrics["total_degree"]
    edges = routes.select(
        stack(lit(2), *ENDPOINT_COLUMNS, *reversed(ENDPOINT_COLUMNS)).alias(
            "node", "other"
        ),
        "weight",
    )
    degrees = materialize(_compute_degrees(edges), "degrees")
    members = _merge_communities(
        edges, degrees.withColumn("community", col("node")), total_degree
    )
    # Add zero-weight self-loops so a node's current community is always a candidate.
    edges = edges.union(degrees.select("node", "node", lit(0)))
    members = _move_nodes(edges, members, total_degree, tolerance)
    return degrees.toDF("station", "trip_ends").join(
        _split_disconnected_communities(members, routes), "station"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("degree"))


def _merge_communities(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> DataFrame:
    """Merge communities until no merge increases modularity.

    Each iteration applies the best merge overall. Each low-degree community also merges into its
    best neighbour, provided that neighbour has a higher degree and is not itself moving.
    """
    while True:
        candidates, metrics = materialize_and_measure(
            _find_best_merges(edges, total_degree),
            "partners",
            best=min_by(array("node", "other"), struct("loss", "node", "other")),
        )
        if not metrics["best"]:
            release(edges, candidates)
            return members
        target, source = metrics["best"]
        low_degree_merges = candidates.filter(
            col("may_follow") & ~col("node").isin(target, source)
        )
        merges = (
            low_degree_merges.join(
                low_degree_merges.select(col("node").alias("other")),
                "other",
                "left_anti",
            )
            .unionByName(candidates.filter(col("node") == source))
            .replace(source, target, ["other"])
            .select("node", "other")
        )
        contracted = _relabel(_relabel(edges, "node", merges), "other", merges)
        contracted = contracted.groupBy("node", "other").agg(
            F.sum("weight").alias("weight")
        )
        stale_dfs = edges, members, candidates
        edges = materialize(contracted, "arcs")
        members = materialize(_relabel(members, "community", merges), "members")
        release(*stale_dfs)


def _find_best_merges(edges: DataFrame, total_degree: int) -> DataFrame:
    """For each ``node``, return the neighbour ``other`` with the most negative ``loss``, if any."""
    degrees = _compute_degrees(edges)
    degree = col("degree")
    # Use integer arithmetic so ties are exact and are broken by name.
    weight, other_degree = (
        col(name).cast("decimal(18)") for name in ("weight", "other_degree")
    )
    loss = degree * other_degree - weight * total_degree
    loses_tiebreak = (degree == other_degree) & (col("node") > col("other"))
    can_merge_in_parallel = ((degree < other_degree) | loses_tiebreak) & (
        degree < LOW_DEGREE_FRACTION * total_degree
    )
    candidate = struct(
        loss.alias("loss"), "other", can_merge_in_parallel.alias("may_follow")
    )
    return (
        edges.filter(col("node") != col("other"))
        .join(degrees, "node")
        .join(degrees.toDF("other", "other_degree"), "other")
        .filter(loss < 0)
        .groupBy("node")
        .agg(F.min(candidate).alias("choice"))
        .select("node", "choice.*")
    )


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_degree: int, tolerance: float
) -> DataFrame:
    """Move individual nodes between communities until modularity converges.

    Moving all nodes at once could oscillate indefinitely, so nodes are sampled by hash. An
    iteration that does not increase modularity is rolled back and retried at half the sampling
    rate. At a rate of zero only the node with the highest gain moves, which must increase
    modularity unless that gain is a rounding error.
    """
    best_state = nodes
    best_metrics = {"modularity": -1.0}
    move_rate = MOVE_RATE_PER_THOUSAND
    for seed in count():
        candidates, metrics = materialize_and_measure(
            _find_best_moves(edges, nodes, total_degree),
            "moves",
            promised=F.round(zeroifnull(F.sum("gain")), 10),
            modularity=F.round(zeroifnull(F.sum("modularity")), 10),
            keenest=min_by("node", struct(-col("gain"), "node")),
        )
        if metrics["modularity"] > best_metrics["modularity"]:
            release(best_state)
            best_state, best_metrics = candidates, metrics
            has_converged = metrics["promised"] <= max(
                tolerance * metrics["modularity"], 0
            )
        else:
            release(candidates)
            has_converged = not move_rate
            move_rate = move_rate // 2
        if has_converged:
            return best_state.select("node", col("own").alias("community"))
        is_sampled = pmod(xxhash64(lit(seed), "node"), lit(1000)) < move_rate
        should_move = (is_sampled | (col("node") == best_metrics["keenest"])) & (
            col("gain") > 0
        )
        community = when(should_move, col("best")).otherwise(col("own"))
        nodes = best_state.select("node", "degree", community.alias("community"))


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Return each node's ``own`` and ``best`` community, move ``gain`` and ``modularity`` term."""
    is_self_loop = col("node") == col("other")
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    community_weights = (
        edges.join(nodes.select(col("node").alias("other"), "community"), "other")
        .groupBy("node", "community")
        .agg(
            F.sum(when(~is_self_loop, col("weight")).otherwise(0)).alias("weight"),
            F.sum(when(is_self_loop, col("weight"))).alias("loop_weight"),
        )
        .join(volumes, "community")
        .join(nodes.drop("community"), "node")
    )

    # Affinity is a node's edge weight to a community's other members, minus the expected weight.
    is_current = col("loop_weight").isNotNull()
    degree = col("degree")
    degree_fraction = degree / total_degree
    affinity = col("weight") - degree_fraction * (
        col("volume") - when(is_current, degree).otherwise(0)
    )
    current_affinity = F.max(when(is_current, affinity))
    return community_weights.groupBy("node", "degree").agg(
        F.max(when(is_current, col("community"))).alias("own"),
        min_by("community", struct(-affinity, "community")).alias("best"),
        (2 * (F.max(affinity) - current_affinity) / total_degree).alias("gain"),
        (
            (current_affinity + F.sum("loop_weight") - degree_fraction * degree)
            / total_degree
        ).alias("modularity"),
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _split_disconnected_communities(members: DataFrame, routes: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never decreases modularity."""
    members_a, members_b = (
        members.select(col("node").alias(endpoint), "community")
        for endpoint in ENDPOINT_COLUMNS
    )
    internal_routes = routes.join(members_a, "station_a").join(
        members_b, ["station_b", "community"]
    )
    self_loops = members.select(
        *[col("node").alias(endpoint) for endpoint in ENDPOINT_COLUMNS]
    )
    components = connected_components(
        internal_routes.select(*ENDPOINT_COLUMNS).unionByName(self_loops),
        ENDPOINT_COLUMNS,
    )
    return components.select("node", "component").toDF("station", "community")
