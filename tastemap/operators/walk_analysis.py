"""Random walk analysis on an edge list `(src, dst, cnt)`, computed without sampling walks."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import random_bits
from tastemap.operators.columns import create_literal_df
from tastemap.operators.flow_grid import flow_grid
from tastemap.operators.groups import lookup_join
from tastemap.operators.transitions import weighted_degrees
from tastemap.operators.walks import WALK_LENGTH
from tastemap.scratch import materialize, materialize_with_metrics, drop_scratch_table

RESTART_PROBABILITY = 0.15

_STEPS_PER_PLAN = 5


def expected_visits(edges: DataFrame, walk_length: int = WALK_LENGTH) -> DataFrame:
    """Return `(movie_id, expected_visits, end_prob)` for a walk of at most `walk_length` movies."""
    edges, (num_transitions,) = materialize_with_metrics(edges, F.sum("cnt"))
    nodes = materialize(weighted_degrees(edges))
    initial_flow = F.col("out_cnt").cast("double")
    flow = nodes.select(
        "movie_id", "out_cnt", initial_flow.alias("total"), initial_flow.alias("latest")
    )
    for step in range(1, walk_length):
        flow = _propagate_flow(flow, edges, nodes, survival=1.0)
        if step % _STEPS_PER_PLAN == 0:
            flow = materialize(flow)
    terminal_flow = F.when(F.col("out_cnt") == 0, F.col("total")).otherwise(
        F.col("latest")
    )
    return flow.select(
        "movie_id",
        (F.col("total") / num_transitions).alias("expected_visits"),
        (terminal_flow / num_transitions).alias("end_prob"),
    )


def personalized_pagerank(
    edges: DataFrame,
    restart_prob: float = RESTART_PROBABILITY,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return `(movie_id, score)`, the stationary distribution of a random walk with restarts.

    Restarts follow the start distribution, and a walk always restarts at a sink node. Iteration
    stops once no movie's flow changes by more than a fraction of its own restart flow. That
    fraction bounds every movie's relative error, so each score is accurate to within `tolerance`.
    """
    if not 0 < restart_prob <= 1:
        raise ValueError("The restart chance must be above 0 and at most 1.")
    damping = 1 - restart_prob
    edges = materialize(edges)
    nodes = materialize(weighted_degrees(edges))

    # Most movies have similar weighted in- and out-degrees, so these give a good initial estimate.
    out_cnt = F.col("out_cnt")
    in_cnt = F.col("in_cnt")
    initial_flow = nodes.select(
        "movie_id",
        "out_cnt",
        (out_cnt + in_cnt * (damping / restart_prob)).alias("total"),
        ((in_cnt - out_cnt) * (damping / restart_prob)).alias("latest"),
    )
    with flow_grid(edges, initial_flow) as grid:
        flow = grid.start
        while True:
            previous_flow = flow
            for _ in range(_STEPS_PER_PLAN):
                flow = grid.advance(flow, damping)
            flow = materialize(flow)
            drop_scratch_table(previous_flow)
            movie_flow = grid.per_movie(flow)
            max_delta_expr = F.max(F.try_divide(F.abs("latest"), out_cnt))
            max_delta, total_flow = movie_flow.agg(
                max_delta_expr, F.sum("total")
            ).first()
            if max_delta is None or max_delta <= tolerance / (2 + tolerance):
                return movie_flow.select(
                    "movie_id", (F.col("total") / total_flow).alias("score")
                )


def _propagate_flow(
    flow: DataFrame, edges: DataFrame, nodes: DataFrame, survival: float
) -> DataFrame:
    """Propagate flow one step along the edges and inject `out_cnt` new flow at each movie.

    `total` is a movie's cumulative flow and `latest` is the last step's increment. `survival` is
    the damping factor.
    """
    edge_weight = F.col("cnt") / F.col("out_cnt") * survival
    propagated = lookup_join(
        edges, flow.withColumnRenamed("movie_id", "src"), "src"
    ).select(
        F.col("dst").alias("movie_id"),
        F.lit(0).alias("out_cnt"),
        (F.col("total") * edge_weight).alias("total"),
        (F.col("latest") * edge_weight).alias("latest"),
    )
    injected = nodes.select(
        "movie_id",
        "out_cnt",
        F.col("out_cnt").alias("total"),
        F.lit(0.0).alias("latest"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("out_cnt", "total", "latest")]
    return propagated.unionByName(injected).groupBy("movie_id").agg(*sum_exprs)


def find_reachable_nodes(
    edges: DataFrame, origin: int, max_hops: int = WALK_LENGTH - 1
) -> DataFrame:
    """Find the movies within `max_hops` of `origin` using breadth-first search.

    Returns `(movie_id, hops, previous_id)`, where `previous_id` is the smallest predecessor id on
    a shortest path. The result is empty if `origin` is not in the graph.
    """
    is_incident = (F.col("src") == origin) | (F.col("dst") == origin)
    edges, (incident_count,) = materialize_with_metrics(
        edges.select("src", "dst"), F.count(F.when(is_incident, 1))
    )
    schema = "movie_id bigint, hops int, previous_id bigint"
    frontier = create_literal_df(
        edges.sparkSession, schema, [(origin, 0, None)] if incident_count else []
    )
    visited = frontier
    for hops in range(1, max_hops + 1):
        frontier = materialize(
            lookup_join(
                edges,
                frontier.select(F.col("movie_id").alias("src")),
                "src",
                "left_semi",
            )
            .groupBy(F.col("dst").alias("movie_id"))
            .agg(F.lit(hops).alias("hops"), F.min("src").alias("previous_id"))
            .join(visited, "movie_id", "left_anti")
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as `(movie_id, component_id, component_size)`.

    A component's id is its smallest movie id. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into its neighbour with the lowest hash. The number of
    iterations is logarithmic in the component size, even for a long path graph.
    """
    current_edges = materialize(edges.select("src", "dst"))
    leader_mappings = []
    for iteration in itertools.count():
        leaders = materialize(_choose_leaders(current_edges, iteration))
        leader_mappings.append(leaders)
        current_edges, previous_edges = (
            materialize(_contract_edges(current_edges, leaders)),
            current_edges,
        )
        drop_scratch_table(previous_edges)
        if current_edges.isEmpty():
            break

    roots = reduce(_propagate_roots, reversed(leader_mappings))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    labelled = lookup_join(roots, components, "leader")
    return labelled.select(
        F.col("node").alias("movie_id"), "component_id", "component_size"
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its `leader`, the lowest-hash node among itself and its neighbours."""
    src, dst = F.col("src"), F.col("dst")
    candidate = F.when(
        random_bits(iteration, src) < random_bits(iteration, dst), src
    ).otherwise(dst)
    return (
        edges.select(
            F.explode(F.array(src, dst)).alias("node"), candidate.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", random_bits(iteration, "leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    leader_cols = ("src_leader", "dst_leader")
    contracted = edges.select(
        F.least(*leader_cols).alias("src"), F.greatest(*leader_cols).alias("dst")
    )
    return contracted.filter(F.col("src") != F.col("dst")).distinct()


def _propagate_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node from an earlier iteration to its leader's root from later iterations."""
    joined = lookup_join(earlier, later.toDF("leader", "root"), "leader", "left")
    return joined.select("node", F.coalesce("root", "leader").alias("leader"))
