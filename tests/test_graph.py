"""Test graph algorithms against reference implementations.

The ``tiny_limits`` fixture lowers the thresholds so that high-degree addresses become hot keys.
"""

import itertools
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mailscope.operators import contacts
from mailscope.operators.edges import paginate_adjacency_lists
from mailscope.operators.graph import (
    brokers,
    cohesion,
    communities,
    components,
    iteration,
    paths,
    ranking,
)
from mailscope.scratch import checkpoint
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_edges_df, make_df, get_executed_plan
from tests.support.graphs import ReferenceGraph, compute_earliest_arrivals
from tests.support.work import measure_shuffle


def make_chain_pairs(*nodes):
    return list(itertools.pairwise(nodes))


def make_edge_case_pairs():
    rng = random.Random(11)
    nodes = [f"p{n:02d}" for n in range(30)]
    return [
        *((rng.choice(nodes), rng.choice(nodes)) for _ in range(70)),
        *(("bulk", node) for node in nodes),
        *((node, "boss") for node in nodes[:20]),
        *itertools.permutations(nodes[:5], 2),
        *make_chain_pairs(
            "boss", "p03", "out1", "out2", "ring1", "ring2", "ring3", "ring1"
        ),
        *make_chain_pairs("ring2", "bridge", "pair1", "pair2", "pair1"),
        *make_chain_pairs("in1", "in2", "in3", "in4", "in5", "in6", "in7", "boss"),
        *make_chain_pairs("far1", "far2", "Far1", "far1"),
        *[
            ("self", "self"),
            ("p01", None),
            (None, "p01"),
            ("", "lost"),
            ("boss", "p03"),
        ],
    ]


GRAPH = ReferenceGraph(make_edge_case_pairs())


@pytest.fixture
def edges(spark, tiny_limits):
    base_df = make_edges_df(spark, make_edge_case_pairs())
    return base_df.union(base_df.filter("edge_id < 20"))


def test_adjacency_pages_are_bounded_and_complete(edges):
    pages = collect_rows(paginate_adjacency_lists(edges, page_size=5))
    expected = [(src, dst, len(GRAPH.targets[src])) for src, dst in GRAPH.weights]
    assert_rows(
        [(src, dst, degree) for src, _, page, degree in pages for dst in page], expected
    )
    assert max(len(page) for _, _, page, _ in pages) < 15


def test_pagerank_matches_worked_example(spark):
    edges = make_edges_df(spark, map(tuple, "ab ab ac bb bc ca ce df fa".split()))
    assert_rows(ranking.pagerank(edges, 0), [(node, 1.0) for node in "abcdf"])
    assert_rows(ranking.pagerank(edges, 1), zip("abcef", (1.425, 1.0, 1.0, 0.575, 1.0)))
    top_df = ranking.top_ranks(ranking.pagerank(edges), 3)
    assert_rows(
        top_df,
        [(1, "b", 0.543096), (2, "c", 0.543096), (3, "a", 0.381028)],
        tolerance=1e-5,
    )


def test_pagerank(edges):
    assert_rows(ranking.pagerank(edges, 7), GRAPH.rank_history(7)[-1].items())


def test_weighted_pagerank(edges):
    assert_rows(
        ranking.weighted_pagerank(edges, 3),
        GRAPH.rank_history(3, weighted=True)[-1].items(),
    )


def test_update_ranks_from_contributions_matches_next_iteration(edges):
    contributions_df = ranking.rank_contributions(edges, ranking.pagerank(edges, 2))
    assert_rows(
        ranking.update_ranks(contributions_df), GRAPH.rank_history(3)[-1].items()
    )


def test_find_dropped_addresses(edges):
    last_step = {
        node: step for step, ranks in enumerate(GRAPH.rank_history(5)) for node in ranks
    }
    expected = [
        (n, last_step[n], len(GRAPH.sources[n]), len(GRAPH.targets[n]))
        for n in last_step
        if last_step[n] < 5
    ]
    assert_rows(ranking.find_dropped_addresses(edges, 5), expected)


def test_converged_pagerank(spark):
    ranks_df = ranking.converged_pagerank(make_edges_df(spark, make_edge_case_pairs()))
    assert_rows(ranks_df, GRAPH.converged_ranks().items(), tolerance=0.001)


@pytest.mark.parametrize("origin", [None, "in3"])
def test_personalized_pagerank(spark, origin):
    pairs = [*make_edge_case_pairs(), ("p03", "silent")]
    expected = ReferenceGraph(pairs).personalized_scores(origin or "boss")
    assert_rows(
        ranking.personalized_pagerank(make_edges_df(spark, pairs), origin),
        expected.items(),
    )


def test_hubs_and_authorities(spark):
    scores_df = ranking.hubs_and_authorities(
        make_edges_df(spark, make_edge_case_pairs())
    )
    assert_rows(scores_df, GRAPH.hubs_and_authorities())


def test_connected_groups(edges):
    assert_rows(components.connected_groups(edges), GRAPH.groups())


def test_long_chain_is_one_connected_component(spark):
    groups_df = components.connected_groups(
        make_edges_df(spark, make_chain_pairs(*map(str, range(3000))))
    )
    assert_rows(
        groups_df.groupBy("group_email", "group_size").count(), [("0", 3000, 3000)]
    )


def test_strong_components(edges):
    assert_rows(components.strong_components(edges), GRAPH.strong_components())


def test_triangle_counts(edges):
    assert_rows(cohesion.triangle_counts(edges), GRAPH.triangles())


def test_core_numbers(edges):
    assert_rows(cohesion.core_numbers(edges), GRAPH.core_numbers().items())


@pytest.mark.parametrize("origin", [None, "in1"])
def test_hop_distances(edges, origin):
    assert_rows(paths.hop_distances(edges, origin), GRAPH.hops(origin or "boss"))


def test_cardinality_estimates_are_exact_for_small_sets(edges):
    assert_rows(paths.estimate_reach(edges), GRAPH.reach().items())
    degrees = [
        (node, len(GRAPH.targets[node]), len(GRAPH.sources[node]))
        for node in GRAPH.nodes
    ]
    assert_rows(contacts.estimate_contacts(edges), degrees)


def test_cardinality_estimates_are_within_tolerance_for_large_sets(spark):
    edges = make_edges_df(
        spark, [("first", "bulk"), *(("bulk", f"u{n}") for n in range(30_000))]
    )
    reach = dict(collect_rows(paths.estimate_reach(edges)))
    assert (reach["first"], reach["u1"]) == (pytest.approx(30_002, rel=0.1), 1)
    (bulk_row,) = collect_rows(
        contacts.estimate_contacts(edges).filter("email = 'bulk'")
    )
    assert bulk_row[1:] == (pytest.approx(30_000, rel=0.05), 1)


def test_betweenness_from_all_sources_is_exact(spark):
    betweenness_df = brokers.estimate_betweenness(
        make_edges_df(spark, make_edge_case_pairs())
    )
    assert_rows(betweenness_df, GRAPH.betweenness().items())


def make_community_pairs():
    rng = random.Random(13)
    clusters = [[f"t{cluster}-{n}" for n in range(40)] for cluster in range(8)]
    nodes = sum(clusters, [])
    intra_edges = [
        (node, rng.choice(cluster)) for cluster in clusters for node in cluster * 5
    ]
    noise_edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(100)]
    return (
        intra_edges + noise_edges + [("bulk", node) for node in rng.sample(nodes, 200)]
    )


def test_sampled_betweenness_is_within_tolerance(spark, tiny_limits):
    expected = ReferenceGraph(make_community_pairs()).betweenness()
    actual = dict(
        collect_rows(
            brokers.estimate_betweenness(make_edges_df(spark, make_community_pairs()))
        )
    )
    assert actual == pytest.approx(expected, abs=0.05)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.15)


def exact_betweenness_sum(pairs):
    """Return the sum of normalized betweenness over all nodes, using breadth-first search.

    Each ordered pair at distance d contributes d - 1 intermediate nodes.
    """
    neighbours = {}
    for src, dst in pairs:
        neighbours.setdefault(src, set()).add(dst)
        neighbours.setdefault(dst, set()).add(src)
    total = 0
    for source in neighbours:
        visited, frontier = {source}, {source}
        for intermediate_count in itertools.count():
            if not (frontier := set().union(*map(neighbours.get, frontier)) - visited):
                break
            total += intermediate_count * len(frontier)
            visited |= frontier
    return total / (len(neighbours) - 1) / (len(neighbours) - 2)


def star_among_pairs():
    return [("hub", f"leaf{n}") for n in range(250)] + [
        (f"a{n}", f"b{n}") for n in range(40_000)
    ]


def large_connected_graph():
    rng = random.Random(17)
    return [
        (str(n), str(rng.randrange(n)))
        for n in range(1, 3000)
        for _ in range(1 + n % 2)
    ]


@pytest.mark.parametrize("make", [star_among_pairs, large_connected_graph])
def test_betweenness_sum_is_preserved_when_few_nodes_are_sampled(spark, make):
    (total,) = (
        brokers.estimate_betweenness(make_edges_df(spark, make()))
        .groupBy()
        .sum()
        .first()
    )
    assert total == pytest.approx(exact_betweenness_sum(make()), rel=0.15)


@pytest.mark.parametrize(
    ("algorithm", "definition"),
    [
        (paths.hop_distances, lambda graph: graph.hops(graph.origin())),
        (cohesion.core_numbers, lambda graph: graph.core_numbers().items()),
        (components.strong_components, ReferenceGraph.strong_components),
    ],
)
def test_iterations_over_tail_skip_dense_core_edges(
    spark, monkeypatch, algorithm, definition
):
    core_pairs = list(itertools.permutations([f"core{n}" for n in range(25)], 2))
    pairs = core_pairs + make_chain_pairs("core3", *(f"tail{n}" for n in range(17)))
    link_counts = []
    original_along_links = iteration.along_links

    def along_links_spy(links, *args):
        link_counts.append(links.count())
        return original_along_links(links, *args)

    monkeypatch.setattr(iteration, "along_links", along_links_spy)
    assert_rows(
        algorithm(make_edges_df(spark, pairs)), definition(ReferenceGraph(pairs))
    )
    assert link_counts[0] > len(core_pairs) > 8 * max(link_counts[1:])


def test_earliest_arrivals_follow_time_respecting_paths(spark, tiny_limits):
    rng = random.Random(19)
    start_time = datetime(2022, 1, 1)
    pairs = [pair for pair in make_edge_case_pairs() if all(pair)] * 2
    day_offsets = [rng.choice([None, *range(-2, 9)]) for _ in pairs] + list(
        range(1, 14)
    )
    pairs += make_chain_pairs("boss", *(f"late{n}" for n in range(13)))
    timestamps = [
        None if offset is None else start_time + timedelta(offset)
        for offset in day_offsets
    ]
    rows = [
        (n, sent_at, *pair) for n, (sent_at, pair) in enumerate(zip(timestamps, pairs))
    ]
    edges = make_df(
        spark, "msg_id bigint, sent_at timestamp, src string, dst string", rows
    )
    arrivals_df = paths.earliest_arrival_times(edges, start_time.replace(tzinfo=UTC))
    assert_rows(arrivals_df, compute_earliest_arrivals(rows, start_time))
    assert paths.earliest_arrival_times(edges.limit(0), start_time).collect() == []


def test_find_communities_recovers_planted_partition(spark, tiny_limits):
    pairs = [*make_community_pairs(), ("self", "self"), ("x", "y")]
    graph = ReferenceGraph(pairs)
    rows = collect_rows(communities.find_communities(make_edges_df(spark, pairs)))
    detected = {email: community for email, community, _ in rows}
    planted = {node: node.split("-")[0] for node in graph.nodes}
    assert sorted(row[0] for row in rows) == graph.nodes
    assert graph.modularity(detected) > 0.9 * graph.modularity(planted)
    assert {("self", "self", 1), ("x", "x", 2), ("y", "x", 2)} <= set(rows)


@pytest.mark.parametrize(
    ("algorithm", "alone"),
    [
        (ranking.pagerank, [1.0]),
        (ranking.converged_pagerank, [1.0]),
        (ranking.personalized_pagerank, [1.0]),
        (ranking.hubs_and_authorities, [1.0, 1.0]),
        (components.connected_groups, ["a", 1]),
        (components.strong_components, ["a", 1]),
        (communities.find_communities, ["a", 1]),
        (cohesion.triangle_counts, [0, 0, 0.0]),
        (cohesion.core_numbers, [0]),
        (paths.hop_distances, [0, None]),
        (paths.estimate_reach, [1]),
        (brokers.estimate_betweenness, [0.0]),
    ],
)
def test_handles_empty_graph_and_single_self_loop(spark, algorithm, alone):
    assert collect_rows(algorithm(make_edges_df(spark, [("a", None)]))) == []
    assert_rows(algorithm(make_edges_df(spark, [("a", "a")])), [("a", *alone)])


def test_iterations_recover_from_cache_and_shuffle_data_loss(spark, monkeypatch):
    def drop_cache_and_shuffle_data():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def checkpoint_after_data_loss(df):
        drop_cache_and_shuffle_data()
        return checkpoint(df)

    monkeypatch.setattr(iteration, "checkpoint", checkpoint_after_data_loss)
    ranks_df = ranking.pagerank(make_edges_df(spark, make_edge_case_pairs()))
    drop_cache_and_shuffle_data()
    assert_rows(ranks_df, GRAPH.rank_history()[-1].items())


def test_iteration_shuffles_only_for_aggregation(spark):
    links_df = spark.range(100).selectExpr("id % 10 AS src", "id % 7 AS dst")
    with iteration.along_links(links_df, 100) as send:

        def step(df):
            return (
                send(df)
                .groupBy(iteration.receiver_id())
                .agg(F.sum("value").alias("value"))
            )

        values_df = iteration.iterate_with_checkpoints(
            spark.range(10).withColumn("value", lit(1.0)), step, 1
        )
        assert get_executed_plan(step(step(values_df))).count("Exchange") == 2


def test_iteration_does_not_leak_settings_or_cached_rdds(spark):
    def get_session_state():
        return spark.conf.getAll, set(spark.sparkContext._jsc.getPersistentRDDs())

    settings, cached_rdd_ids = get_session_state()
    ranking.pagerank(make_edges_df(spark, [("a", "b")]), 1)
    assert (
        get_session_state()[0] == settings and get_session_state()[1] <= cached_rdd_ids
    )


@pytest.mark.parametrize(
    "arguments", [{"iterations": -1}, {"iterations": "3"}, {"damping": 1.0}]
)
def test_pagerank_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError, match="must"):
        ranking.pagerank(make_edges_df(spark, []), **arguments)


def test_hop_distances_rejects_unknown_origin(spark):
    with pytest.raises(ValueError, match="not in the graph"):
        paths.hop_distances(make_edges_df(spark, [("a", "b")]), "c")


def test_betweenness_dependencies_propagate_only_to_predecessors(spark):
    path_cols = brokers._slot_column_names("paths", 16)
    dependency_cols = brokers._slot_column_names("beyond", 16)
    schema = ", ".join(
        [
            "id int, batch bigint, distance int",
            *(f"{name} double" for name in path_cols),
        ]
    )
    level_dfs = [
        make_df(
            spark,
            schema,
            [(7, 0, distance, *(float(n % 3 + 2 == distance) for n in range(16)))],
        )
        for distance in (2, 3, 4)
    ]
    senders_df = make_df(
        spark, "distance int, reached bigint", [(3, 0x55555555), (2, 1), (5, 1 << 4)]
    )
    messages_df = (
        brokers._pack_depths(level_dfs, 16)
        .toDF("dst", "dst_depths")
        .crossJoin(senders_df)
    )
    messages_df = messages_df.withColumns(
        {"batch": lit(0), **dict.fromkeys(dependency_cols, lit(0.5))}
    )
    assert_rows(
        brokers._mask_non_predecessors(messages_df, dependency_cols).select(
            "distance", *dependency_cols
        ),
        [
            (3, *(0.5 * (n % 3 == 0) for n in range(16))),
            (5, *(0.5 * (n == 2) for n in range(16))),
        ],
    )


def test_at_receivers_shuffles_nodes_instead_of_edges(spark):
    pairs = list(itertools.permutations(range(60), 2))
    labels_df = make_df(spark, "id bigint, label bigint", [(n, -n) for n in range(60)])
    with iteration.at_receivers(
        make_df(spark, "src bigint, dst bigint", pairs), len(pairs)
    ) as send:
        label_counts_df = (
            send(labels_df).groupBy("home", "dst", "label").count().drop("home")
        )
        expected = [(dst, -src, 1) for src, dst in pairs]
        assert (
            measure_shuffle(spark, lambda: assert_rows(label_counts_df, expected)).rows
            < len(pairs) / 5
        )
