"""Test connected components and temporal reachability on long chains and random graphs."""

from random import Random
from unittest import mock

import pytest

from flowguard.operators import graph
from flowguard.sources.frames import create_local_dataframe
from tests.rows import timestamp_at, values


def make_edges_df(spark, edges):
    rows = [
        (source, destination, timestamp_at(offset))
        for source, destination, offset in edges
    ]
    return create_local_dataframe(
        spark, rows, "source_ip string, destination_ip string, ts timestamp"
    )


def compute_reachability(spark, edges, origins, steps_per_slice=graph.STEPS_PER_SLICE):
    origins_df = create_local_dataframe(
        spark, [(origin,) for origin in origins], "host_ip string"
    )
    reachable_df = graph.find_reachable_hosts(
        make_edges_df(spark, edges), origins_df, steps_per_slice
    )
    return values(reachable_df, "host_ip", "reached_at", "is_direct")


def reference_reachability(edges, origins):
    earliest_arrival = dict.fromkeys(origins, float("-inf"))
    for _ in edges:
        for source, destination, offset in edges:
            if (
                earliest_arrival.get(source, float("inf"))
                <= offset
                < earliest_arrival.get(destination, float("inf"))
            ):
                earliest_arrival[destination] = offset
    direct_arrivals = {
        (destination, offset)
        for source, destination, offset in edges
        if source in origins
    }
    reachable = {
        host: offset for host, offset in earliest_arrival.items() if host not in origins
    }
    return sorted(
        (host, timestamp_at(offset), (host, offset) in direct_arrivals)
        for host, offset in reachable.items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}", 0) for n in range(300)]
    star = [("hub", f"a{n}", 0) for n in range(100)]
    components_df = graph.find_host_components(
        make_edges_df(spark, [*chain, *star, ("hub", "hub", 0), ("self", "self", 0)])
    )
    assert values(
        components_df.groupBy("group_ip", "group_hosts").count(),
        "group_ip",
        "group_hosts",
        "count",
    ) == [
        ("a0", 101, 101),
        ("c000", 301, 301),
        ("self", 1, 1),
    ]
    peer_counts = dict(values(components_df, "host_ip", "peers"))
    assert [peer_counts[host] for host in ("hub", "a7", "c000", "c150", "self")] == [
        100,
        1,
        1,
        2,
        0,
    ]


@pytest.mark.parametrize("seconds_apart", [1, 0, -1])
def test_reachability_on_long_chains_requires_non_decreasing_timestamps(
    spark, seconds_apart
):
    edges = [(f"h{500 - n}", f"h{499 - n}", n * seconds_apart) for n in range(500)]
    reachable = compute_reachability(spark, edges, ["h500"])
    assert reachable == reference_reachability(edges, ["h500"])
    assert len(reachable) == (1 if seconds_apart < 0 else 500)


@pytest.mark.usefixtures("as_if_large")
def test_reachability_matches_brute_force_on_random_graph(spark):
    rng = Random(3)
    edges = [
        (f"h{rng.randrange(60)}", f"h{rng.randrange(60)}", rng.randrange(12))
        for _ in range(260)
    ]
    assert compute_reachability(
        spark, edges, ["h0", "h1", "silent"], 40
    ) == reference_reachability(edges, ["h0", "h1", "silent"])


@pytest.mark.usefixtures("as_if_large")
def test_long_chain_takes_one_pass_per_slice_regardless_of_partitioning(spark):
    edges = [(f"h{n}", f"h{n + 1}", n) for n in range(200)]
    with mock.patch.object(
        graph, "_chain_follower", wraps=graph._chain_follower
    ) as traversal_spy:
        assert (
            len(compute_reachability(spark, edges, ["h0"], steps_per_slice=100)) == 200
        )
    assert traversal_spy.call_count == 3


def test_empty_graph_has_no_components_or_reachable_hosts(spark):
    assert graph.find_host_components(make_edges_df(spark, [])).count() == 0
    assert compute_reachability(spark, [], ["a"]) == []
