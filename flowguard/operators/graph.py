"""Graph algorithms on host-to-host flows. Each iteration is materialized, so executor loss costs one iteration."""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from flowguard.functions.verdicts import is_confirmed, is_false_alarm
from flowguard.operators.cleaning import all_not_null
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize, materialize_with_metrics

STEPS_PER_SLICE = 1_000_000

_BEFORE_ALL_TIME = -(2**62)

# Number of Arrow batches a task holds in memory at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def find_host_components(flows: DataFrame) -> DataFrame:
    """Return each host's connected component (minimum address and size) and its number of direct peers.

    Each iteration finds the local components within arbitrary chunks of edges, then contracts each node into
    the lowest-hash node it is connected to in any chunk. This removes a constant fraction of the nodes even if
    no two edges in a chunk share a node, so a path of any length converges in O(log n) iterations.
    """
    host_edges = materialize(
        _to_undirected(flows.selectExpr("source_ip AS node", "destination_ip AS peer"))
    )
    root_maps: list[Lookup] = []
    edges, has_edges = host_edges, True
    while has_edges:
        candidates = _components_within_chunks(edges, seed=len(root_maps))
        root_map = Lookup(
            candidates.groupBy("node").agg(
                expr("min(struct(rank, root)).root AS root")
            ),
            ["node"],
        )
        root_maps.append(root_map)
        partly_relabelled = root_map.attach(edges).selectExpr(
            "peer AS node", "root AS peer"
        )
        relabelled = root_map.attach(
            partly_relabelled, key_source=edges.selectExpr("peer AS node")
        )
        contracted_edges = _to_undirected(
            relabelled.selectExpr("root AS node", "peer")
        ).where("node <> peer")
        edges, metrics = materialize_with_metrics(contracted_edges)
        has_edges = metrics["rows"] > 0

    # Compose the root mappings in reverse order, starting from the last and smallest.
    roots = root_maps.pop()
    for root_map in reversed(root_maps):
        composed = roots.attach(
            root_map.table.selectExpr("node AS member", "root AS node")
        )
        roots = Lookup(
            composed.selectExpr("member AS node", "coalesce(root, node) AS root"),
            ["node"],
        )

    components = roots.table.groupBy("root").agg(
        expr("min(node) AS group_ip"), expr("count(*) AS group_hosts")
    )
    endpoints = host_edges.selectExpr(
        "explode(array(node, peer)) AS node", "node <> peer AS joins_two"
    )
    degrees = endpoints.groupBy("node").agg(count_if("joins_two").alias("peers"))
    members = Lookup(components, ["root"]).attach(roots.table).join(degrees, "node")
    return members.selectExpr("node AS host_ip", "group_ip", "group_hosts", "peers")


def confirmed_sources(anomalies: DataFrame) -> DataFrame:
    """Return the source IPs, as ``host_ip``, that have more confirmed anomalies than false alarms."""
    net_confirmed = count_if(is_confirmed()) - count_if(is_false_alarm())
    sources = anomalies.groupBy(col("source_ip").alias("host_ip")).agg(
        net_confirmed.alias("balance")
    )
    return sources.where("balance > 0").select("host_ip")


def find_reachable_hosts(
    flows: DataFrame, origins: DataFrame, steps_per_slice: int = STEPS_PER_SLICE
) -> DataFrame:
    """Find the hosts reachable from ``origins`` along time-ordered paths, with their earliest arrival times.

    Edges are range-partitioned once into time slices of about ``steps_per_slice`` rows, so each fits in a task.
    After that, only arrival times change. Each iteration traverses paths of any length within every slice.
    Edges before the earliest updated arrival cannot change the result and are skipped from then on, so the number
    of iterations is bounded by the number of slices that the longest path spans.
    """
    all_edges = flows.where(
        all_not_null(["ts", "source_ip", "destination_ip"])
    ).selectExpr("source_ip AS host_ip", "destination_ip", "unix_micros(ts) AS moment")
    distinct_edges, metrics = materialize_with_metrics(all_edges.distinct())
    num_slices = max(math.ceil(metrics["rows"] / steps_per_slice), 1)
    partitioned = distinct_edges.repartitionByRange(
        num_slices, "moment", "host_ip", "destination_ip"
    )
    edges = materialize(partitioned.withColumn("slice", spark_partition_id()))

    origin_lookup = Lookup(origins.select("host_ip").distinct(), ["host_ip"])
    direct_arrivals = origin_lookup.attach(edges, "left_semi").selectExpr(
        "destination_ip AS host_ip", "moment"
    )
    seeds = origin_lookup.table.withColumn("moment", lit(_BEFORE_ALL_TIME))
    candidates = seeds.unionByName(direct_arrivals).withColumns(
        {"direct": lit(True), "is_new": lit(True)}
    )
    arrivals, min_updated_arrival = _earliest_arrivals(candidates)

    while min_updated_arrival is not None:
        arrival_lookup = Lookup(
            arrivals.select("host_ip", "arrival"), ["host_ip"], is_stored=True
        )
        by_slice = arrival_lookup.attach(
            edges.where(col("moment") >= min_updated_arrival)
        ).groupBy("slice")
        candidates = by_slice.applyInArrow(
            _chain_follower(), "host_ip string, moment bigint"
        )
        previous = arrivals.selectExpr(
            "host_ip", "arrival AS moment", "direct", "false AS is_new"
        )
        arrivals, min_updated_arrival = _earliest_arrivals(
            previous.union(candidates.selectExpr("*", "false", "true"))
        )

    reachable = arrivals.where(col("arrival") > _BEFORE_ALL_TIME)
    return reachable.selectExpr(
        "host_ip", "timestamp_micros(arrival) AS reached_at", "direct AS is_direct"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(node, peer) AS node", "greatest(node, peer) AS peer"
    ).distinct()


def _components_within_chunks(edges: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, map every node to its ``root``, the lowest-``rank`` node in its component."""

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            find_components(pd.concat(chunk))
            for chunk in batched(batches, _BATCHES_PER_CHUNK)
        )

    def find_components(chunk_edges: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([chunk_edges["node"], chunk_edges["peer"]]).to_numpy()
        ranks = pd.concat(
            [chunk_edges["node_rank"], chunk_edges["peer_rank"]]
        ).to_numpy()
        rank_order = np.argsort(ranks, kind="stable")
        node_ids = np.empty(len(endpoints), np.intp)
        node_ids[rank_order], nodes = pd.factorize(endpoints[rank_order])
        node_ranks = np.empty(len(nodes), np.int64)
        node_ranks[node_ids] = ranks

        roots = np.arange(len(nodes))
        while (
            (edge_roots := roots[node_ids].reshape(2, -1))[0] != edge_roots[1]
        ).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pd.DataFrame(
            {"node": nodes, "root": nodes[roots], "rank": node_ranks[roots]}
        )

    ranked = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {name}) AS {name}_rank" for name in ("node", "peer"))
    )
    return ranked.mapInPandas(process_batches, "node string, root string, rank bigint")


def _earliest_arrivals(candidates: DataFrame) -> tuple[DataFrame, int | None]:
    """Return each host's earliest ``arrival``, materialized, and the minimum updated arrival (None if unchanged)."""
    earliest = candidates.groupBy("host_ip").agg(
        expr("min(moment) AS arrival"),
        expr("min(moment) FILTER (WHERE direct) <=> min(moment) AS direct"),
        expr("min(moment) FILTER (WHERE NOT is_new) <=> min(moment) AS was_known"),
    )
    arrivals, metrics = materialize_with_metrics(
        earliest, improved=expr("min(IF(was_known, NULL, arrival))")
    )
    return arrivals, metrics["improved"]


def _chain_follower() -> Callable[[pa.Table], pa.Table]:
    """Build a function that propagates known source arrivals through one slice and returns the improved arrivals.

    Each host's outgoing edges are sorted by time, so an earlier arrival makes a contiguous range of them
    traversable, and each edge is visited at most once.
    """

    def propagate_arrivals(edges: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*edges["host_ip"].chunks, *edges["destination_ip"].chunks]
        ).dictionary_encode()
        sources, destinations = (
            endpoints.indices.to_numpy().astype(np.int64).reshape(2, -1)
        )
        timestamps, time_ranks = np.unique(
            edges["moment"].to_numpy(), return_inverse=True
        )
        num_timestamps = len(timestamps)
        hosts = np.arange(len(endpoints.dictionary))
        known_arrivals = np.full(
            len(hosts), num_timestamps
        )  # An out-of-range rank marks a host as unreached.
        known_arrivals[sources] = np.searchsorted(
            timestamps, edges["arrival"].fill_null(-_BEFORE_ALL_TIME).to_numpy()
        )
        order = np.argsort(edge_keys := sources * num_timestamps + time_ranks)
        edge_keys = edge_keys[order]

        arrivals = known_arrivals.copy()
        range_ends = np.searchsorted(edge_keys, (hosts + 1) * num_timestamps)
        frontier = hosts[known_arrivals < num_timestamps]
        while len(frontier):
            range_starts = np.searchsorted(
                edge_keys, frontier * num_timestamps + arrivals[frontier]
            )
            counts = range_ends[frontier] - range_starts
            edge_ids = order[
                np.repeat(range_ends[frontier] - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
            range_ends[frontier] = range_starts
            improving_edges = edge_ids[
                time_ranks[edge_ids] < arrivals[destinations[edge_ids]]
            ]
            np.minimum.at(
                arrivals, destinations[improving_edges], time_ranks[improving_edges]
            )
            frontier = np.unique(destinations[improving_edges])
        improved = hosts[arrivals < known_arrivals]
        return pa.table(
            {
                "host_ip": endpoints.dictionary.take(improved),
                "moment": timestamps[arrivals[improved]],
            }
        )

    return propagate_arrivals
