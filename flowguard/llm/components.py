"""Distributed union-find over 64-bit items. Each pass is materialized, so executor loss only reruns one pass."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from flowguard.llm.arrays import mix64
from flowguard.llm.tasks import coalesce_arrays, map_batches
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``item`` or ``peer`` in ``links`` with the smallest item in its connected ``component``.

    Each task runs union-find on a bounded partition of the links. Every item is then merged into its candidate root
    with the lowest random rank across tasks, which contracts even a path graph by a constant factor. This repeats on
    the links between distinct roots until they fit in one partition. The result is materialized.
    """
    root_lookups: list[Lookup] = []
    links, metrics = materialize_with_metrics(links.select("item", "peer"))
    while metrics["rows"] > links_per_task:
        partitioned_links = links.repartitionByRange(
            math.ceil(metrics["rows"] / links_per_task), "item", "peer"
        )
        candidate_roots = _union_within_partitions(
            partitioned_links, links_per_task, seed=len(root_lookups) + 1
        )
        root_lookup = Lookup(
            candidate_roots.groupBy("item").agg(
                min_by("component", "rank").alias("component")
            ),
            ["item"],
        )
        root_lookups.append(root_lookup)
        half_contracted = root_lookup.attach(links).selectExpr(
            "peer AS item", "component AS peer"
        )
        contracted = root_lookup.attach(
            half_contracted, key_source=links.selectExpr("peer AS item")
        ).filter("component <> peer")
        root_links = contracted.selectExpr(
            "least(component, peer) AS item", "greatest(component, peer) AS peer"
        )
        links, metrics = materialize_with_metrics(root_links.distinct())

    roots = materialize(
        _union_within_partitions(links.coalesce(1), links_per_task, seed=None).drop(
            "rank"
        )
    )
    if not root_lookups:
        return roots
    for root_lookup in reversed(root_lookups):
        members = root_lookup.table.selectExpr("item AS member", "component AS item")
        members_with_roots = Lookup(roots, ["item"], is_stored=True).attach(members)
        roots = materialize(
            members_with_roots.selectExpr(
                "member AS item", "coalesce(component, item) AS component"
            )
        )
    min_item_lookup = Lookup(
        roots.groupBy("component").agg(F.min("item").alias("smallest")), ["component"]
    )
    return materialize(
        min_item_lookup.attach(roots).selectExpr("item", "smallest AS component")
    )


def _union_within_partitions(
    links: DataFrame, links_per_task: int, seed: int | None
) -> DataFrame:
    """Return each item's local root within each chunk of links. Without a seed, an item's ``rank`` is its own value."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_arrays(
            (np.column_stack([batch["item"], batch["peer"]]) for batch in batches),
            links_per_task,
        ):
            endpoints = chunk.ravel()
            endpoint_ranks = (
                endpoints
                if seed is None
                else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                    np.int64
                )
            )
            ranks, first_indices, dense_ids = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            items = endpoints[first_indices]
            roots = find_component_roots(dense_ids.reshape(-1, 2), len(ranks))
            yield pa.record_batch(
                {"item": items, "component": items[roots], "rank": ranks[roots]}
            )

    return map_batches(
        links, find_local_roots, "item bigint, component bigint, rank bigint"
    )


def find_component_roots(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return, for each node in ``range(num_nodes)``, the smallest node connected to it through ``pairs``.

    This is vectorized union-find: attach each larger root to a smaller one, then apply full path compression.
    """
    roots = np.arange(num_nodes)
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(roots, np.maximum(*pairs.T), np.minimum(*pairs.T))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        pairs = roots[pairs]
    return roots
