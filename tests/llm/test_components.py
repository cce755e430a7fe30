"""Test that union-find results are independent of task size and that buckets merge across partitions."""

import random

import numpy as np
import pytest

from flowguard.llm.arrays import RaggedArray, mix64
from flowguard.llm.candidates import build_candidate_groups
from flowguard.llm.components import LINKS_PER_TASK, connected_components
from flowguard.sources.frames import create_local_dataframe
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [60, LINKS_PER_TASK])
def test_finds_components_of_chain_star_and_isolated_edges(spark, links_per_task):
    nodes = random.Random(2).sample(range(-(2**61), 2**61), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:350]),
    ]
    edges += list(zip(nodes[350::2], nodes[351::2])) * 2
    actual = connected_components(
        create_local_dataframe(spark, edges, "item bigint, peer bigint"), links_per_task
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(nodes, edges).items()
    )


def test_bucket_spanning_all_partitions_has_one_representative(spark):
    def compute_bucket_keys(batch):
        item_ids = batch["id"].to_numpy()
        return item_ids, RaggedArray(
            mix64(np.where(item_ids % 3 == 1, 1, item_ids).astype(np.uint64)),
            np.arange(len(item_ids) + 1),
        )

    groups_df = build_candidate_groups(
        spark.range(0, 3000, 1, 5).selectExpr("id", "'' AS text"),
        compute_bucket_keys,
        3000,
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (1, item_id) for item_id in range(1, 3000, 3)
    ]
