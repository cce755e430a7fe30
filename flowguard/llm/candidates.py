"""Candidate generation: group items that share a bucket key without enumerating pairs or skewing on large buckets."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowguard.llm.arrays import RaggedArray, run_starts
from flowguard.llm.packets import pack_records, assign_shards, unpack_records
from flowguard.llm.tasks import coalesce_arrays, map_batches, chunk_batches
from flowguard.session import get_shuffle_partitions, temporary_settings
from flowguard.sources.scratch import materialize

_KEYS_PER_TASK = 2**20

# A retried task elects the same local leaders from a materialized table, but may elect different ones if its input
# order changes. These settings let Spark detect the mismatch, so it never mixes shuffle output from two attempts.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("item", "<i8")])
# The upper 32 bits of a key select its shard, so only the lower 32 are shuffled. A collision only adds a candidate.
_LOCAL_LEADER_DTYPE = np.dtype([("key", "<u4"), ("item", "<i8")])
_FOLLOWER_DTYPE = np.dtype([("key", "<u4"), ("item", "<i8"), ("leader", "<i8")])


def build_candidate_groups(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, RaggedArray]],
    expected_keys: int,
) -> DataFrame:
    """Return a materialized table of ``leader`` and ``item`` in which any two items that share a key share a leader.

    ``extract_keys`` maps a batch with a ``text`` column to 64-bit items and their bucket keys. A bucket's leader is
    its smallest item. Buckets with the same leader form one group, so two near-duplicates that share many buckets
    need only one comparison. Items that appear only in singleton buckets are omitted.

    Each task sends only one local leader per bucket (flagged ``is_delegate``) to the bucket's shard. Followers are
    distributed evenly and resolve their global leader through their local leader, so buckets can be arbitrarily skewed.
    """
    num_shards = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(expected_keys / _KEYS_PER_TASK),
    )

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        items, keys = extract_keys(batch)
        return np.rec.fromarrays(
            [keys.values, np.repeat(items, keys.lengths)], dtype=_ENTRY_DTYPE
        )

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_arrays(
            map(build_entries, chunk_batches(batches)), _KEYS_PER_TASK
        ):
            keys, leaders, followers = _elect_leaders(entries)
            local_leaders = np.rec.fromarrays(
                [keys.astype(np.uint32), leaders], dtype=_LOCAL_LEADER_DTYPE
            )
            yield pack_records(
                local_leaders, assign_shards(keys, num_shards), is_delegate=True
            )
            follower_shards = assign_shards(
                followers["item"].astype(np.uint64), num_shards
            )
            shard_order = np.argsort(follower_shards)
            yield pack_records(
                followers[shard_order], follower_shards[shard_order], is_delegate=False
            )

    packets = map_batches(
        df, shard_entries, "shard bigint, records binary, is_delegate boolean"
    )
    with temporary_settings(df.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        assignments = materialize(
            packets.groupBy("shard").applyInArrow(
                _resolve_shard_leaders,
                "key bigint, item bigint, leader bigint, is_delegate boolean",
            )
        )
    leader_mapping = (
        assignments.filter("is_delegate")
        .selectExpr("key", "item AS leader", "leader AS elected")
        .distinct()
    )
    followers = assignments.filter("NOT is_delegate").join(
        leader_mapping, ["key", "leader"], "left"
    )
    members = followers.selectExpr(
        "coalesce(elected, leader) AS leader", "item"
    ).unionByName(assignments.filter("is_delegate").select("leader", "item"))
    return materialize(
        members.selectExpr("leader", "explode(array(item, leader)) AS item").distinct()
    )


def _elect_leaders(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each key's leader (its smallest item), and follower records for the rest."""
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    items = entries["item"][order]
    starts = run_starts(keys)
    leaders = np.minimum.reduceat(items, starts)
    entry_leaders = np.repeat(leaders, np.diff(starts, append=len(keys)))
    is_follower = items != entry_leaders
    followers = np.rec.fromarrays(
        [
            keys[is_follower].astype(np.uint32),
            items[is_follower],
            entry_leaders[is_follower],
        ],
        dtype=_FOLLOWER_DTYPE,
    )
    return keys[starts], leaders, followers


def _resolve_shard_leaders(packets: pa.Table) -> pa.Table:
    """Elect global leaders from one shard's local leaders, and unpack the shard's follower records into rows."""
    _, _, demoted_leaders = _elect_leaders(
        unpack_records(packets.filter(packets["is_delegate"]), _LOCAL_LEADER_DTYPE)
    )
    assignments = np.concatenate(
        [
            demoted_leaders,
            unpack_records(
                packets.filter(pc.invert(packets["is_delegate"])), _FOLLOWER_DTYPE
            ),
        ]
    )
    columns = {
        name: assignments[name].astype(np.int64) for name in _FOLLOWER_DTYPE.names
    }
    return pa.table(
        columns | {"is_delegate": np.arange(len(assignments)) < len(demoted_leaders)}
    )
