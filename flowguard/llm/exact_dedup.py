"""Exact deduplication using a tree merge of sorted runs of text digests.

Each partition sorts its digests into a run. Each round combines ``fan_in`` teams (groups of partitions): their runs
are split into one digest range per member of the combined team, and each member merges one range. Every digest thus
follows its own binomial merge tree, no task holds more than about one partition's entries, and a text has one entry
per run regardless of its number of duplicates. The text itself is never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from flowguard.llm.arrays import RaggedArray, as_binary, to_byte_rows, run_starts
from flowguard.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_ID_SENTINEL,
    WHITE_SPACE,
    identity_columns,
    select_documents,
    sanitize_text,
)
from flowguard.llm.packets import pack_records, assign_shards, unpack_records
from flowguard.llm.tasks import map_batches
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize

FAN_IN = 8

# A key is the digest followed by the text length and an independent checksum, which guard against digest
# collisions. Fields are big-endian, so entries sort bytewise: by key, with the row to keep first within each key.
_KEY_BYTES = 48
_ENTRY_DTYPE = np.dtype(
    [
        ("key", f"V{_KEY_BYTES}"),
        ("shortness", ">u8"),
        ("id", ">u8"),
        ("row", ">u8"),
        ("size", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(2**63)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as 64 hex digits."""
    return sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    fan_in: int = FAN_IN,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and its ``digest``.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one duplicate group.
    Exactly one row per group is kept: the longest text, then the smallest id (nulls last), with remaining ties
    broken arbitrarily. Other columns are ignored. ``digest`` must return 64 hex digits; texts with the same digest
    but a different length or checksum are kept separate in every merge round.
    """
    return _mark_duplicates(documents, fan_in, digest).drop(*IDENTITY_COLUMNS)


def drop_exact_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Deduplicate documents, returning the full rows that ``find_exact_duplicates`` marks as kept."""
    grouped = _mark_duplicates(documents, fan_in, sha256).groupBy(*IDENTITY_COLUMNS)
    return select_documents(
        documents,
        grouped.agg(count("*").alias("count"), F.max("kept").alias("kept")).filter(
            "kept"
        ),
    )


def _mark_duplicates(
    documents: DataFrame, fan_in: int, digest: Callable[[Column], Column]
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    normalized_text = regexp_replace(sanitize_text(), f"[{WHITE_SPACE}]+", "").alias(
        "bare"
    )
    collision_checks = (
        lpad(F.hex(value), 16, "0")
        for value in (octet_length("bare"), xxhash64("bare"))
    )
    keyed_df = materialize(
        documents.select(
            "doc_id",
            *identity_columns(),
            length(sanitize_text()).alias("n_chars"),
            normalized_text,
        )
        .withColumn("key", unhex(concat(digest(col("bare")), *collision_checks)))
        .withColumn("row", monotonically_increasing_id())
        .drop("bare")
    )
    joined = Lookup(_merge_tree(keyed_df, fan_in), ["key"]).attach(keyed_df)
    return joined.select(
        "doc_id",
        *IDENTITY_COLUMNS,
        nullif(coalesce("best_id", "id"), lit(NULL_ID_SENTINEL)).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        expr("row = coalesce(best_row, row) AS kept"),
        expr("lower(hex(substring(key, 1, 32))) AS digest"),
    )


def _merge_tree(keyed_df: DataFrame, fan_in: int) -> DataFrame:
    """Return the row to keep and the group size for each key that has duplicates."""
    leaves = keyed_df.select(
        "key", "n_chars", "id", "row", spark_partition_id().alias("leaf")
    )
    num_partitions = max(leaves.rdd.getNumPartitions(), 1)
    schema = "shard bigint, records binary, team bigint"

    team_size = fan_in
    runs = map_batches(
        leaves,
        partial(_build_sorted_runs, fan_in, min(team_size, num_partitions)),
        schema,
    )
    while team_size < num_partitions:
        team_size *= fan_in
        runs = runs.groupBy("team", "shard").applyInArrow(
            _merge_round(fan_in, min(team_size, num_partitions)), schema
        )
    return runs.groupBy("shard").applyInArrow(
        _final_merge_round, "key binary, best_id bigint, best_row bigint, size bigint"
    )


def _build_sorted_runs(
    fan_in: int, team_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["key"] = to_byte_rows(batch["key"]).values.view(_ENTRY_DTYPE["key"])
        entries["shortness"] = ~batch["n_chars"].to_numpy().astype(np.uint64)
        entries["id"] = batch["id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        entries["row"], entries["size"] = batch["row"].to_numpy(), 1
        yield _partition_run(
            _merge_runs(entries), batch["leaf"][0].as_py() // fan_in, team_size
        )


def _merge_round(fan_in: int, next_team_size: int) -> Callable[[pa.Table], pa.Table]:
    def merge_range(runs: pa.Table) -> pa.Table:
        next_team_id = runs["team"][0].as_py() // fan_in
        return pa.table(
            _partition_run(
                _merge_runs(unpack_records(runs, _ENTRY_DTYPE)),
                next_team_id,
                next_team_size,
            )
        )

    return merge_range


def _final_merge_round(runs: pa.Table) -> pa.Table:
    merged = _merge_runs(unpack_records(runs, _ENTRY_DTYPE))
    duplicate_groups = merged[merged["size"] > 1]
    return pa.table(
        {
            "key": as_binary(
                RaggedArray(
                    duplicate_groups["key"], np.arange(len(duplicate_groups) + 1)
                )
            ),
            "best_id": (duplicate_groups["id"] ^ _SIGN_BIT).view(np.int64),
            "best_row": duplicate_groups["row"].astype(np.int64),
            "size": duplicate_groups["size"].astype(np.int64),
        }
    )


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping the top-ranked entry for each key and summing the key's sizes.

    For byte strings, NumPy's stable sort detects already sorted runs and merges them.
    """
    merged = np.sort(runs.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    starts = run_starts(merged["key"])
    deduplicated = merged[starts]
    deduplicated["size"] = np.add.reduceat(merged["size"].astype(np.int64), starts)
    return deduplicated


def _partition_run(run: np.ndarray, team_id: int, team_size: int) -> pa.RecordBatch:
    """Range-partition a sorted run by digest into ``team_size`` shards for the next merge round."""
    digest_prefixes = run.view(">u8").reshape(len(run), -1)[:, 0]
    return pack_records(run, assign_shards(digest_prefixes, team_size), team=team_id)
