"""Binary packets for shuffling many small records, which is far cheaper than one Spark row per record."""

import numpy as np
import pyarrow as pa

from flowguard.llm.arrays import RaggedArray, as_binary, run_starts


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of ``n_shards`` equal ranges, using only its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def pack_records(
    records: np.ndarray, shard_ids: np.ndarray, **labels: int | bool
) -> pa.RecordBatch:
    """Pack each run of records for the same shard into one row with ``shard``, ``records`` and the label columns."""
    starts = run_starts(shard_ids)
    packets = {
        "shard": shard_ids[starts],
        "records": as_binary(RaggedArray(records, np.append(starts, len(records)))),
    }
    return pa.record_batch(
        packets | {name: np.full(len(starts), value) for name, value in labels.items()}
    )


def unpack_records(packets: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize all packets into a single array of records, preserving order."""
    return np.frombuffer(b"".join(packets["records"].to_pylist()), record_dtype)
