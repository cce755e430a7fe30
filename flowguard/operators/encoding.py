"""Encoding of engineered flow features as numeric vectors for the models."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowguard.operators.cleaning import all_not_null
from flowguard.operators.features import FeatureTables, add_row_features
from flowguard.sources.frames import require_columns

# Model input columns, in the order used for training.
CATEGORICAL_INPUTS = (
    "source_ip",
    "destination_ip",
    "network_transport",
    "event_action",
    "tcp_flags",
    "agent_version",
    "fleet_action_type",
    "message",
    "proto_port_pair",
    "version_action_pair",
)
NUMERIC_INPUTS = (
    "source_port",
    "destination_port",
    "session_iflow_bytes",
    "session_iflow_pkts",
    "flow_count_per_minute",
    "unique_dst_ports",
    "bytes_ratio",
    "port_entropy",
    "flow_duration",
    "bytes_per_pkt",
    "msg_code",
    "is_suspicious_ratio",
)
MODEL_INPUTS = (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)

HASH_BUCKETS = 32
MISSING_CATEGORY = "nan"
FEATURE_NAMES = (
    *(f"bucket_{bucket}" for bucket in range(HASH_BUCKETS)),
    *NUMERIC_INPUTS,
)

# Full specification of the feature encoding. It is saved with each model and validated on load.
ENCODING = {
    "hash": "md5",
    "hash_buckets": HASH_BUCKETS,
    "missing_category": MISSING_CATEGORY,
    "categorical_inputs": list(CATEGORICAL_INPUTS),
    "feature_names": list(FEATURE_NAMES),
}


def hash_encode(
    flows: DataFrame,
    columns: Sequence[str] = CATEGORICAL_INPUTS,
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Add ``buckets``, the count of the row's categorical values per hash bucket (MD5 modulo ``num_buckets``)."""
    counts_sql = ", ".join(
        f"int({expr})" for expr in _bucket_count_exprs(len(columns), num_buckets)
    )
    return _with_bucket_chars(flows, columns, num_buckets).selectExpr(
        *flows.columns, f"array({counts_sql}) AS buckets"
    )


def add_feature_vector(flows: DataFrame) -> DataFrame:
    """Add ``features``: the hash bucket counts followed by the numeric inputs, with nulls replaced by 0.

    Uses an Arrow UDF because the rows are sent to the models' Python workers anyway. Each distinct value in a
    column is hashed once per batch.
    """

    @arrow_udf("array<double>")
    def feature_vector(*columns: pa.Array) -> pa.Array:
        values = np.zeros(len(columns[0]) * len(FEATURE_NAMES))
        row_offsets = np.arange(0, len(values) + 1, len(FEATURE_NAMES))
        for column in columns[: len(CATEGORICAL_INPUTS)]:
            encoded = column.dictionary_encode()
            last_bytes = [
                hashlib.md5(text, usedforsecurity=False).digest()[-1]
                for text in encoded.dictionary.tolist()
            ]
            values[
                row_offsets[:-1]
                + (np.array(last_bytes, int) % HASH_BUCKETS)[encoded.indices.to_numpy()]
            ] += 1
        for feature_index, column in enumerate(
            columns[len(CATEGORICAL_INPUTS) :], HASH_BUCKETS
        ):
            values[feature_index :: len(FEATURE_NAMES)] = column.to_numpy()
        return pa.ListArray.from_arrays(
            pa.array(row_offsets, pa.int32()), pa.array(values)
        )

    categoricals = (
        F.expr(f"binary(coalesce(string({name}), '{MISSING_CATEGORY}'))")
        for name in CATEGORICAL_INPUTS
    )
    vector = feature_vector(*categoricals, *map(F.expr, _numeric_input_exprs()))
    return (
        require_columns(flows, MODEL_INPUTS, "the model input")
        .drop("features")
        .withColumn("features", vector)
    )


def feature_matrix(flows: DataFrame, tables: FeatureTables | None = None) -> DataFrame:
    """Drop flows with a null critical field and add ``features`` to the rest.

    By default, ``tables`` is computed from ``flows``, which should be materialized. Categorical columns are
    hashed before the joins, so any that the caller does not select are never shuffled.
    """
    hashed_flows = _with_bucket_chars(add_row_features(flows.filter(all_not_null())))
    return _with_vector((tables or FeatureTables.of(flows)).add_to(hashed_flows))


def _with_bucket_chars(
    flows: DataFrame,
    columns: Sequence[str] = CATEGORICAL_INPUTS,
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Add a helper column with one character per categorical value, whose code point is the value's hash bucket.

    Counting characters takes one call per bucket; comparing every value with every bucket would generate a method
    too large for the JIT compiler.
    """
    if num_buckets < 1 or 128 % num_buckets:
        raise ValueError("the number of hash buckets must be a power of two, up to 128")
    last_byte_sql = (
        f"int(conv(substring(md5(coalesce(text, '{MISSING_CATEGORY}')), 31), 16, 10))"
    )
    values_sql = ", ".join(f"string({name})" for name in columns)
    bucket_chars_sql = f"array_join(transform(array({values_sql}), text -> chr({last_byte_sql} % {num_buckets})), '')"
    return flows.withColumn("_letters", F.expr(bucket_chars_sql))


def _bucket_count_exprs(num_columns: int, num_buckets: int) -> list[str]:
    return [
        f"{num_columns} - octet_length(replace(_letters, chr({bucket})))"
        for bucket in range(num_buckets)
    ]


def _numeric_input_exprs() -> list[str]:
    return [f"coalesce(double({name}), 0D)" for name in NUMERIC_INPUTS]


def _with_vector(hashed_flows: DataFrame) -> DataFrame:
    count_exprs = _bucket_count_exprs(len(CATEGORICAL_INPUTS), HASH_BUCKETS)
    feature_exprs = [
        *(f"double({expr})" for expr in count_exprs),
        *_numeric_input_exprs(),
    ]
    return hashed_flows.selectExpr(
        "* EXCEPT (_letters)", f"array({', '.join(feature_exprs)}) AS features"
    )
