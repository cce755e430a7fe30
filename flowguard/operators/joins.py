"""Skew-aware joins between a large table and a lookup table with one row per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from flowguard.session import get_shuffle_partitions
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.flowguard.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16

# A key is hot above this fraction of an average shuffle partition. Its salt buckets are kept small to balance load.
_HOT_KEY_PARTITION_FRACTION = 0.5
_SALT_BUCKETS_PER_PARTITION = 128
# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never the join result.
_SKEW_SAMPLE_FRACTION = 0.02


class Lookup:
    """A keyed lookup table that is materialized and sized once, then joined to other DataFrames.

    Tables up to ``spark.flowguard.broadcastBytes`` are broadcast. Larger tables use a single shuffle join,
    with each hot key salted in proportion to its share of the rows.
    Set ``is_stored`` if the table is already materialized, to size it in place without copying it to scratch space.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], is_stored: bool = False):
        self.keys = list(keys)
        if is_stored:
            self.table = table
            metrics = table.agg(
                F.count("*").alias("rows"), _estimate_total_bytes(table).alias("bytes")
            ).first()
        else:
            self.table, metrics = materialize_with_metrics(
                table, bytes=_estimate_total_bytes(table)
            )
        self.rows: int = metrics["rows"]
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self._fits = metrics["bytes"] <= broadcast_limit

    def attach(
        self, df: DataFrame, how: str = "left", key_source: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``, keeping the columns of ``df`` first and in order. Null keys never match.

        ``how`` must be an inner join or any left join type. ``key_source`` is an optional DataFrame with the same
        join keys as ``df`` that is cheaper to compute; it is sampled instead of ``df`` to detect hot keys.
        """
        if self._fits:
            joined = df.join(broadcast(self.table), self.keys, how)
        else:
            joined = self._salted_join(
                df, how, df if key_source is None else key_source
            )
        return joined.selectExpr(
            *dict.fromkeys(f"`{name}`" for name in df.columns + joined.columns)
        )

    def _salted_join(self, df: DataFrame, how: str, key_source: DataFrame) -> DataFrame:
        key_hash = xxhash64(*self.keys).alias("_fingerprint")
        salt_counts = _get_hot_key_salt_counts(key_source.select(key_hash))
        if not salt_counts:
            return df.join(self.table, self.keys, how)
        hot_keys = broadcast(
            create_local_dataframe(
                df.sparkSession,
                salt_counts.items(),
                "_fingerprint bigint, _salts bigint",
            )
        )

        def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = frame.select("*", key_hash).join(
                hot_keys, "_fingerprint", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop(
                "_fingerprint", "_salts"
            )

        # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out identical rows.
        hash_cols = [
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, NumericType | TimestampType)
        ]
        row_hash = xxhash64(spark_partition_id(), *hash_cols)
        row_salt = when(isnull("_salts"), 0).otherwise(pmod(row_hash, "_salts"))
        all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        return (
            add_salt(df, row_salt)
            .join(add_salt(self.table, all_salts), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def _get_hot_key_salt_counts(key_hashes: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each hot key hash. There are at most two hot keys per shuffle partition."""
    sample_counts = (
        key_hashes.sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy("_fingerprint").count()
    )
    counts, metrics = materialize_with_metrics(
        sample_counts, probed_rows=F.sum("count")
    )
    rows_per_partition = (metrics["probed_rows"] or 0) / get_shuffle_partitions(
        key_hashes.sparkSession
    )
    hot_keys = counts.filter(
        col("count") > max(rows_per_partition * _HOT_KEY_PARTITION_FRACTION, 1)
    ).collect()
    return {
        key: math.ceil(count / rows_per_partition * _SALT_BUCKETS_PER_PARTITION)
        for key, count in hot_keys
    }


def _estimate_total_bytes(table: DataFrame) -> Column:
    size_exprs = [f"{_BYTES_PER_FIELD * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size_exprs.append(
                f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
