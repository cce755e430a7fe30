"""Feature engineering for flows. Original log values are never modified."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, unhex

from flowguard.functions.hashing import stable_session_id
from flowguard.functions.times import utc_minute
from flowguard.operators.joins import Lookup
from flowguard.operators.ordered import add_row_numbers
from flowguard.parallel import run_concurrently
from flowguard.sources.scratch import materialize

MINUTE_FEATURES = ("flow_count_per_minute", "unique_dst_ports", "port_entropy")
NO_MESSAGE_CODE = -1

# Bytes per packet outside this range suggest probing or bulk transfer.
USUAL_BYTES_PER_PACKET = (2, 1000)

_SOURCE_MINUTE_KEYS = ("source_ip", "minute_start")


def add_session_ids(flows: DataFrame) -> DataFrame:
    """Derive ``session_id`` from the connection fields. Intended for sensors that do not assign session IDs."""
    return flows.withColumn(
        "session_id",
        stable_session_id("source_ip", "destination_ip", "destination_port"),
    )


def add_row_features(flows: DataFrame) -> DataFrame:
    """Add the row-level features: bytes per packet, a suspicious-ratio flag and two categorical feature crosses."""
    ratio = "try_divide(double(session_iflow_bytes), double(session_iflow_pkts) + 1)"
    min_ratio, max_ratio = USUAL_BYTES_PER_PACKET
    features = {
        "bytes_ratio": ratio,
        "bytes_per_pkt": ratio,
        "is_suspicious_ratio": f"coalesce({ratio} < {min_ratio} OR {ratio} > {max_ratio}, false)",
        "proto_port_pair": "concat(network_transport, '-', string(destination_port))",
        "version_action_pair": "concat(agent_version, '-', fleet_action_type)",
    }
    return flows.withColumns({name: F.expr(expr) for name, expr in features.items()})


def compute_minute_features(flows: DataFrame) -> DataFrame:
    """Aggregate by source and minute: flows with a session ID, distinct destination ports and port entropy.

    Pre-aggregating by port spreads a high-volume source across many tasks and leaves one row per port.
    """
    port_counts = (
        flows.filter("source_ip IS NOT NULL AND ts IS NOT NULL")
        .groupBy(
            "source_ip", utc_minute("ts").alias("minute_start"), "destination_port"
        )
        .agg(
            F.expr("count(session_id) AS sessions"),
            F.expr("count(destination_port) AS n"),
        )
    )
    # -sum(p ln p) = ln N - sum(n ln n) / N. Decimal sums are exact, so the result is independent of row order.
    sum_nlogn = "double(sum(IF(n > 1, cast(n * ln(n) AS decimal(32, 15)), 0)))"
    entropy = f"CASE count(destination_port) WHEN 0 THEN NULL WHEN 1 THEN 0D ELSE ln(sum(n)) - {sum_nlogn} / sum(n) END"
    return port_counts.groupBy("source_ip", "minute_start").agg(
        F.expr("sum(sessions) AS flow_count_per_minute"),
        F.expr("count(destination_port) AS unique_dst_ports"),
        F.expr(f"{entropy} AS port_entropy"),
    )


def add_minute_features(flows: DataFrame) -> DataFrame:
    """Add ``minute_start`` and the source's per-minute features, which are null if the source or timestamp is null."""
    return Lookup(compute_minute_features(flows), _SOURCE_MINUTE_KEYS).attach(
        _with_minute(flows)
    )


def build_message_vocabulary(flows: DataFrame) -> DataFrame:
    """Assign each distinct message a zero-based ``msg_code``, in code point order."""
    return add_row_numbers(
        flows.filter("message IS NOT NULL").select("message").distinct(),
        "message",
        "msg_code",
    )


class Vocabulary:
    """Maps log messages to integer codes, backed by a DataFrame of ``message`` and ``msg_code``.

    Messages can be long, so their digests are used as the join key.
    """

    def __init__(self, codes: DataFrame, is_stored: bool = False):
        self.codes = codes if is_stored else materialize(codes)
        self._lookup = Lookup(
            self.codes.select(_message_digest(), "msg_code"),
            ["message_digest"],
            is_stored=True,
        )

    @classmethod
    def of(cls, flows: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the messages in ``flows``."""
        return cls(build_message_vocabulary(flows))

    def add_codes(
        self, flows: DataFrame, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``msg_code``, using -1 for null and out-of-vocabulary messages."""
        keys = None if key_source is None else key_source.select(_message_digest())
        encoded = self._lookup.attach(
            flows.drop("msg_code").select("*", _message_digest()), key_source=keys
        )
        return encoded.drop("message_digest").withColumn(
            "msg_code", coalesce("msg_code", lit(NO_MESSAGE_CODE))
        )


def engineer_features(
    flows: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Add all nine features. If no saved vocabulary is given, build one from this batch.

    ``flows`` must be deduplicated. It is read several times, so it should also be materialized.
    """
    return FeatureTables.of(flows, vocabulary).add_to(flows)


@dataclass(frozen=True)
class FeatureTables:
    """Lookup tables for the features that depend on the whole batch."""

    behaviour: Lookup
    vocabulary: Vocabulary

    @classmethod
    def of(
        cls, flows: DataFrame, vocabulary: Vocabulary | None = None
    ) -> "FeatureTables":
        """Compute a batch's per-minute features, and build its message vocabulary unless a saved one is given."""
        tables = run_concurrently(
            flows.sparkSession,
            lambda: Lookup(compute_minute_features(flows), _SOURCE_MINUTE_KEYS),
            lambda: vocabulary or Vocabulary.of(flows),
        )
        return cls(*tables)

    def add_to(self, flows: DataFrame) -> DataFrame:
        """Add all nine features to ``flows``, which may be the full batch or a subset of it."""
        # Encode messages first, so the message column is pruned before any shuffle if it is unused downstream.
        encoded = _with_minute(self.vocabulary.add_codes(flows))
        return add_row_features(
            self.behaviour.attach(encoded, key_source=_with_minute(flows)).drop(
                "minute_start"
            )
        )


def _message_digest() -> Column:
    return unhex(sha2("message", 256)).alias("message_digest")


def _with_minute(flows: DataFrame) -> DataFrame:
    return flows.drop(*MINUTE_FEATURES).withColumn("minute_start", utc_minute("ts"))
