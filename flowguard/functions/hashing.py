"""Deterministic hash expressions that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42
SESSION_ID_RANGE = 1_000_000

_DIGEST_DIGITS = 64
_CHUNK_DIGITS = 8


def uniform(*keys: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the keys and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def stable_session_id(
    source_ip: Column | str, destination_ip: Column | str, port: Column | str
) -> Column:
    """Return the SHA-256 of ``source-destination-port`` as an integer modulo 1,000,000; null if any input is null."""
    dash = lit("-")
    port = col(port) if isinstance(port, str) else port
    digest = sha2(
        concat(source_ip, dash, destination_ip, dash, port.cast("string")), 256
    )
    # Apply the modulus to each chunk's place value first, so the sum stays well below 2**63 and cannot overflow.
    chunks = (
        conv(substring(digest, start + 1, _CHUNK_DIGITS), 16, 10).cast("bigint")
        * pow(16, _DIGEST_DIGITS - _CHUNK_DIGITS - start, SESSION_ID_RANGE)
        for start in range(0, _DIGEST_DIGITS, _CHUNK_DIGITS)
    )
    return sum(chunks) % SESSION_ID_RANGE
