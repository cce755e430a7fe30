"""IPv4 address validation and conversion between strings and integers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    isnotnull,
    lit,
    regexp_like,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(address: Column | str) -> Column:
    """Check whether a string is a dotted-quad IPv4 address with no leading zeros or whitespace."""
    return regexp_like(address, lit(_IPV4))


def ip_to_number(address: Column | str) -> Column:
    """Convert an IPv4 address to its 32-bit value. Return null for IPv6 or any other string."""
    # Unlike split_part, substring_index does not compile a pattern for every row.
    octets = (
        shiftleft(
            substring_index(substring_index(address, ".", part), ".", -1).try_cast(
                "bigint"
            ),
            shift,
        )
        for part, shift in enumerate(_OCTET_SHIFTS, start=1)
    )
    number = reduce(lambda left, right: left.bitwiseOR(right), octets)
    return when(is_ipv4(address), number)


def number_to_ip(number: Column | str) -> Column:
    """Convert a 32-bit value to a dotted-quad IPv4 address."""
    octets = [shiftright(number, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS]
    return when(isnotnull(number), concat_ws(".", *octets))
