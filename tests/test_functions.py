"""Test column expressions against hand-computed values and the standard library."""

import hashlib
import ipaddress
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit
from flowguard.functions.addresses import ip_to_number, number_to_ip
from flowguard.functions.hashing import stable_session_id
from flowguard.functions.times import (
    format_iso_time,
    parse_iso_time,
    utc_day,
    utc_hour,
    utc_minute,
)
from flowguard.sources.frames import create_local_dataframe
from tests.rows import BASE_TIME, timestamp_at, collect_dicts


def evaluate(spark, inputs, data_type, expression):
    df = create_local_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def test_parse_iso_time_is_strict(spark):
    cases = {
        "2025-06-03T12:00:00": BASE_TIME,
        "2025-06-03T14:00:00+02:00": BASE_TIME,
        "2025-06-03T08:30:00.5-03:30": timestamp_at(0.5),
        "2025-06-03T12:00:00.999999999Z": timestamp_at(0.999999),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-02-29T00:00:00Z",
        "2025-06-03",
        "2025-06-03 12:00:00",
        " 2025-06-03T12:00:00",
        "now",
        "",
        None,
    ]
    invalid_inputs += [
        "2025-06-03T12:00:00Z\n",
        "2025-06-03T12:00:60Z",
        "2025-06-03T12:00:00.Z",
        "2025-06-03T12:00:00+0200",
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, cases, "string", parse_iso_time(col("x"))) == list(
        cases.values()
    )


def test_format_iso_time_uses_utc_and_truncates_fractional_seconds(spark):
    dst_overlap_time = datetime(2025, 11, 2, 4, 45, tzinfo=UTC)
    timestamps = [timestamp_at(0.999999), dst_overlap_time, None]
    assert evaluate(spark, timestamps, "timestamp", format_iso_time("x", 3)) == [
        "2025-06-03T12:00:00.999Z",
        "2025-11-02T04:45:00.000Z",
        None,
    ]


def test_truncation_floors_pre_epoch_timestamps(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    assert evaluate(spark, timestamps, "timestamp", utc_minute("x")) == [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    ]
    assert evaluate(spark, timestamps, "timestamp", utc_hour("x")) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]
    assert evaluate(spark, timestamps, "timestamp", utc_day("x")) == [
        date(1969, 12, 31)
    ]


def test_ip_conversion_round_trips(spark):
    addresses = ["0.0.0.0", "10.0.0.1", "127.255.0.100", "128.0.0.0", "255.255.255.255"]
    numbers = [int(ipaddress.ip_address(address)) for address in addresses]
    assert evaluate(spark, addresses, "string", ip_to_number("x")) == numbers
    assert evaluate(spark, [*numbers, None], "bigint", number_to_ip("x")) == [
        *addresses,
        None,
    ]


def test_ip_to_number_returns_null_for_malformed_addresses(spark):
    invalid_inputs = [
        "",
        "::1",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "１.2.3.4",
        None,
    ]
    assert evaluate(spark, invalid_inputs, "string", ip_to_number("x")) == [None] * len(
        invalid_inputs
    )


def test_session_ids_use_full_digest(spark):
    sources = [f"10.0.0.{host}" for host in range(50)] + ["", "é😀"]
    expected = [
        int(hashlib.sha256(f"{ip}-b--1".encode()).hexdigest(), 16) % 1_000_000
        for ip in sources
    ]
    session_id = stable_session_id("x", lit("b"), lit(-1))
    assert evaluate(spark, [*sources, None], "string", session_id) == [*expected, None]
