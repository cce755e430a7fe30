"""Mapping of IP addresses to network zones, and detection of denied traffic between zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from flowguard.functions.addresses import ip_to_number
from flowguard.operators.joins import Lookup

NO_ZONE = "(none)"

# Ranges are indexed by /16 block, which turns the range join into an equi-join on at most 65,536 keys.
_BLOCK_BITS = 16


def build_zone_ranges(zones: DataFrame) -> DataFrame:
    """Add numeric ``low`` and ``high`` bounds and drop zones with an empty or invalid address range."""
    bounds = {"low": ip_to_number("start_ip"), "high": ip_to_number("end_ip")}
    return zones.withColumns(bounds).filter("low <= high")


def add_zones(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``source_zone``, ``destination_zone`` and ``is_denied``.

    An address maps to the narrowest range that contains it, with ties broken by ascending zone name.
    The zone is null for values that are not IPv4 addresses or that match no range.
    """
    by_block = build_zone_ranges(zones).selectExpr(
        f"explode(sequence(shiftright(low, {_BLOCK_BITS}), shiftright(high, {_BLOCK_BITS}))) AS _block",
        "struct(high - low AS width, zone_name, low, high, denied_zones) AS zone",
    )
    lookup = Lookup(
        by_block.groupBy("_block").agg(
            expr("sort_array(collect_list(zone)) AS _zones")
        ),
        ["_block"],
    )
    narrowest_zone = expr(
        "get(filter(_zones, zone -> _address >= zone.low AND _address <= zone.high), 0)"
    )

    enriched = flows
    for endpoint in ("source", "destination"):
        with_address = enriched.withColumn("_address", ip_to_number(f"{endpoint}_ip"))
        candidates = lookup.attach(
            with_address.withColumn("_block", shiftright("_address", _BLOCK_BITS))
        )
        enriched = candidates.withColumn(f"_{endpoint}", narrowest_zone).drop(
            "_address", "_block", "_zones"
        )
    return enriched.selectExpr(
        *flows.columns,
        "_source.zone_name AS source_zone",
        "_destination.zone_name AS destination_zone",
        "array_contains(_source.denied_zones, _destination.zone_name) <=> true AS is_denied",
    )


def select_denied_flows(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the flows whose destination zone is on their source zone's deny list."""
    return add_zones(flows, zones).filter("is_denied").drop("is_denied")


def build_traffic_matrix(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate flows, distinct sources and bytes for each source and destination zone pair with traffic."""
    enriched = add_zones(
        flows.select("source_ip", "destination_ip", "session_iflow_bytes"), zones
    )
    zone_cols = ["source_zone", "destination_zone"]
    return (
        enriched.fillna(NO_ZONE, zone_cols)
        .groupBy(*zone_cols)
        .agg(
            expr("count(*) AS flows"),
            expr("count(DISTINCT source_ip) AS sources"),
            expr("coalesce(sum(session_iflow_bytes), 0) AS total_bytes"),
            expr("bool_or(is_denied) AS is_denied"),
        )
    )
