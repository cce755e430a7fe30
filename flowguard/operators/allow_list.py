"""Allow list of low-risk ports and trusted IP addresses whose traffic is never reported."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from flowguard.functions.verdicts import is_confirmed, is_judged
from flowguard.operators.joins import Lookup

ALLOW_LIST_FIELDS = ("destination_port", "source_ip", "destination_ip")
ENTRY_COLUMNS = ["field_name", "field_value"]

_MATCH_FLAG_COLUMNS = [f"listed_{field}" for field in ALLOW_LIST_FIELDS]


class AllowList:
    """Matches flows against (``field_name``, ``field_value``) entries by exact string comparison.

    Lists of up to ``max_inline`` entries are inlined as a filter expression; longer lists use a join.
    """

    def __init__(self, entries: DataFrame, max_inline: int = 1000):
        self.entries = entries.select(*ENTRY_COLUMNS).distinct()
        head_rows = entries.select(*ENTRY_COLUMNS).take(max_inline + 1)
        self._inline = sorted(set(head_rows)) if len(head_rows) <= max_inline else None
        if self._inline is None:
            self._lookup = Lookup(
                self.entries.withColumn("_listed", lit(True)), ENTRY_COLUMNS
            )

    def flag_fields(self, flows: DataFrame) -> DataFrame:
        """Add a ``listed_<field>`` flag for each allow list field. Null values never match."""
        flagged = flows
        for field, flag_column in zip(
            ALLOW_LIST_FIELDS, _MATCH_FLAG_COLUMNS, strict=True
        ):
            field_value = expr(f"string({field})")
            if self._inline is not None:
                is_match = field_value.isin(
                    [value for name, value in self._inline if name == field]
                )
            else:
                join_keys = {"field_name": lit(field), "field_value": field_value}
                flagged = self._lookup.attach(
                    flagged.withColumns(join_keys),
                    key_source=flows.withColumns(join_keys),
                )
                is_match = col("_listed")
            flagged = flagged.withColumn(flag_column, is_match.eqNullSafe(True)).drop(
                "_listed", *ENTRY_COLUMNS
            )
        return flagged

    def flag(self, flows: DataFrame) -> DataFrame:
        """Add an ``is_listed`` flag that is true when any entry matches the flow."""
        return (
            self.flag_fields(flows)
            .withColumn("is_listed", expr(" OR ".join(_MATCH_FLAG_COLUMNS)))
            .drop(*_MATCH_FLAG_COLUMNS)
        )

    def suppress(self, flows: DataFrame) -> DataFrame:
        """Filter out flows that match any entry."""
        return (
            self.flag_fields(flows)
            .filter(f"NOT ({' OR '.join(_MATCH_FLAG_COLUMNS)})")
            .drop(*_MATCH_FLAG_COLUMNS)
        )

    def usage(self, flows: DataFrame) -> DataFrame:
        """Return each entry's match count (``flows``), exclusive match count (``sole_flows``) and ``flow_share``."""
        value_exprs = [
            f"IF(listed_{field}, string({field}), NULL) AS {field}"
            for field in ALLOW_LIST_FIELDS
        ]
        match_count_expr = f"{' + '.join(f'int({flag_column})' for flag_column in _MATCH_FLAG_COLUMNS)} AS matches"
        matched = unpivot_fields(
            self.flag_fields(flows).selectExpr(*value_exprs, match_count_expr),
            "matches",
        )
        match_counts = matched.groupBy(*ENTRY_COLUMNS).agg(
            expr("count(*) AS flows"), expr("count_if(matches = 1) AS sole_flows")
        )
        usage = self.entries.join(match_counts, ENTRY_COLUMNS, "left").fillna(0)
        return usage.withColumn("flow_share", col("flows") / max(flows.count(), 1))


def unpivot_fields(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each flow's non-null allow list fields into (``field_name``, ``field_value``) rows."""
    pairs = ", ".join(f"'{field}', string({field})" for field in ALLOW_LIST_FIELDS)
    stack_expr = (
        f"stack({len(ALLOW_LIST_FIELDS)}, {pairs}) AS (field_name, field_value)"
    )
    return flows.selectExpr(*extra_columns, stack_expr).filter(
        "field_value IS NOT NULL"
    )


def suggest_entries(
    anomalies: DataFrame,
    entries: DataFrame,
    min_false_alarms: int = 5,
    false_alarms_per_confirmed: int = 9,
) -> DataFrame:
    """Suggest new entries for ports and addresses whose anomalies analysts nearly always marked as false alarms."""
    reviewed = anomalies.filter(is_judged()).withColumn("is_confirmed", is_confirmed())
    verdict_counts = (
        unpivot_fields(reviewed, "is_confirmed")
        .groupBy(*ENTRY_COLUMNS)
        .agg(
            expr("count_if(NOT is_confirmed) AS false_alarms"),
            expr("count_if(is_confirmed) AS confirmed"),
        )
    )
    threshold = greatest(
        lit(min_false_alarms), col("confirmed") * false_alarms_per_confirmed
    )
    return (
        verdict_counts.filter(col("false_alarms") >= threshold)
        .join(entries, ENTRY_COLUMNS, "left_anti")
        .withColumn("false_share", expr("false_alarms / (false_alarms + confirmed)"))
    )
