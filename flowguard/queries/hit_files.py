"""Queries that parse and validate the search hit files written by the import and read by the scan."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.clock import ARRIVAL_MARGIN
from flowguard.operators import hit_checks
from flowguard.plans import preparation
from flowguard.queries.common import (
    REFERENCE_TIME,
    SQL_REFERENCE_TIME,
    load_hit_files,
    sql_iso_time,
)
from flowguard.schemas import DOTTED_NAMES, LOGGED_TYPES, NUMERIC_FIELDS
from flowguard.sources.inputs import read_table
from flowguard.sources.scratch import new_folder


def _sql_extract_json_field(name: str) -> str:
    nested, literal = (
        f"json_extract(source, '$.{path}')"
        for path in (DOTTED_NAMES[name], f'"{DOTTED_NAMES[name]}"')
    )
    return f"""CASE WHEN json_type({nested}) <> 'NULL' THEN {nested}
                    WHEN json_type({literal}) <> 'NULL' THEN {literal} END"""


def _sql_cast_field(name: str) -> str:
    text = f"json_extract_string({name}, '$')"
    if LOGGED_TYPES[name] == "timestamp":
        return sql_iso_time(text)
    if LOGGED_TYPES[name] == "string":
        return text
    return rf"IF(regexp_full_match({text}, '-?\d+'), TRY_CAST({text} AS {LOGGED_TYPES[name]}), NULL)"


def _sql_coerce_number(name: str) -> str:
    text = f"json_extract_string({name}, '$')"
    return rf"""CASE json_type({name}) WHEN 'BOOLEAN' THEN IF({text} = 'true', 1, 0)
        WHEN 'VARCHAR' THEN IF(regexp_full_match({text}, '-?\d+(\.\d+)?'), TRY_CAST({text} AS DOUBLE), NULL)
        ELSE TRY_CAST({text} AS DOUBLE) END"""


_SQL_FILES = """(
    SELECT file_id, body,
           CASE WHEN body IS NULL OR body = '' THEN 'missing' WHEN NOT json_valid(body) THEN 'corrupt'
                WHEN json_type(body) <> 'ARRAY' THEN 'not_array' WHEN json_array_length(body) = 0 THEN 'empty'
                ELSE 'ok' END AS file_status
    FROM hit_files)"""
_SQL_ENTRIES = f"""(
    SELECT file_id, CAST(place - 1 AS INT) AS hit_position,
           json_extract_string(entry, '$._id') AS doc_id, json_extract_string(entry, '$._index') AS index_name,
           IF(json_type(entry, '$._source') = 'OBJECT', json_extract(entry, '$._source'), NULL) AS source,
           {", ".join(f"{_sql_extract_json_field(name)} AS {name}" for name in LOGGED_TYPES)}
    FROM (SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT file_id, json_extract(IF(file_status = 'ok', body, '[]'), '$[*]') AS entries
                FROM {_SQL_FILES})))"""


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hits in each readable file into typed flow records."""
    flat_hits = preparation.flatten_hit_files(
        load_hit_files(spark, data_dir), new_folder(spark, "flat-hits")
    )
    return flat_hits.drop("file_path")


FLATTEN_HITS_SQL = f"""
    SELECT file_id, hit_position, doc_id, index_name,
           {", ".join(f"{_sql_cast_field(name)} AS {name}" for name in LOGGED_TYPES)}
    FROM {_SQL_ENTRIES} WHERE source IS NOT NULL"""


def audit_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status and its counts of invalid and duplicate entries."""
    return preparation.audit_hit_files(
        load_hit_files(spark, data_dir), new_folder(spark, "hit-audit")
    ).drop("file_path")


AUDIT_HIT_FILES_SQL = f"""
    WITH entries AS (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY file_id, hit_position) AS occurrence
        FROM {_SQL_ENTRIES})
    SELECT file_id, file_status, count(hit_position) AS entries,
           count(hit_position) - count(source) AS without_source,
           count(source) - count({_sql_cast_field("ts")}) AS bad_time,
           count(*) FILTER (
               {" OR ".join(f"json_type({name}) NOT IN ('BIGINT', 'UBIGINT')" for name in NUMERIC_FIELDS)}
           ) AS wrong_type,
           count(*) FILTER (occurrence > 1) AS repeated
    FROM {_SQL_FILES} LEFT JOIN entries USING (file_id) GROUP BY file_id, file_status"""


def coerce_hit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each hit's numeric fields for model input, defaulting missing or invalid values to 0."""
    return hit_checks.coerce_numbers(load_hit_files(spark, data_dir)).drop("file_path")


COERCE_HIT_NUMBERS_SQL = f"""
    SELECT file_id, hit_position, {", ".join(f"coalesce({name}, 0) AS {name}" for name in NUMERIC_FIELDS)},
           {" + ".join(f"CAST({name} IS NULL AS INT)" for name in NUMERIC_FIELDS)} AS defaulted
    FROM (SELECT file_id, hit_position, {", ".join(f"{_sql_coerce_number(name)} AS {name}" for name in NUMERIC_FIELDS)}
          FROM {_SQL_ENTRIES} WHERE source IS NOT NULL)"""


def hit_file_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a watermark from each readable file, for rebuilding a lost tracking log."""
    return hit_checks.file_watermarks(
        load_hit_files(spark, data_dir), REFERENCE_TIME - ARRIVAL_MARGIN
    ).drop("file_path")


HIT_FILE_WATERMARKS_SQL = f"""
    SELECT file_id, count(event_time) AS timed_hits,
           strftime(timezone('UTC', coalesce(max(event_time), {SQL_REFERENCE_TIME} - INTERVAL 10 SECOND)),
                    '%Y-%m-%dT%H:%M:%S.%gZ') AS next_mark,
           count(event_time) = 0 AS used_fallback
    FROM {_SQL_FILES}
    LEFT JOIN (SELECT file_id, {_sql_cast_field("ts")} AS event_time FROM {_SQL_ENTRIES}) USING (file_id)
    WHERE file_status IN ('ok', 'empty') GROUP BY file_id"""


def compare_field_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types observed in the hits with the training corpus schema."""
    corpus = read_table(spark, data_dir, "labelled_flows")
    return hit_checks.compare_field_sets(load_hit_files(spark, data_dir), corpus)


COMPARE_FIELD_SETS_SQL = f"""
    WITH RECURSIVE members(hit, path, content) AS (
        SELECT (file_id, hit_position), CAST(NULL AS VARCHAR), source FROM {_SQL_ENTRIES} WHERE source IS NOT NULL
        UNION ALL
        SELECT hit, concat_ws('.', path, unnest(json_keys(content))), unnest(json_extract(content, '$.*'))
        FROM members WHERE json_type(content) = 'OBJECT'),
    logged AS (
        SELECT IF(path = '@timestamp', 'ts', replace(path, '.', '_')) AS field_name,
               string_agg(DISTINCT kind, ',' ORDER BY kind) AS log_kinds, count(DISTINCT hit) AS hit_count
        FROM (SELECT *, CASE json_type(content) WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'VARCHAR' THEN 'text' ELSE 'number' END AS kind
              FROM members WHERE json_type(content) NOT IN ('OBJECT', 'NULL'))
        GROUP BY 1),
    trained AS (
        SELECT column_name AS field_name,
               CASE WHEN column_type = 'VARCHAR' THEN 'text' WHEN column_type LIKE 'TIMESTAMP%' THEN 'time'
                    ELSE 'number' END AS corpus_kind
        FROM (DESCRIBE labelled_flows))
    SELECT field_name,
           CASE WHEN hit_count IS NULL THEN 'corpus_only' WHEN corpus_kind IS NULL THEN 'logs_only'
                ELSE 'both' END AS presence,
           corpus_kind, log_kinds, coalesce(hit_count, 0) AS hit_count
    FROM trained FULL JOIN logged USING (field_name)"""
