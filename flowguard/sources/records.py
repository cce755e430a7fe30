"""Read and write flows as JSON Lines, either as flat records or as hits that wrap the record in ``_source``.

Documents use dotted field names and ISO 8601 strings; DataFrames use snake_case names and timestamps. Writing
one document per line keeps the files splittable.
"""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from flowguard.errors import MissingColumnsError
from flowguard.functions.times import format_iso_time, parse_iso_time
from flowguard.schemas import DOTTED_NAMES, RECORD_TYPES
from flowguard.sources import files
from flowguard.sources.frames import to_struct_type, require_columns

_ENVELOPE_KEYS = {"doc_id": "_id", "index_name": "_index"}
_JSON_KEYS = {**_ENVELOPE_KEYS, **DOTTED_NAMES}
_COLUMN_NAMES_BY_JSON_KEY = {key: name for name, key in _JSON_KEYS.items()}


def to_records(flows_df: DataFrame) -> DataFrame:
    """Convert flows to the flat JSON record format, with JSON key names and ISO 8601 timestamps."""
    timestamp_exprs = {
        name: format_iso_time(name)
        for name, dtype in flows_df.dtypes
        if dtype == "timestamp"
    }
    return flows_df.withColumns(timestamp_exprs).toDF(
        *(_JSON_KEYS.get(name, name) for name in flows_df.columns)
    )


def to_hits(flows_df: DataFrame, envelope_columns: Iterable[str] = ()) -> DataFrame:
    """Convert flows to JSON hits, with IDs and ``envelope_columns`` at the top level and the rest in ``_source``."""
    records_df = to_records(flows_df)
    envelope_keys = [*_ENVELOPE_KEYS.values(), *envelope_columns]
    source_fields_sql = ", ".join(
        f"`{key}`" for key in records_df.columns if key not in envelope_keys
    )
    return records_df.selectExpr(
        *envelope_keys, f"struct({source_fields_sql}) AS _source"
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize document fields to flat columns with underscore-separated names.

    ``_source`` is unwrapped, nested structs are flattened and dots become underscores. If a field occurs
    both nested and as a literal key, the nested value takes precedence unless it is null.
    """
    source_columns: dict[str, list[str]] = {}
    paths = list(_iter_leaf_paths(df.schema))
    for path in sorted(paths, key=len, reverse=True):
        source_columns.setdefault(_path_to_column_name(path), []).append(
            ".".join(f"`{part}`" for part in path)
        )
    column_names = dict.fromkeys(_path_to_column_name(path) for path in paths)
    return df.selectExpr(
        *(
            f"coalesce({', '.join(source_columns[name])}) AS `{name}`"
            for name in column_names
        )
    )


def normalize_flows(df: DataFrame) -> DataFrame:
    """Apply ``normalize_columns`` and parse any known timestamp columns that were read as strings."""
    flat_df = normalize_columns(df)
    string_columns = [name for name, dtype in flat_df.dtypes if dtype == "string"]
    return _parse_timestamps(
        flat_df,
        [name for name in string_columns if RECORD_TYPES.get(name) == "timestamp"],
    )


def build_schema_with_aliases(schema: StructType | str) -> StructType:
    """Build a JSON read schema that accepts snake_case, dotted or nested names, at the top level or in ``_source``."""
    struct_type = to_struct_type(schema)
    field_tree: dict = {}
    for name, field in zip(
        struct_type.names, _to_json_schema(struct_type), strict=True
    ):
        field_tree[name] = field_tree[field.name] = field.dataType
        *parents, leaf = field.name.split(".")
        reduce(lambda node, key: node.setdefault(key, {}), parents, field_tree)[
            leaf
        ] = field.dataType
    return _to_nested_struct({**field_tree, "_source": field_tree})


def write_records(flows_df: DataFrame, path: str) -> None:
    """Write flat JSON records, keeping null fields so readers can distinguish all-null columns from missing ones."""
    to_records(flows_df).write.json(path, ignoreNullFields=False)


def read_raw_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    required: Collection[str] = (),
) -> DataFrame:
    """Read flat JSON records with normalized column names, leaving timestamps as strings.

    Raises ``MissingColumnsError`` if the input is non-empty and no record has the key of a ``required`` column.
    """
    files.require_inputs(spark, path)
    records_df = normalize_columns(
        spark.read.json(path, _to_json_schema(to_struct_type(schema)), mode="FAILFAST")
    )
    require_columns(records_df, required, path)
    if missing_columns := required and _find_missing_keys(
        spark.read.text(path), required
    ):
        raise MissingColumnsError(path, missing_columns)
    return records_df


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    required: Collection[str] = (),
) -> DataFrame:
    """Like ``read_raw_records``, but parse timestamps so the result matches the given schema."""
    struct_type = to_struct_type(schema)
    return _parse_timestamps(
        read_raw_records(spark, path, struct_type, required),
        _get_timestamp_columns(struct_type),
    )


def read_hit_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    envelope_columns: Iterable[str] = (),
) -> DataFrame:
    """Read JSON hits produced by ``to_hits`` into a DataFrame with the given schema."""
    files.require_inputs(spark, path)
    struct_type = to_struct_type(schema)
    envelope_keys = {*_ENVELOPE_KEYS.values(), *envelope_columns}
    fields = _to_json_schema(struct_type)
    source_field = StructField(
        "_source",
        StructType([field for field in fields if field.name not in envelope_keys]),
    )
    hit_schema = StructType(
        [*(field for field in fields if field.name in envelope_keys), source_field]
    )
    flat_df = normalize_columns(spark.read.json(path, hit_schema, mode="FAILFAST"))
    return _parse_timestamps(flat_df, _get_timestamp_columns(struct_type)).selectExpr(
        *struct_type.names
    )


def _find_missing_keys(lines_df: DataFrame, columns: Collection[str]) -> list[str]:
    """Return the columns missing from every record. The first record usually has them all, avoiding a full scan."""
    keys_df = lines_df.select(json_object_keys("value").alias("keys")).dropna()
    first_row = keys_df.first()
    to_check = [
        name
        for name in columns
        if first_row and _JSON_KEYS.get(name, name) not in first_row["keys"]
    ]
    if not to_check:
        return []
    found = keys_df.agg(
        *(
            bool_or(array_contains("keys", _JSON_KEYS.get(name, name)))
            for name in to_check
        )
    ).first()
    return [
        name for name, is_present in zip(to_check, found, strict=True) if not is_present
    ]


def _to_nested_struct(tree: dict) -> StructType:
    fields = (
        (key, _to_nested_struct(node) if isinstance(node, dict) else node)
        for key, node in tree.items()
    )
    return StructType([StructField(key, dtype) for key, dtype in fields])


def _iter_leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterable[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def _path_to_column_name(path: tuple[str, ...]) -> str:
    key = ".".join(path).removeprefix("_source.")
    return _COLUMN_NAMES_BY_JSON_KEY.get(key, key.replace(".", "_"))


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, TimestampType)]


def _to_json_schema(schema: StructType) -> StructType:
    timestamp_columns = _get_timestamp_columns(schema)
    dtypes = {
        field.name: StringType() if field.name in timestamp_columns else field.dataType
        for field in schema
    }
    return StructType(
        [
            StructField(_JSON_KEYS.get(name, name), dtype)
            for name, dtype in dtypes.items()
        ]
    )


def _parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: parse_iso_time(col(name)) for name in columns})
