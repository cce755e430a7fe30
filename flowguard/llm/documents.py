"""Helpers to read and identify documents and attach result columns, regardless of any extra columns in the schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from flowguard.operators.joins import Lookup
from flowguard.sources import files
from flowguard.sources.inputs import table_path

# Word separators (ASCII whitespace), for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Placeholder for a null id; sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1
IDENTITY_COLUMNS = ["id", "text_hash"]

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Small tables are repartitioned across cores, as they may be one row group."""
    path = table_path(data_dir, name)
    files.require_inputs(spark, path)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < num_cores
        and files.size(spark, path) < num_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def sanitize_text(column: str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text, the form used by all operators."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def has_words(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def identity_columns() -> list[Column]:
    """Return non-null expressions for ``IDENTITY_COLUMNS``. Rows that match on them are duplicates of one document."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    temp_col = "_" * (max(map(len, df.columns)) + 1)
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its identity columns to avoid column name collisions in joins."""
    return documents.select(F.struct("*").alias("row"), *identity_columns())


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested in ``row`` and add ``result_cols``, replacing any columns of the same name."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def select_documents(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row per document in ``identities``, whose ``count`` column holds each document's input row count."""
    lookup = Lookup(identities.select(*IDENTITY_COLUMNS, "count"), IDENTITY_COLUMNS)
    if not lookup.rows:
        return documents.limit(0)
    matched = lookup.attach(wrap_rows(documents), "inner")
    if not lookup.table.filter("count > 1").isEmpty():
        matched = matched.filter("count = 1").unionByName(
            matched.filter("count > 1").dropDuplicates(IDENTITY_COLUMNS)
        )
    return unwrap_rows(matched)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids, sampled by hash.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are ignored.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    # Downsample first so the final aggregation and sort stay small regardless of the number of labels.
    downsampled = valid_labels.filter(
        sample_key < (2 * max_examples + 100) / max(valid_labels.count(), 1)
    )
    label = col(label_col).cast("boolean")
    label_bounds = downsampled.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    sample = (
        label_bounds.filter("label = highest")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .drop("highest")
    )
    joined = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.withColumn("text", sanitize_text())
