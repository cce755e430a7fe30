"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory, whose ``documents`` and ``labels`` tables are
used to train the two filters. Each result is written as Parquet to shared storage and read back to truncate the
lineage, so losing an executor never recomputes an earlier stage.

All stages except the last preserve the input columns, regardless of their names. Null text is treated as empty,
ids may be duplicated or null, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from flowguard.llm.documents import read_corpus_table
from flowguard.llm.jaccard_join import drop_near_duplicates
from flowguard.llm.line_dedup import drop_repeated_lines
from flowguard.llm.packing import split_into_pieces, pack_pieces
from flowguard.llm.quality_rules import drop_low_quality, learn_quality_rules
from flowguard.llm.queries import END_ID, PACKING_TOKENIZER
from flowguard.llm.token_ids import tokenizer_path
from flowguard.llm.toxicity import fit_toxicity
from flowguard.sources.scratch import new_table_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain toxic passages. Rows are evaluated independently; empty documents are kept."""
    return fit_toxicity(*_read_labelled_corpus(spark, sf_dir)).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail a base or learned quality rule. Rows are evaluated independently."""
    return drop_low_quality(
        docs, learn_quality_rules(*_read_labelled_corpus(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each near-duplicate group, and drop documents whose lines are all removed.

    Rows with the same id and text are treated as one document. Documents with no lines pass through unchanged.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Documents with no words match nothing and are kept. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position. Empty text yields one end token."""
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, cleaning up scratch data after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_table_path(spark)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _read_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )
