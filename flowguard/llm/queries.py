"""Predefined queries that run the corpus operators on a directory with ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from flowguard.llm.bpe import BytePairCodec
from flowguard.llm.documents import in_fold, read_corpus_table
from flowguard.llm.exact_dedup import find_exact_duplicates
from flowguard.llm.html_text import extract_main_text
from flowguard.llm.jaccard_join import find_near_duplicates
from flowguard.llm.language_model import LanguageModel
from flowguard.llm.line_dedup import remove_repeated_lines
from flowguard.llm.packing import split_into_pieces, pack_pieces
from flowguard.llm.quality_rules import evaluate_quality, learn_quality_rules
from flowguard.llm.token_counts import TokenCounter
from flowguard.llm.token_ids import tokenizer_path
from flowguard.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from flowguard.sources.scratch import new_table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
CONTEXT_LIMIT = 4096


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the number of the learned rule that rejects it."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    rules = learn_quality_rules(documents, read_corpus_table(spark, sf_dir, "labels"))
    return evaluate_quality(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a quarter of the labels for evaluation."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, sf_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER),
        END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the context limit. The cache starts empty."""
    counter = TokenCounter(
        spark, tokenizer_path(COUNTING_TOKENIZER), new_table_path(spark)
    )
    counts = counter.count(read_corpus_table(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    return codec.round_trip(read_corpus_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = LanguageModel.train(documents.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using word-trigram Jaccard similarity >= 0.9."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), shingle_words=3, similarity=0.9
    )


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(list[i:i + 2], ' ') FOR i IN range(1, greatest(len(list) - 1, 2))]) AS shingle
    FROM words WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id, other.doc_id AS peer, count(*) AS n
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, peer
    FROM common JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = peer
    WHERE 100 * common.n >= 90 * (one.n + other.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS peer FROM sizes
    UNION
    SELECT reached.doc_id, links.peer FROM reached JOIN links ON links.doc_id = reached.peer
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(peer) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(
        read_corpus_table(spark, sf_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
WINDOW best_first AS (PARTITION BY bare ORDER BY size DESC, doc_id NULLS LAST)
"""
