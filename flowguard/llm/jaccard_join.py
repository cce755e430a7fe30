"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

Documents with identical shingle sets are first merged into one equivalence class. Classes become candidates when
their sketches share a segment within a size band; by the pigeonhole principle, no similar pair is missed.
Candidates are pruned by the Hamming distance of their sketches, then verified against the actual sets.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct

from flowguard.llm.arrays import (
    RaggedArray,
    distinct_per_row,
    hash_shingles,
    split_words,
)
from flowguard.llm.candidates import build_candidate_groups
from flowguard.llm.components import connected_components
from flowguard.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_ID_SENTINEL,
    has_words,
    identity_columns,
    select_documents,
    sanitize_text,
)
from flowguard.llm.parity import max_symmetric_difference, as_threshold, segment_keys
from flowguard.llm.tasks import with_computed_columns
from flowguard.llm.verification import BLOCK_SIZE, SimilarityVerifier
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize, materialize_with_metrics


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each document is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing; a shorter
    text is a single shingle. Two rows are linked when their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of other directly
    linked rows, including exact duplicates and repeated rows. Null or blank texts have no shingles and no links.
    Rows with a null id are matched, but never supply the component id. Other columns are ignored. Shingles and
    sets are identified by 64-bit hashes.
    """
    verifier = SimilarityVerifier(
        partial(_shingle_sets, shingle_words),
        as_threshold(similarity),
        True,
        block_size,
    )
    return _similarity_join(documents, verifier).select(
        "doc_id",
        "n_shingles",
        nullif("first.id", lit(NULL_ID_SENTINEL)).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, chosen by smallest id, then smallest text hash.

    Documents without words are all kept. Rows with the same id and text are deduplicated. Links are not counted
    here, so the cost of a near-duplicate cluster need not be quadratic in its size.
    """
    verifier = SimilarityVerifier(
        partial(_shingle_sets, shingle_words),
        as_threshold(similarity),
        False,
        block_size,
    )
    representatives = _similarity_join(documents, verifier).filter(
        struct(*IDENTITY_COLUMNS) == col("first")
    )
    return select_documents(
        documents, representatives.groupBy(*IDENTITY_COLUMNS).count()
    )


def _similarity_join(documents: DataFrame, verifier: SimilarityVerifier) -> DataFrame:
    """Return each row's identity columns, those of its component's representative (``first``), and ``n_links``."""
    texts = documents.select(
        "doc_id", *identity_columns(), sanitize_text().alias("text")
    )
    fingerprinted = with_computed_columns(
        texts,
        col("text"),
        partial(_describe_sets, verifier.sets_of),
        "n_shingles bigint, item bigint",
    )
    rows, metrics = materialize_with_metrics(
        fingerprinted.drop("text"), shingles=F.sum("n_shingles")
    )
    classes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("item")
        .agg(
            F.min(struct(*IDENTITY_COLUMNS)).alias("first"), count("*").alias("weight")
        )
    )

    keys_per_band = (
        max_symmetric_difference(2 * (metrics["shingles"] or 0), verifier.threshold)
        / verifier.threshold
    )
    groups = build_candidate_groups(
        texts.select("text").filter(has_words(col("text"))),
        partial(_sketch_keys, verifier),
        expected_keys=2 * int(keys_per_band + metrics["rows"]),
    )
    candidates = Lookup(
        classes.join(groups, "item", "left_semi").select("first.*", "item", "weight"),
        IDENTITY_COLUMNS,
    )
    links = materialize(
        verifier.spanning_links(
            groups, candidates.attach(texts, "inner").dropDuplicates(["item"])
        )
    )

    with_components = Lookup(_classes_with_duplicates(classes, links), ["item"]).attach(
        rows
    )
    return with_components.withColumn(
        "first", coalesce("first", struct(*IDENTITY_COLUMNS))
    ).fillna(0, ["n_links"])


def _classes_with_duplicates(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the representative (``first``) and per-row link count for each class with exact or near duplicates."""
    components = connected_components(links.filter("item <> peer"))
    degrees = links.groupBy("item").agg(F.sum("links").alias("links"))
    duplicate_classes = classes.join(
        components.join(degrees, "item"), "item", "left"
    ).filter("weight > 1 OR links > 0")
    duplicate_classes = materialize(
        duplicate_classes.selectExpr(
            "item",
            "first",
            "coalesce(component, item) AS component",
            "weight - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives = Lookup(
        duplicate_classes.groupBy("component").agg(F.min("first").alias("first")),
        ["component"],
    )
    return representatives.attach(duplicate_classes.drop("first")).drop("component")


def _shingle_sets(shingle_words: int, texts: pa.Array) -> RaggedArray:
    return distinct_per_row(
        hash_shingles(split_words(pc.ascii_lower(texts)).hashes, shingle_words)
    )


def _fingerprints(sets: RaggedArray) -> np.ndarray:
    """Fingerprint each set by summing its hashes."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.values)])
    return np.diff(prefix_sums[sets.offsets]).view(np.int64)


def _describe_sets(
    sets_of: Callable[[pa.Array], RaggedArray], texts: pa.Array
) -> dict[str, pa.Array]:
    sets = sets_of(texts)
    return {
        "n_shingles": pa.array(sets.lengths),
        "item": pa.array(_fingerprints(sets), mask=sets.lengths == 0),
    }


def _sketch_keys(
    verifier: SimilarityVerifier, slab: pa.RecordBatch
) -> tuple[np.ndarray, RaggedArray]:
    sets = verifier.sets_of(pc.unique(slab["text"]))
    return np.tile(_fingerprints(sets), 2), segment_keys(sets, verifier.threshold)
