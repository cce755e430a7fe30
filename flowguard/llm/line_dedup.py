"""Corpus-wide removal of near-duplicate lines.

Lines are compared by the Jaccard similarity of their character shingles. MinHash LSH generates candidates, exact
verification links them, and only the first line of each connected component is kept.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flowguard.llm.arrays import (
    RaggedArray,
    code_points,
    distinct_per_row,
    mix64,
    hash_shingles,
)
from flowguard.llm.candidates import build_candidate_groups
from flowguard.llm.components import connected_components
from flowguard.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from flowguard.llm.parity import as_threshold
from flowguard.llm.tasks import chunk_slices
from flowguard.llm.verification import BLOCK_SIZE, SimilarityVerifier
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize_with_metrics

# Whitespace trimmed from both ends of a line.
_PADDING = " \t\v\f\r"
# Every permutation rescans all shingles, so chunks are sized for their shingles to fit in the CPU cache.
_SIGNATURE_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows_per_band`` values over shingles of ``shingle_chars`` code points.

    The defaults give 99.93% candidate recall at a similarity of 0.8, and miss one pair in 80,000 at 0.85.
    """

    shingle_chars: int = 5
    bands: int = 24
    rows_per_band: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands

    def sets_of(self, lines: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each line."""
        return distinct_per_row(hash_shingles(code_points(lines), self.shingle_chars))

    def band_keys(self, lines: pa.RecordBatch) -> tuple[np.ndarray, RaggedArray]:
        """Return the distinct items in a batch of non-empty lines, and one bucket key per signature band for each."""
        items, row_indices = np.unique(lines["item"].to_numpy(), return_index=True)
        texts = lines["text"].take(row_indices)
        seeds = mix64(
            np.arange(1, self.bands * self.rows_per_band + 1, dtype=np.uint64)
        )
        signatures = np.hstack(
            [
                self._signatures(texts[chunk], seeds)
                for chunk in chunk_slices(texts, _SIGNATURE_CHUNK_BYTES)
            ]
        )
        keys = seeds[:: self.rows_per_band, None]
        for row in range(self.rows_per_band):
            keys = mix64(keys + signatures[row :: self.rows_per_band])
        return items, RaggedArray(
            keys.T.ravel(), np.arange(len(items) + 1) * self.bands
        )

    def _signatures(self, lines: pa.Array, seeds: np.ndarray) -> np.ndarray:
        """Compute the signature matrix, with one row per seed and one column per line.

        Each permutation supplies both its minimum and its maximum, which halves the hashing (Ji et al., 2013).
        """
        hashes, offsets = hash_shingles(code_points(lines), self.shingle_chars)
        hashes = hashes.astype(np.uint32)
        starts = offsets[:-1]
        multipliers = seeds[::2].astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        extrema = np.empty((2, len(multipliers), len(lines)), np.uint32)
        for multiplier, min_hashes, max_hashes in zip(multipliers, *extrema):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        return np.concatenate(extrema)[: len(seeds)]


def remove_repeated_lines(
    documents: DataFrame,
    similarity: float = 0.8,
    minhash: MinHash = MinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n`` and trimmed for comparison. The first occurrence in the document with the smallest id
    is kept; null ids sort last, and ties are broken by text hash. Blank lines are always kept and are not counted.
    Texts with no removed lines are unchanged, including null and empty ones. Rows with the same id and text are
    treated as one document and all get the same result. Other columns are preserved.

    Lines and shingles are identified by 64-bit hashes. Only candidate lines are shuffled for comparison.
    """
    rewritten = _rewrite_documents(documents, similarity, minhash, block_size)
    return unwrap_rows(
        rewritten,
        **{name: col(name) for name in ("text", "n_lines", "n_removed_lines")}
    )


def drop_repeated_lines(
    documents: DataFrame,
    similarity: float = 0.8,
    minhash: MinHash = MinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop rows whose lines are all removed.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changes.
    """
    rewritten = _rewrite_documents(documents, similarity, minhash, block_size)
    updated_columns = {"text": col("text")}
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(col("n_removed_lines") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(
        rewritten.filter("n_lines = 0 OR n_removed_lines < n_lines"), **updated_columns
    )


def _rewrite_documents(
    documents: DataFrame, similarity: float, minhash: MinHash, block_size: int
) -> DataFrame:
    lines = documents.select(
        *identity_columns(),
        posexplode(_split_lines(sanitize_text())).alias("line_number", "text")
    )
    lines = (
        lines.withColumn("text", _trim_line(col("text")))
        .filter("text <> ''")
        .withColumn("item", xxhash64("text"))
    )
    occurrences, metrics = materialize_with_metrics(lines.drop("text"))
    texts = lines.select("item", "text")

    groups = build_candidate_groups(
        texts, minhash.band_keys, metrics["rows"] * minhash.bands
    )
    candidates = Lookup(groups.select("item").distinct(), ["item"]).attach(
        texts, "left_semi", key_source=occurrences
    )
    verifier = SimilarityVerifier(
        minhash.sets_of, as_threshold(similarity), block_size=block_size
    )
    links = verifier.spanning_links(
        groups, candidates.dropDuplicates(["item"]).withColumn("weight", lit(1))
    )
    components = Lookup(
        connected_components(links.filter("item <> peer")), ["item"], is_stored=True
    )

    by_component = components.attach(occurrences).groupBy(coalesce("component", "item"))
    first_occurrences = by_component.agg(
        F.min(struct(*IDENTITY_COLUMNS, "line_number")).alias("first")
    ).select("first.*")
    retained_lines = Lookup(
        first_occurrences.groupBy(*IDENTITY_COLUMNS).agg(
            collect_list("line_number").alias("staying")
        ),
        IDENTITY_COLUMNS,
    )
    return _keep_lines(retained_lines.attach(wrap_rows(documents)))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Trimming scans the whole line, so it is skipped unless an end has whitespace."""
    padding_checks = (
        check(char) for check in (line.startswith, line.endswith) for char in _PADDING
    )
    return when(reduce(or_, padding_checks), btrim(line, lit(_PADDING))).otherwise(line)


def _keep_lines(documents: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose numbers are in ``staying``."""
    # Wrapping the split in a generator (explode) evaluates it once instead of once per line lookup.
    with_lines = documents.select(
        "row",
        coalesce("staying", array()).alias("staying"),
        explode(array(_split_lines(sanitize_text("row.text")))).alias("lines"),
    )
    blank_indices = array_compact(
        transform("lines", lambda line, index: when(_trim_line(line) == "", index))
    )
    with_lines = with_lines.withColumn("blank", blank_indices)
    n_lines = (size("lines") - size("blank")).cast("bigint")
    n_removed = n_lines - size("staying")
    retained_lines = transform(
        sort_array(concat("staying", "blank")), lambda index: get("lines", index)
    )
    text = when(n_removed > 0, array_join(retained_lines, "\n")).otherwise(
        col("row.text")
    )
    return with_lines.select(
        "row",
        text.alias("text"),
        n_lines.alias("n_lines"),
        n_removed.alias("n_removed_lines"),
    )
