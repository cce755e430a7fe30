"""Packing of tokenized documents into training sequences, splitting only documents longer than a sequence.

A single bin-packing plan is computed for the whole corpus from the histogram of piece lengths, which has at most
one row per possible length. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from flowguard.errors import FlowGuardError
from flowguard.llm.arrays import (
    RaggedArray,
    as_binary,
    lengths_to_offsets,
    ragged_indices,
)
from flowguard.llm.bin_patterns import BinPattern, plan_bins
from flowguard.llm.documents import unwrap_rows, sanitize_text
from flowguard.llm.tasks import map_batches, chunk_batches
from flowguard.llm.token_ids import WORD_CACHE_BYTES, encode_by_word, read_tokenizer
from flowguard.llm.word_encoder import WordEncoder
from flowguard.session import get_shuffle_partitions
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_PROBE_WORDS = [
    "It's",
    " 12",
    " words",
    ",\n",
    " (or",
    " less)",
    " at",
    " site",
    ".com",
    ".",
    "\nEnd",
    ".\n",
    "\nNew",
]
_SLOT_SCHEMA = """length bigint, first_rank bigint, end_rank bigint,
    per_sequence bigint, first_sequence bigint, first_offset bigint"""


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the tokens into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``. Every piece except a document's last
    has ``capacity`` tokens. Each row is a separate document, regardless of id; a null or empty text yields one piece
    containing only ``eos_id``. Other columns are ignored. Each distinct word in a chunk is encoded once, so the
    tokenizer must split on word boundaries, as byte-level and word-level BPE do.
    """
    tokenizer = Tokenizer.from_buffer(
        read_tokenizer(documents.sparkSession, tokenizer_file)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = WordEncoder(tokenizer)
    full_text_ids, *per_word_ids = encoder.encode(
        ["".join(_PROBE_WORDS), *_PROBE_WORDS]
    )
    if full_text_ids != sum(per_word_ids, []):
        raise FlowGuardError(f"{tokenizer_file} does not encode each word on its own")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, WORD_CACHE_BYTES):
            for rows, ids in encode_by_word(
                chunk["text"],
                broadcast_encoder.value.encode,
                broadcast_encoder.value.special_tokens,
            ):
                doc_indices, piece_indices = ragged_indices(ids.lengths // capacity + 1)
                lengths = np.minimum(
                    ids.lengths[doc_indices] + 1 - piece_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": as_binary(
                            RaggedArray(
                                np.insert(ids.values, ids.offsets[1:], eos_id),
                                lengths_to_offsets(lengths),
                            )
                        ),
                    }
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are preserved.
    Duplicate rows each get their own slot. Ranking within each length is salted to handle skewed lengths.
    """
    spark = pieces.sparkSession
    sort_key = xxhash64("doc_id", "piece")
    salt = pmod(sort_key, lit(get_shuffle_partitions(spark)))
    salted = materialize(
        pieces.select(
            struct("*").alias("row"),
            "length",
            sort_key.alias("order"),
            salt.alias("salt"),
        )
    )
    counts = dict(
        salted.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise FlowGuardError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Small enough to broadcast: at most six patterns per length, each with fewer than sqrt(2 * capacity) runs.
    slots = broadcast(
        create_local_dataframe(
            spark, _iter_slots(plan_bins(counts, capacity)), _SLOT_SCHEMA
        )
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", preceding_count)
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    ranked = salted.join(bucket_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )
    return unwrap_rows(
        ranked.join(slots, "length").filter("rank >= first_rank AND rank < end_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _iter_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per pattern run, mapping a length and rank range to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for runs, n_bins in patterns:
        offset = 0
        for length, count in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_bins, count, first_sequence, offset
            next_rank[length] += count * n_bins
            offset += count * length
        first_sequence += n_bins
