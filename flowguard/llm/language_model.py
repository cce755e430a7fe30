"""Text scoring with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized into ASCII-lowercased words followed by an end token. All n-grams in the training texts are
counted, without pruning. Words and n-grams are identified by 63-bit hashes. The model is sharded by hash range,
and each shard holds its own filter plus exact word counts for a unigram baseline.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)

from flowguard.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ragged_indices,
    run_starts,
    split_words,
)
from flowguard.llm.count_filter import CountFilter, build_filter_bits, dequantize_counts
from flowguard.llm.documents import sanitize_text
from flowguard.llm.packets import pack_records, assign_shards, unpack_records
from flowguard.llm.tasks import coalesce_arrays, map_batches, chunk_batches
from flowguard.session import get_shuffle_partitions
from flowguard.sources.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 192 * 2**20

_KEYS_PER_TASK = 2**21
_TEXT_BYTES_PER_SHARD = 2**24
_ROUTED_CHUNK_BYTES = 2**23
_END_TOKEN = GOLDEN_GAMMA
_IS_WORD = np.uint64(1)

_KEY_DTYPE = np.dtype("<u8")
_PARTIAL_COUNT_DTYPE = np.dtype([("key", _KEY_DTYPE), ("count", "<u4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("word_count", "<i8")])
_SHARD_SCHEMA = """shard bigint, bits binary, words binary, counts binary,
    n_bytes bigint, n_words bigint, n_tokens bigint"""
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_PACKET_SCHEMA = "shard bigint, records binary, slab bigint"


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated smoothing, from add-one unigram probabilities up to n-grams of ``order`` tokens.

    Relative frequencies for a context seen ``c`` times are weighted by ``trust * c / (c + doubt)``, and the
    remaining weight goes to the next shorter context.
    """

    order: int = 2
    trust: float = 0.5
    doubt: float = 50.0


class LanguageModel:
    """An n-gram model backed by a materialized ``shards`` table, which can be saved anywhere and reloaded."""

    def __init__(self, shards: DataFrame, smoothing: Smoothing = Smoothing()):
        self.shards, self.smoothing = shards, smoothing
        totals = shards.agg(
            count("*"), F.sum("n_bytes"), F.sum("n_words"), F.sum("n_tokens")
        ).first()
        self.n_shards, self.filter_bytes, self.n_words, self.n_tokens = totals

    @classmethod
    def train(
        cls, documents: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. Map-side aggregation keeps common n-grams from becoming hot keys."""
        spark = documents.sparkSession
        order = smoothing.order
        text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(
            get_shuffle_partitions(spark),
            math.ceil(text_bytes * order / _TEXT_BYTES_PER_SHARD),
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_keys = (
                _ngram_keys(_tokenize(chunk["text"]), order).ravel()
                for chunk in chunk_batches(batches)
            )
            for keys in coalesce_arrays(all_keys, _KEYS_PER_TASK):
                keys, counts = np.unique(keys[keys != 0], return_counts=True)
                yield pack_records(
                    np.rec.fromarrays([keys, counts], dtype=_PARTIAL_COUNT_DTYPE),
                    assign_shards(keys, n_shards),
                )

        packets = map_batches(
            documents.select(sanitize_text().alias("text")),
            count_ngrams,
            "shard bigint, records binary",
        )
        empty_packets = spark.range(n_shards, numPartitions=1).selectExpr(
            "id AS shard", "X'' AS records"
        )
        shards = (
            packets.unionByName(empty_packets)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        return cls(materialize(shards), smoothing)

    def score(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 text probabilities for each input row.

        ``score`` uses only the Bloom filter, and ``base_score`` uses exact word counts with add-one smoothing.
        Rows are scored independently, regardless of id; a null or empty text is just the end token. Other columns
        are ignored. A model trained on an empty corpus scores every text as 0.

        Models up to ``max_broadcast_bytes`` are broadcast. Larger models stay sharded, and the distinct n-grams of
        each chunk of texts are shuffled to their shards. Both strategies produce the same scores.
        """
        texts = documents.select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        scorer = _Scorer(self.smoothing, self.n_tokens + self.n_words + 1)
        if self.filter_bytes + 16 * self.n_words > max_broadcast_bytes:
            return self._score_at_shards(texts, scorer)
        broadcast_counts = documents.sparkSession.sparkContext.broadcast(self._whole())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                scorer.score(
                    chunk["doc_id"], chunk["text"], broadcast_counts.value.look_up
                )
                for chunk in chunk_batches(batches, 2**20)
            )

        return map_batches(texts, score_batches, _SCORE_SCHEMA)

    def _whole(self) -> "_Counts":
        """Collect the shards into contiguous arrays on the driver, one partition at a time."""
        sizes = np.array(
            sorted(self.shards.select("shard", "n_bytes", "n_words").collect())
        )
        bit_offsets = lengths_to_offsets(sizes[:, 1])
        word_offsets = lengths_to_offsets(sizes[:, 2])
        bits = np.empty(self.filter_bytes, np.uint8)
        words = np.empty(self.n_words, _KEY_DTYPE)
        counts = np.empty(self.n_words, np.int64)
        for shard, *buffers in self.shards.select(
            "shard", "bits", "words", "counts"
        ).toLocalIterator():
            for target, offsets, buffer in zip(
                (bits, words, counts),
                (bit_offsets, word_offsets, word_offsets),
                buffers,
            ):
                target[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                    buffer, target.dtype
                )
        return _Counts(CountFilter(bits, bit_offsets), words, counts)

    def _score_at_shards(self, texts: DataFrame, scorer: "_Scorer") -> DataFrame:
        n_shards = self.n_shards

        def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches, _ROUTED_CHUNK_BYTES):
                list_columns = [
                    pa.ListArray.from_arrays([0, len(chunk)], column)
                    for column in chunk.columns
                ]
                yield pa.record_batch(
                    [*list_columns, pa.array([chunk.nbytes])],
                    ["doc_ids", "texts", "size"],
                )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, chunk_texts in zip(
                    batch["slab"].to_pylist(), batch["texts"]
                ):
                    keys = np.unique(
                        _ngram_keys(
                            _tokenize(chunk_texts.values), scorer.smoothing.order
                        )
                    )
                    yield pack_records(
                        keys, assign_shards(keys, n_shards), slab=chunk_id
                    )

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            results = unpack_records(responses.sort_by("shard"), _LOOKUP_RESULT_DTYPE)
            return pa.table(
                scorer.score(
                    chunk["doc_ids"][0].values,
                    chunk["texts"][0].values,
                    lambda keys: results,
                )
            )

        chunks = map_batches(
            texts,
            pack_chunks,
            "doc_ids array<bigint>, texts array<string>, size bigint",
        )
        materialized, metrics = materialize_with_metrics(
            chunks.withColumn("slab", monotonically_increasing_id()), size=F.sum("size")
        )
        # When the input is large relative to the shard count, salting spreads each shard's lookups over several tasks.
        n_salts = math.ceil((metrics["size"] or 1) / n_shards / _TEXT_BYTES_PER_SHARD)
        requests = map_batches(
            materialized.select("slab", "texts"), build_requests, _PACKET_SCHEMA
        )
        requests = requests.withColumn("salt", pmod(F.hash("slab"), lit(n_salts)))
        salted_shards = self.shards.withColumn(
            "salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = requests.groupBy("shard", "salt").cogroup(
            salted_shards.groupBy("shard", "salt")
        )
        responses = cogrouped.applyInArrow(_lookup_counts, _PACKET_SCHEMA)
        return (
            materialized.groupBy("slab")
            .cogroup(responses.groupBy("slab"))
            .applyInArrow(score_chunk, _SCORE_SCHEMA)
        )


@dataclass(frozen=True)
class _Counts:
    """The count filter for all n-grams, plus the sorted word hashes and their exact counts."""

    ngrams: CountFilter
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
        results["level"] = self.ngrams.levels(keys)
        if len(self.words):
            word_indices = np.flatnonzero(keys & _IS_WORD)
            positions = np.searchsorted(self.words[:-1], keys[word_indices])
            results["word_count"][word_indices] = self.word_counts[positions] * (
                self.words[positions] == keys[word_indices]
            )
        return results


@dataclass(frozen=True)
class _Scorer:
    smoothing: Smoothing
    add_one_total: int

    def score(
        self,
        ids: pa.Array,
        texts: pa.Array,
        look_up: Callable[[np.ndarray], np.ndarray],
    ) -> pa.RecordBatch:
        """Score a batch of texts. ``look_up`` must return results for their distinct keys in ascending order."""
        tokens = _tokenize(texts)
        keys = _ngram_keys(tokens, self.smoothing.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        results = look_up(unique_keys)
        levels = results["level"][inverse]
        word_counts = results["word_count"][inverse[0]]

        probs = (dequantize_counts(levels[0]) + 1) / self.add_one_total
        for context_len in range(1, len(keys)):
            # A text's first token uses another text's end token as context, since ends and starts are equally frequent.
            context_levels = np.roll(levels[context_len - 1], 1) * (
                keys[context_len] != 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix; capping it removes most filter errors.
            levels[context_len] = np.minimum.reduce(
                [levels[context_len], levels[context_len - 1], context_levels]
            )
            context_counts = dequantize_counts(context_levels)
            weight_per_count = self.smoothing.trust / (
                context_counts + self.smoothing.doubt
            )
            probs = (
                weight_per_count * dequantize_counts(levels[context_len])
                + (1 - weight_per_count * context_counts) * probs
            )

        per_token = {
            "n_known": (word_counts > 0).astype(np.int64),
            "base_score": np.log10((word_counts + 1) / self.add_one_total),
            "score": np.log10(np.minimum(probs, 1)),
        }
        sums = {
            name: np.add.reduceat(values, tokens.offsets[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": ids, "n_tokens": tokens.lengths, **sums})


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = split_words(pc.ascii_lower(texts)).hashes
    return RaggedArray(
        np.insert(words.values, words.offsets[1:], _END_TOKEN) | _IS_WORD,
        lengths_to_offsets(words.lengths + 1),
    )


def _ngram_keys(tokens: RaggedArray, order: int) -> np.ndarray:
    """Return keys where row ``n`` hashes each token with the previous ``n``, or is 0 past the start of the text."""
    keys = np.empty((order, len(tokens.values)), _KEY_DTYPE)
    keys[0] = tokens.values
    _, positions = ragged_indices(tokens.lengths)
    for context_len in range(1, order):
        ngram_hashes = (
            mix64(np.roll(keys[context_len - 1], 1) * GOLDEN_GAMMA + tokens.values)
            & ~_IS_WORD
        )
        keys[context_len] = ngram_hashes * (positions >= context_len - 1)
    return keys


def _build_shard(packets: pa.Table) -> pa.Table:
    partial_counts = unpack_records(packets, _PARTIAL_COUNT_DTYPE)
    sort_indices = np.argsort(partial_counts["key"])
    keys = partial_counts["key"][sort_indices]
    starts = run_starts(keys)
    keys = keys[starts]
    counts = np.add.reduceat(
        partial_counts["count"][sort_indices].astype(np.int64), starts
    )
    bits = build_filter_bits(keys, counts)
    word_indices = np.flatnonzero(keys & _IS_WORD)
    shard = {
        "shard": packets["shard"][0].as_py(),
        "bits": bits.tobytes(),
        "words": keys[word_indices].tobytes(),
        "counts": counts[word_indices].tobytes(),
        "n_bytes": len(bits),
        "n_words": len(word_indices),
        "n_tokens": int(counts[word_indices].sum()),
    }
    return pa.Table.from_pylist([shard])


def _lookup_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
    (shard_row,) = shard.to_pylist()
    counts = _Counts(
        CountFilter(
            np.frombuffer(shard_row["bits"], np.uint8),
            np.array([0, shard_row["n_bytes"]]),
        ),
        np.frombuffer(shard_row["words"], _KEY_DTYPE),
        np.frombuffer(shard_row["counts"], np.int64),
    )
    keys_per_request = (
        pc.binary_length(requests["records"]).to_numpy() // _KEY_DTYPE.itemsize
    )
    responses = RaggedArray(
        counts.look_up(unpack_records(requests, _KEY_DTYPE)),
        lengths_to_offsets(keys_per_request),
    )
    records = pa.array(
        [response.tobytes() for response in responses.rows()], pa.binary()
    )
    return pa.table(
        {"shard": requests["shard"], "records": records, "slab": requests["slab"]}
    )
