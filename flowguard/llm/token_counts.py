"""Token counting with a cache keyed by text digest, so each text is tokenized only once per tokenizer."""

import hashlib
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, struct, unhex

from flowguard.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    select_documents,
    sanitize_text,
)
from flowguard.llm.tasks import with_computed_columns
from flowguard.llm.token_ids import read_tokenizer
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize
from flowguard.sources.tables import Table


class TokenCounter:
    """Counts tokens with a SentencePiece ``.model`` or a ``tokenizer.json`` and caches the counts in ``cache_dir``.

    Entries are keyed by text digest and ``version``, a digest of the tokenizer file and the name and version of
    the library that loads it. Multiple tokenizers can share a cache, but it supports only one writer at a time.
    Appends are atomic, so an interrupted run leaves the cache unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, cache_dir: str):
        content = read_tokenizer(spark, path)
        library = sentencepiece if path.endswith(".model") else tokenizers
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        self.cache = Table(
            spark,
            cache_dir,
            ["version"],
            "digest binary, n_tokens bigint, version string",
        )
        self._tokenizer = spark.sparkContext.broadcast((library.__name__, content))

    def count(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, regardless of id. No special tokens are added.

        Text is normalised before hashing, but only in ways that preserve its count: null becomes an empty string
        (zero bytes and tokens), and invalid UTF-8 bytes become U+FFFD. Other columns are ignored.
        """
        n_bytes = octet_length(sanitize_text()).cast("bigint").alias("n_bytes")
        doc_digests = materialize(
            documents.select("doc_id", *identity_columns(), n_bytes, _text_digest())
        )

        by_digest = (
            doc_digests.groupBy("digest", *IDENTITY_COLUMNS).count().groupBy("digest")
        )
        representatives = by_digest.agg(
            F.min(struct(*IDENTITY_COLUMNS, "count")).alias("holder")
        )
        cache_misses = representatives.join(
            self._stored(), "digest", "left_anti"
        ).select("holder.*")
        self.cache.append(
            self._encode(
                select_documents(documents.select("doc_id", "text"), cache_misses)
            )
        )

        count_lookup = Lookup(self._stored(), ["digest"], is_stored=True)
        return count_lookup.attach(doc_digests).select("doc_id", "n_bytes", "n_tokens")

    def _stored(self) -> DataFrame:
        return self.cache.read().filter(col("version") == self.version).drop("version")

    def _encode(self, cache_misses: DataFrame) -> DataFrame:
        tokenizer = self._tokenizer

        def count_tokens(texts: pa.Array) -> dict[str, pa.Array]:
            return {
                "n_tokens": pa.array(
                    map(len, _load_encoder(*tokenizer.value)(texts.to_pylist())),
                    pa.int64(),
                )
            }

        with_counts = with_computed_columns(
            cache_misses, sanitize_text(), count_tokens, "n_tokens bigint"
        )
        return with_counts.select(
            _text_digest(), "n_tokens", lit(self.version).alias("version")
        )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


@lru_cache(maxsize=1)
def _load_encoder(library: str, content: bytes) -> Callable[[list[str]], list]:
    """Load a tokenizer once per Python worker."""
    if library == sentencepiece.__name__:
        return sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        ).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
