"""Byte-level BPE encoding and decoding. Encoding runs over a trie of distinct words.

Every prefix of a BPE encoding is itself a valid encoding, so a prefix's last token determines all its tokens. That
token is the only suffix of the prefix that would not merge with the preceding token (Berglund and van der Merwe,
2023). A depth-first traversal computes it once per trie node, regardless of how many words share the node.
"""

import json
import math
import re
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from flowguard.errors import FlowGuardError
from flowguard.llm.arrays import RaggedArray, as_binary, to_byte_rows
from flowguard.llm.documents import sanitize_text
from flowguard.llm.tasks import chunk_slices, with_computed_columns
from flowguard.llm.token_ids import (
    WORD_CACHE_BYTES,
    unpack_ids,
    encode_by_word,
    read_tokenizer,
)

# Words rarely share a longer prefix than this, so the rest of a word is stored as a single trie edge.
_TRIE_DEPTH = 32
_PAIR_CACHE_SIZE = 2**18
_TOKEN = ""
_BEFORE_ALL_MERGES = (-1, None, None)

# In a byte-level vocabulary these bytes map to themselves; the rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)))
}
_SYMBOLS = sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)
# Fast path: most words are Latin or Cyrillic letters plus optional ASCII punctuation, and skip the pre-tokenizer.
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+)([!-/:-@[-`{-~]*)")


class BytePairCodec:
    """Encodes and decodes DataFrames with a byte-level BPE ``tokenizer.json``, in one pass and without a shuffle.

    Rows are processed independently, regardless of id. The vocabulary is broadcast; its size is fixed by the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(read_tokenizer(spark, path))
        _require_plain_byte_level(config, path)
        self._merges = spark.sparkContext.broadcast(MergeIndex(config))
        self._spellings = spark.sparkContext.broadcast(_spellings(config))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``text`` into packed ``ids``. Special tokens map to their ids; null or empty text yields no ids."""
        return with_computed_columns(
            documents,
            sanitize_text(),
            self._encode_slab,
            "ids binary",
            WORD_CACHE_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode packed ``ids`` into ``text``. Treat null as empty and invalid UTF-8 as U+FFFD; skip unknown ids."""
        decoded = with_computed_columns(
            encoded, coalesce("ids", lit(b"")), self._decode_slab, "text binary"
        )
        return decoded.withColumn("text", sanitize_text())

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            encoded = self._encode_slab(texts)
            decoded = [
                self._decode_slab(encoded["ids"][row_slice])["text"]
                for row_slice in chunk_slices(encoded["ids"])
            ]
            return encoded | {"text": pa.concat_arrays(decoded)}

        result = with_computed_columns(
            documents,
            sanitize_text(),
            encode_and_decode,
            "ids binary, text binary",
            WORD_CACHE_BYTES,
        )
        return result.withColumn("text", sanitize_text())

    def _encode_slab(self, texts: pa.Array) -> dict[str, pa.Array]:
        merges = self._merges.value
        is_valid_pair = lru_cache(_PAIR_CACHE_SIZE)(merges.stay_apart)
        chunks = encode_by_word(
            texts, partial(merges.encode, is_valid_pair), merges.special_ids
        )
        return {"ids": pa.concat_arrays([as_binary(ids) for _, ids in chunks])}

    def _decode_slab(self, packed_ids: pa.Array) -> dict[str, pa.Array]:
        ids = unpack_ids(packed_ids)
        token_bytes = self._spellings.value
        data, token_offsets = to_byte_rows(
            token_bytes.take(np.minimum(ids.values, len(token_bytes) - 1))
        )
        return {"text": as_binary(RaggedArray(data, token_offsets[ids.offsets]))}


class MergeIndex:
    """Index of a vocabulary's BPE merges, used to find the last token of a prefix."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple] = {}
        # Trie of reversed tokens, for suffix lookups.
        self._endings: dict = {}

        for symbol in _SYMBOL_TO_BYTE:
            self._add_token(symbol, vocab[symbol], _BEFORE_ALL_MERGES)
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            parts_known = left in self._origins and right in self._origins
            if (
                merged in self._origins
                or not parts_known
                or not self.stay_apart(left, right)
            ):
                raise FlowGuardError(
                    f"merge {rank} is not in the order in which BPE training makes merges"
                )
            self._ranks[left, right] = rank
            self._add_token(first + second, merged, (rank, left, right))

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are the BPE encoding of their concatenated text.

        Undo their merges in reverse rank order. The tokens are a valid pair if no merge across their boundary
        could apply before another merge consumed one of its parts. For equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_prefix is not None:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def encode(
        self, is_valid_pair: Callable[[int, int], bool], texts: list[str]
    ) -> list[list[int]]:
        """Split short texts into special tokens and words, and encode all the words using a single trie."""
        split_texts = [self._split(text) for text in texts]
        special_encodings = {token: [token] for token in self.special_ids.values()}
        encodings = (
            self._walk(
                _build_trie(
                    sorted(
                        set(chain.from_iterable(split_texts)) - set(special_encodings)
                    )
                ),
                is_valid_pair,
            )
            | special_encodings
        )
        return [
            [token for part in parts for token in encodings[part]]
            for parts in split_texts
        ]

    def _split(self, text: str) -> list[str | int]:
        """Pre-tokenize text into words (as byte-level symbols) and special tokens (as ids)."""
        parts = self._special_pattern.split(text)
        if len(parts) == 1 and (word_match := _PLAIN_WORD.fullmatch(text)):
            word = word_match[1].encode().decode("latin-1").translate(_SYMBOLS)
            return [word, word_match[2]] if word_match[2] else [word]
        pre_tokens: list[str | int] = []
        for index, part in enumerate(parts):
            pre_tokens += (
                [self.special_ids[part]]
                if index % 2
                else [word for word, _ in _PRE_TOKENIZER.pre_tokenize_str(part)]
            )
        return pre_tokens

    def _add_token(self, token_text: str, token_id: int, origin: tuple) -> None:
        self._origins[token_id] = origin
        node = self._endings
        for symbol in reversed(token_text):
            node = node.setdefault(symbol, {})
        node[_TOKEN] = token_id

    def _walk(
        self, trie: dict, is_valid_pair: Callable[[int, int], bool]
    ) -> dict[str, list[int]]:
        """Return each word's token ids. ``path`` holds (last symbol, last token, token start offset) per prefix."""
        encodings = {}
        path: list[tuple] = [(None, None, None)]
        stack = [(0, edge, child) for edge, child in trie.items()]
        while stack:
            depth, edge, child = stack.pop()
            del path[depth + 1 :]
            for symbol in edge:
                start, suffix_node = depth, self._endings[symbol]
                while (
                    _TOKEN not in suffix_node
                    or start
                    and not is_valid_pair(path[start][1], suffix_node[_TOKEN])
                ):
                    start, suffix_node = start - 1, suffix_node[path[start][0]]
                path.append((symbol, suffix_node[_TOKEN], start))
                depth += 1
            if isinstance(child, dict):
                stack += [(depth, *branch) for branch in child.items()]
            else:
                reversed_ids = []
                while depth:
                    _, token, depth = path[depth]
                    reversed_ids.append(token)
                encodings[child] = reversed_ids[::-1]
        return encodings


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dictionaries keyed by edge label, with the words as leaves."""
    root: dict = {}
    for word in words:
        node = root
        for symbol in word[:_TRIE_DEPTH]:
            node = node.setdefault(symbol, {})
        node[word[_TRIE_DEPTH:]] = word
    return root


def _spellings(config: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
    bytes_by_id = {
        token: bytes(map(_SYMBOL_TO_BYTE.get, text))
        for text, token in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise FlowGuardError(f"{path} is not a plain byte-level BPE tokenizer")
