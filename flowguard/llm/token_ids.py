"""Shared tokenization helpers. Each text's token ids are packed into one binary value as little-endian uint32."""

import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from flowguard.errors import MissingInputError
from flowguard.llm.arrays import (
    RaggedArray,
    as_binary,
    to_byte_rows,
    lengths_to_offsets,
)
from flowguard.llm.tasks import CHUNK_BYTES, chunk_slices
from flowguard.sources import files

ID_DTYPE = np.dtype("<u4")

# Words are deduplicated within text chunks of this size. Larger chunks save encoding work but use more memory.
WORD_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 2000

# Possible first bytes of a whitespace character in UTF-8.
_WHITE_SPACE_STARTS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file as bytes to send to tasks. A path without a scheme is treated as local."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    files.require_inputs(spark, uri)
    return files.read_bytes(spark, uri)


def unpack_ids(packed: pa.Array) -> RaggedArray:
    """Unpack each binary value into its token ids."""
    data, offsets = to_byte_rows(packed)
    if (offsets % ID_DTYPE.itemsize).any():
        raise ValueError("packed ids take four bytes each")
    return RaggedArray(data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize)


def encode_by_word(
    texts: pa.Array,
    encode: Callable[[list[str]], Sequence[Sequence[int]]],
    special_tokens: Iterable[str],
) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield the row slice and token ids for each chunk of texts. Requires byte-level BPE-style pre-tokenization.

    ``encode`` receives each distinct word once, including its leading space, in sorted order.
    """
    words, word_offsets = _split_at_word_boundaries(texts, special_tokens)
    words = pc.dictionary_encode(words)
    order = pc.sort_indices(words.dictionary)
    encoded = [pa.array([], pa.binary())]
    for start in range(0, len(order), _WORDS_PER_CALL):
        word_batch = words.dictionary.take(order[start : start + _WORDS_PER_CALL])
        ids = encode(word_batch.to_numpy(zero_copy_only=False).tolist())
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_DTYPE)
        encoded.append(
            as_binary(
                RaggedArray(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        )
    ids_by_word = pa.concat_arrays(encoded).take(pc.sort_indices(order))

    for rows in chunk_slices(texts, 2**21):
        bounds = word_offsets[rows.start : rows.stop + 1]
        ids = unpack_ids(ids_by_word.take(words.indices[bounds[0] : bounds[-1]]))
        yield rows, RaggedArray(ids.values, ids.offsets[bounds - bounds[0]])


def _split_at_word_boundaries(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split before the last space or newline preceding a word, and between a letter and a comma or period.

    Skips any boundary that could fall inside a special token or in the whitespace before one.
    """
    data, offsets = to_byte_rows(texts)
    split_before, split_between = np.zeros((2, 256, 256), bool)
    split_before[list(b" \n")] = True
    split_before[:, list(_WHITE_SPACE_STARTS)] = False
    split_between[np.ix_(list(string.ascii_letters.encode()), list(b",."))] = True
    for token in map(str.encode, special_tokens):
        split_before[:, token[0]] = split_before[token[-1]] = False
        split_before[list(token[:-1]), list(token[1:])] = split_between[
            list(token[:-1]), list(token[1:])
        ] = False

    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + 1].astype(np.intp)
        byte_pairs = chunk[:-1] << 8 | chunk[1:]
        is_boundary[start:][: len(byte_pairs)] |= split_before.take(byte_pairs)
        is_boundary[start + 1 :][: len(byte_pairs)] |= split_between.take(byte_pairs)
    # A text's last byte was paired with the first byte of the next text, so discard any boundary found there.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(RaggedArray(data, boundaries)).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
