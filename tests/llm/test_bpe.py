"""Test that the trie encoder matches the tokenizers library and that decoding restores the text."""

import json
import random
import struct
from itertools import product

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from flowguard.errors import FlowGuardError
from flowguard.llm.bpe import BytePairCodec, MergeIndex
from flowguard.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from flowguard.llm.token_ids import tokenizer_path
from flowguard.sources.frames import create_local_dataframe
from tests.llm import corpus
from tests.rows import values

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sa0.,<=é日🙂",
    " ",
    " ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encoding_matches_library_and_round_trips(spark, codec, library):
    rng = random.Random(14)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(rng, 20_000),
        "=" * 3001,
        "ab" * 2000,
        " " * 777,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(4000)
    ]
    texts += [
        "".join(
            chr(rng.randrange(0xE000, 0x32000)) + rng.choice("a1 ") for _ in range(5000)
        )
    ]
    texts += [
        " ".join(
            f"a{chr(code_point)}a b{chr(code_point)}'" for code_point in range(0x600)
        )
    ]
    texts += [library.decode(rng.sample(range(50_000), 5000))]
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    expected = [
        (
            doc_id,
            packed(library.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in enumerate(texts)
    ]
    for result_df in (
        codec.decode(codec.encode(docs_df).drop("text")),
        codec.round_trip(docs_df),
    ):
        assert values(result_df, "doc_id", "ids", "text") == expected


def test_overlapping_merges_match_library_for_all_short_words():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "b"),
        ("a", "b"),
        ("aa", "aa"),
        ("ba", "ba"),
        ("aa", "a"),
        ("b", "aab"),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [*sorted(ByteLevel.alphabet()), *map("".join, merges)]
        )
    }
    tokenizer = Tokenizer(BPE(vocabulary, merges))
    merge_index = MergeIndex(json.loads(tokenizer.to_str()))
    words = [
        "".join(letters)
        for size in range(1, 12)
        for letters in product("ab", repeat=size)
    ]
    assert merge_index.encode(merge_index.stay_apart, words) == [
        tokenizer.encode(word).ids for word in words
    ]


def test_decoding_arbitrary_ids_matches_library(spark, codec, library):
    rng = random.Random(15)
    # Use random token IDs to deliberately split multi-byte characters.
    sequences = [
        [60_000, 50_256, 5],
        *(rng.choices(range(90, 260), k=6) for _ in range(3000)),
    ]
    encoded_df = create_local_dataframe(
        spark,
        [(-1, None), *enumerate(map(packed, sequences))],
        "doc_id bigint, ids binary",
    )
    expected = [
        (-1, ""),
        *enumerate(library.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert values(codec.decode(encoded_df), "doc_id", "text") == expected


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark, codec):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    encoded_df = codec.encode(docs_df)
    assert encoded_df.columns == docs_df.columns
    assert values(encoded_df, "doc_id", "ids", "row") == [
        (doc_id, packed([64]), "row") for doc_id in (None, 1, 1)
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(FlowGuardError, match="not a plain byte-level"):
        BytePairCodec(spark, tokenizer_path(PACKING_TOKENIZER))
