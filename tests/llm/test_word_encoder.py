"""Test that encoding words directly with the model yields the same token IDs as the full tokenizer pipeline."""

import random

import pytest
from tokenizers import Tokenizer, normalizers

from flowguard.llm.token_ids import tokenizer_path
from flowguard.llm.word_encoder import WordEncoder

TOKENIZER_MUTATIONS = {
    "as it is": lambda tokenizer: None,
    "an added word": lambda tokenizer: tokenizer.add_tokens(["kalo"]),
    "a replaced syllable": lambda tokenizer: setattr(
        tokenizer, "normalizer", normalizers.Replace("ka", "x")
    ),
}


@pytest.mark.parametrize("change", TOKENIZER_MUTATIONS)
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_library(name, change):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    TOKENIZER_MUTATIONS[change](tokenizer)
    rng = random.Random(21)
    characters = list(map(chr, range(0x600)))
    words = [
        " " + "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(5000)
    ]
    words += [
        *(f" {character}" for character in characters),
        " kalomi",
        " ΟΔΟΣ",
        " İzmir",
        " It's",
        "\nEnd",
        " ",
        "a",
    ]
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert WordEncoder(tokenizer).encode(words) == expected
