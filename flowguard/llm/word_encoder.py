"""Fast single-word encoding for the tokenizers library, where preprocessing a word costs more than its merges."""

import json
import re

from tokenizers import Tokenizer

# Latin, Greek and Cyrillic letters. No two of them compose into another character under Unicode normalization.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Normalizers that process each of those letters independently, as serialized in a tokenizer file.
_PER_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class WordEncoder:
    """Encodes words to the same ids as the tokenizer, skipping preprocessing for a space followed by plain letters."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = self._learn_spelling() if self._is_letterwise() else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word, without adding special tokens."""
        tokenize = self.tokenizer.model.tokenize
        is_plain = self._plain_word.fullmatch
        translation_table = self._spelling
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain(word)
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]

    def _is_letterwise(self) -> bool:
        """Return True if no normalizer or added token can match multiple letters of a word."""
        normalizer = json.loads(self.tokenizer.to_str())["normalizer"] or {
            "normalizers": []
        }
        is_per_character = all(
            step in _PER_CHARACTER_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        return is_per_character and not any(
            set(token) <= {" ", *_LETTERS} for token in self.special_tokens
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table that maps the leading space and each letter to its preprocessed form.

        The table is empty if the pre-tokenizer splits runs of letters.
        """
        prefix = "".join(self._pieces(" a"))
        probes = ((letter, self._pieces(f" a{letter}")) for letter in _LETTERS)
        letter_map = {
            letter: pieces[0].removeprefix(prefix)
            for letter, pieces in probes
            if len(pieces) == 1
        }
        probe_word = " " + 2 * "".join(letter_map)
        table = str.maketrans(
            {" ": prefix.removesuffix(letter_map.get("a", "")), **letter_map}
        )
        return (
            table if self._pieces(probe_word) == [probe_word.translate(table)] else {}
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )
