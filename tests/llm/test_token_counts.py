"""Test that token counts match the reference libraries and each distinct text is tokenized once per tokenizer."""

import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowguard.llm.queries import BYTE_TOKENIZER, COUNTING_TOKENIZER
from flowguard.llm.token_counts import TokenCounter
from flowguard.llm.token_ids import tokenizer_path
from flowguard.sources import files
from tests.llm import corpus
from tests.rows import values
from tests.stops import stopped_at


def get_appended_row_counts(counter):
    return [commit.info["rows"] for commit in counter.cache.log.commits()]


def test_counts_match_library_on_edge_cases(spark, tmp_path, as_if_large):
    path = tokenizer_path(COUNTING_TOKENIZER)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "<s> a </s>",
        corpus.generate_text(random.Random(16), 30_000),
        *["copied"] * 300,
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    counter = TokenCounter(spark, path, str(tmp_path))
    tokenizer = SentencePieceProcessor(model_file=path)
    counts_df = counter.count(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert values(counts_df, *counts_df.columns) == expected
    assert get_appended_row_counts(counter) == [len({text or "" for _, text in rows})]


def test_cache_appends_only_misses_and_is_keyed_by_tokenizer(spark, tmp_path):
    first_df, second_df = (
        corpus.make_documents_df(spark, enumerate(texts))
        for texts in (["a b", "héllo"], ["héllo", "new", "new"])
    )
    sentencepiece_counter = TokenCounter(
        spark, tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
    )
    with stopped_at(files, "write_json"):
        sentencepiece_counter.count(first_df)
    for docs_df in (first_df, second_df, first_df):
        sentencepiece_counter.count(docs_df)
    assert get_appended_row_counts(sentencepiece_counter) == [2, 1, 0]

    bpe_counter = TokenCounter(spark, tokenizer_path(BYTE_TOKENIZER), str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert values(bpe_counter.count(first_df), "doc_id", "n_tokens") == [
        (0, 2),
        (1, len(tokenizer.encode("héllo"))),
    ]
    assert get_appended_row_counts(bpe_counter) == [2, 1, 0, 2]
