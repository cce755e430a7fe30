"""Document quality filtering with fixed base rules and a decision list learned from labelled documents.

Uses only built-in Spark expressions and aggregates. Evaluation is a single pass without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    log1p,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flowguard.llm.decision_list import DecisionList, learn_decision_list
from flowguard.llm.documents import (
    WHITE_SPACE,
    has_words,
    sample_labelled_examples,
    sanitize_text,
    expand_struct,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Features available to learned rules. All are ratios, so rules apply regardless of text length.
RULE_STATISTICS = (
    "symbols_per_word",
    "mean_word_length",
    "upper_case_share",
    "punctuation_share",
    "digit_share",
    "dup_line_share",
    "repeat_share",
    "vocabulary_richness",
)


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_rules: int = 16,
) -> DecisionList:
    """Learn rules that reject documents with a ``quality`` label of 0, using at most ``max_examples`` labelled ids.

    Documents that already fail the base rules are excluded from training. Null and conflicting labels are
    ignored. If there are no low-quality examples, the decision list is empty and rejects nothing.
    """
    examples = with_statistics(
        sample_labelled_examples(documents, labels, "quality", max_examples)
    ).filter("NOT base_failed")
    # Split on the text hash so that duplicate documents land in the same split.
    in_pruning_set = pmod(xxhash64("text"), lit(3)) == 0
    return learn_decision_list(
        examples, RULE_STATISTICS, ~col("label"), in_pruning_set, max_rules
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, the number of the first matching ``rule`` (null if none), and a ``kept`` flag.

    Rows are evaluated independently, regardless of id. Null and empty texts have no words and fail the base rules.
    """
    evaluated = with_statistics(documents).withColumn("rule", rules.first_match())
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    return (
        evaluate_quality(documents.select(struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add per-text counts and ratios, plus a ``base_failed`` flag for texts that are too short or too repetitive.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated 8-grams, including the first occurrence. Ratios with a zero denominator are 0.
    """
    # Emit the counts from a generator so they are computed once and filter pushdown cannot duplicate the expressions.
    with_counts = expand_struct(
        documents, explode(array(_let(sanitize_text(), _text_counts)))
    )

    def ratio(numerator: Column | str, denominator: Column | str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return with_counts.withColumns(
        {
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "mean_word_length": ratio("word_chars", "n_words"),
            "upper_case_share": ratio("n_upper_case", "word_chars"),
            "punctuation_share": ratio("n_punctuation", "word_chars"),
            "digit_share": ratio("n_digits", "word_chars"),
            "dup_line_share": ratio("n_dup_lines", "n_lines"),
            "repeat_share": ratio("n_repeat_words", "n_words"),
            "vocabulary_richness": ratio(log1p("n_distinct_words"), log1p("n_words")),
            "base_failed": expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including inside higher-order array functions."""
    return transform(array(value), body)[0]


def _text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_upper_case": regexp_count(text, lit(r"\p{Lu}")),
            "n_punctuation": regexp_count(text, lit(r"\p{Punct}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = array_remove(split(text, f"[{WHITE_SPACE}]+"), "")
    non_blank_lines = F.filter(split(text, "\n"), has_words)
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent.

    Most texts have no repeats, so the hashes are checked first to avoid building and sorting the n-gram strings.
    """
    ngram_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), ngram_count)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        increments = transform(
            repeats,
            lambda start, i: least(start - get(repeats, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    n_covered = _let(
        _let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(n_covered)
    )
