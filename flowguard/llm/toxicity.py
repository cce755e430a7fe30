"""Toxic passage detection using maximal-scoring segments of token log-odds.

Token log-odds are estimated with a Dirichlet prior (Monroe et al., 2008), and a linear scan finds all maximal
segments (Ruzzo and Tompa, 1999). In clean text, the top segment score follows an extreme value distribution that
shifts with text length (Karlin and Altschul, 1990). This distribution gives each passage a p-value, so a short insult
is not diluted by a long text, and a long clean text is not flagged because of its length.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    transform,
)

from flowguard.llm.arrays import HashedWords, to_byte_rows, run_starts, split_words
from flowguard.llm.documents import sample_labelled_examples, sanitize_text
from flowguard.llm.tasks import map_batches, chunk_batches, with_computed_columns
from flowguard.sources.scratch import materialize_with_metrics

TOXICITY_THRESHOLD = 0.3

_LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_COUNT_CHUNK_BYTES = 2**22
_PASSAGES = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
)
_SCAN_SCHEMA = "n_tokens bigint, passages array<struct<start: bigint, end: bigint, log_odds: double>>"
# Prior intercept and slope: a text with no passages scores 0.05, and one with a barely significant passage 0.5.
_PRIOR_CURVE = np.array([-3.0, 1.0])


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model.

    Training uses at most ``max_examples`` labelled ids. The prior adds a pseudocount of ``prior_count`` to each token,
    split between the classes in proportion to their total token counts. Tokens scoring at least ``min_log_odds`` form
    the lexicon, capped at ``max_lexicon`` entries; all others share one negative background score. Passages are
    significant if their p-value is at most ``max_p_value``.
    """

    max_examples: int = 100_000
    prior_count: float = 2.0
    min_log_odds: float = 2.4
    max_lexicon: int = 200_000
    max_p_value: float = 0.05


class Segment(NamedTuple):
    """The token span from ``first`` to ``last`` inclusive, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


@dataclass(frozen=True)
class Lexicon:
    """Sorted toxic token hashes, their positive log-odds, and the background log-odds for all other tokens."""

    tokens: np.ndarray
    log_odds: np.ndarray
    background: float

    def scan(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's token count and all its maximal segments as code point spans."""
        normalised, words = _tokenize(texts)
        hashes, token_offsets = words.hashes
        lexicon_indices = np.searchsorted(self.tokens[:-1], hashes)
        hits = (
            np.flatnonzero(self.tokens[lexicon_indices] == hashes)
            if len(self.tokens)
            else lexicon_indices[:0]
        )
        hit_offsets = np.searchsorted(hits, token_offsets)
        data, byte_offsets = to_byte_rows(normalised)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

        passages = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
            row_start = token_offsets[row]
            scored_hits = zip(
                (row_hits - row_start).tolist(),
                self.log_odds[lexicon_indices[row_hits]].tolist(),
            )
            for first, last, before, after in maximal_segments(
                scored_hits, self.background
            ):
                byte_pos = np.array(
                    [
                        byte_offsets[row],
                        words.starts[row_start + first],
                        words.ends[row_start + last],
                    ]
                )
                text_start, start, end = (
                    byte_pos - np.searchsorted(continuation_bytes, byte_pos)
                ).tolist()
                passages[row].append(
                    (start - text_start, end - text_start, after - before)
                )
        return {
            "n_tokens": words.hashes.lengths,
            "passages": pa.array(passages, _PASSAGES),
        }


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution: clean text has ``rate * exp(-decay * (x - origin))`` segments per token scoring >= ``x``."""

    rate: float
    decay: float
    origin: float
    max_p_value: float

    def keep_significant(self, scanned: DataFrame) -> DataFrame:
        """Keep the ``passages`` that are statistically significant for the text length, and sum their ``evidence``."""

        def with_p_value(passage: Column) -> Column:
            surprisal = self.decay * (passage["log_odds"] - self.origin) - log(
                self.rate * col("n_tokens")
            )
            return passage.withField("p_value", -expm1(-exp(-surprisal))).withField(
                "surprise", surprisal
            )

        significant = F.filter(
            transform("passages", with_p_value),
            lambda passage: passage["p_value"] <= self.max_p_value,
        )
        evidence = aggregate(
            "passages", lit(0.0), lambda acc, passage: acc + passage["surprise"]
        )
        return scanned.withColumn("passages", significant).withColumn(
            "evidence", evidence
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the significant ``passages``, their ``evidence`` and the probability ``score``.

        A passage is ``text[start:end]``. Rows are scored independently on their text alone, in one pass without a
        shuffle. Null and empty texts have no passages and get the lowest score.
        """
        with_evidence = self.law.keep_significant(
            with_computed_columns(
                documents, sanitize_text(), self.lexicon.scan, _SCAN_SCHEMA
            )
        )
        return with_evidence.withColumn(
            "score", 1 / (1 + exp(-self.intercept - self.slope * col("evidence")))
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with only their original columns."""
        scored = self.score(documents.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label. Null and conflicting labels are ignored.

    The null distribution and calibration curve are fitted on leave-one-out scores, so they generalise to unseen
    text. If either class has no examples, the lexicon is empty and no passages are detected.
    """
    examples = sample_labelled_examples(
        documents, labels, "toxic", settings.max_examples
    ).select("text", "label")
    lexicon, toxic_loo_lexicon, clean_loo_lexicon = _fit_lexicons(examples, settings)

    def scan_class(is_toxic: bool, loo_lexicon: Lexicon) -> DataFrame:
        return with_computed_columns(
            examples.filter(col("label") == is_toxic),
            col("text"),
            loo_lexicon.scan,
            _SCAN_SCHEMA,
        )

    def sum_over_clean(expr: str) -> Column:
        return F.expr(f"coalesce(sum(IF(label, 0, {expr})), 0)")

    scanned, clean_totals = materialize_with_metrics(
        scan_class(True, toxic_loo_lexicon)
        .unionByName(scan_class(False, clean_loo_lexicon))
        .drop("text"),
        tokens=sum_over_clean("n_tokens"),
        segments=sum_over_clean("size(passages)"),
        log_odds=sum_over_clean(
            "aggregate(passages, 0D, (total, passage) -> total + passage.log_odds)"
        ),
    )
    # Peaks-over-threshold maximum likelihood fit. A pseudocount of one keeps it finite when there are no segments.
    n_segments = clean_totals["segments"] + 1
    excess = (
        clean_totals["log_odds"] - clean_totals["segments"] * settings.min_log_odds + 1
    )
    null_distribution = ExtremeValueDistribution(
        n_segments / (clean_totals["tokens"] + 1),
        n_segments / excess,
        settings.min_log_odds,
        settings.max_p_value,
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_calibration_curve(null_distribution.keep_significant(scanned)),
    )


def maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments from (position, positive score) pairs. Other positions score ``background``."""
    segments: list[Segment] = []
    # Link each segment to the nearest earlier one with a lower starting score. Following these keeps the scan linear.
    predecessors: list[int] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        total += background * (position - prev_position - 1)
        segment = Segment(position, position, total, total + score)
        total, prev_position = segment.after, position
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= segment.before:
                candidate = predecessors[candidate]
            if candidate < 0 or segments[candidate].after >= segment.after:
                break
            segment = segments[candidate]._replace(last=position, after=total)
            merge_start = candidate
            candidate = predecessors[candidate]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(segment)
        predecessors.append(candidate)
    return segments


def _tokenize(texts: pa.Array) -> tuple[pa.Array, HashedWords]:
    """Lowercase the texts and split them into alphanumeric tokens. Normalisation preserves code point offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return normalised, split_words(normalised, _LETTERS_AND_DIGITS)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and 64-bit bitmaps of left and right neighbours per chunk, class and token."""
    for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
        for label in pc.unique(chunk["label"]).to_pylist():
            tokens = _tokenize(chunk["text"].filter(pc.equal(chunk["label"], label)))[
                1
            ].hashes
            order = np.argsort(tokens.values, kind="stable")
            starts = run_starts(tokens.values[order])
            is_first_in_text = np.zeros(len(order), np.int64)
            is_first_in_text[starts] = 1
            is_first_in_text[
                run_starts(
                    np.repeat(np.arange(len(tokens.lengths)), tokens.lengths)[order]
                )
            ] = 1
            bits = (np.uint64(1) << (tokens.values >> 58)).view(np.int64)
            yield pa.record_batch(
                {
                    "token": tokens.values[order[starts]].view(np.int64),
                    "label": np.full(len(starts), label),
                    "texts": np.add.reduceat(is_first_in_text, starts),
                    "before": np.bitwise_or.reduceat(
                        _neighbours(bits, tokens.offsets, 1)[order], starts
                    ),
                    "after": np.bitwise_or.reduceat(
                        _neighbours(bits, tokens.offsets, -1)[order], starts
                    ),
                }
            )


def _neighbours(values: np.ndarray, offsets: np.ndarray, shift: int) -> np.ndarray:
    """Return each token's left (``shift=1``) or right (``shift=-1``) neighbour, or 1 at a text boundary."""
    shifted = np.append(np.roll(values, shift), 1)
    shifted[offsets - (shift < 0)] = 1
    return shifted[:-1]


def _fit_lexicons(examples: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Fit the lexicon and two leave-one-out variants, with every token's toxic or clean count reduced by one.

    A token's count is its document frequency, capped by its estimated number of distinct neighbours on each side.
    This stops many near-duplicates of one toxic text from marking its harmless rare words as toxic.
    """

    def capped_count(in_class: str) -> Column:
        cardinalities = (
            f"-64 * ln(1 - bit_count(bit_or(IF({in_class}, {side}, 0))) / 64)"
            for side in ("before", "after")
        )
        return F.expr(
            f"least(sum(IF({in_class}, texts, 0)), {', '.join(cardinalities)})"
        )

    schema = "token bigint, label boolean, texts bigint, before bigint, after bigint"
    by_token = map_batches(examples, _count_tokens, schema).groupBy("token")
    counts, totals = materialize_with_metrics(
        by_token.agg(
            capped_count("label").alias("toxic"),
            capped_count("NOT label").alias("clean"),
        ),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not totals["toxic"] or not totals["clean"]:
        return [Lexicon(np.empty(0, np.uint64), np.empty(0), 0.0)] * 3

    def log_prob(class_name: str, n_left_out: int) -> Column:
        prior = settings.prior_count / (totals["toxic"] + totals["clean"])
        return log(
            greatest(col(class_name) - n_left_out, lit(0)) / totals[class_name] + prior
        )

    variants = [
        log_prob("toxic", toxic) - log_prob("clean", clean)
        for toxic, clean in ((0, 0), (1, 0), (0, 1))
    ]
    ranked_tokens = counts.filter(variants[2] >= settings.min_log_odds).orderBy(
        variants[0].desc(), "token"
    )
    columns = (
        ranked_tokens.limit(settings.max_lexicon)
        .select("token", "toxic", "clean", *variants)
        .toArrow()
        .columns
    )
    tokens, toxic, clean, *all_log_odds = (column.to_numpy() for column in columns)
    in_lexicon = all_log_odds[0] >= settings.min_log_odds
    background = math.log(
        (1 - toxic[in_lexicon].sum() / (totals["toxic"] + 1))
        / (1 - clean[in_lexicon].sum() / (totals["clean"] + 1))
    )

    def build_lexicon(log_odds: np.ndarray) -> Lexicon:
        order = np.argsort(tokens.view(np.uint64))
        order = order[log_odds[order] >= settings.min_log_odds]
        return Lexicon(
            tokens.view(np.uint64)[order], log_odds[order], min(background, 0.0)
        )

    return [build_lexicon(log_odds) for log_odds in all_log_odds]


def _fit_calibration_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence, using a histogram with log-spaced bins that are 1% wide."""
    evidence_bin = expm1(F.round(log1p("evidence"), 2))
    bins = examples.groupBy(evidence_bin).agg(count_if("label"), count("*")).collect()
    evidence, n_toxic, n_total = np.array(sorted(bins), float).reshape(-1, 3).T
    design = np.column_stack([np.ones(len(bins)), evidence])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            n_total @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + ((coefs - _PRIOR_CURVE) ** 2).sum() / 2
        )

    coefs = _PRIOR_CURVE
    for _ in range(60):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (n_total * probs - n_toxic) + coefs - _PRIOR_CURVE
        step = np.linalg.solve(
            design.T * (n_total * probs * (1 - probs)) @ design + np.eye(2), gradient
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(30)), key=loss)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
