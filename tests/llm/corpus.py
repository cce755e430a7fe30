"""Test corpora and brute-force reference implementations. All text, including toxic and junk text, is synthetic."""

import html
import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ra té ßo vu di pe ho an el ir um".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO\r\n",
    "no break here \x85 and\x1cthere",
    "É é İ ẞ ΑΣ 日本語 🙂🙂 é \x00 �",
    "x" * 5000,
]

# Names the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row id item count text_hash score kept rule n_words n_lines passages ids length piece label key salt _salt "
    "staying lines digest first _ __ a.b"
).split()


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the result has exactly the input columns and the conflicting columns are unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {tuple(row[2:]) for row in result_df.collect()} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    ranks = (int(len(VOCABULARY) ** rng.random()) for _ in range(n_words))
    return " ".join(VOCABULARY[rank * 997 % len(VOCABULARY)] for rank in ranks)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word replacements, insertions or deletions."""
    parts = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(parts))
        parts[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(parts)


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    """Return the distinct shingles. Input shorter than ``width`` yields one shingle, or none if it is empty."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(
    sets: Sequence[set], threshold_pct: int
) -> list[tuple[int, int]]:
    """Return index pairs of non-empty sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def extract_markup_text(markup: str) -> str:
    """Extract the non-blank text nodes from simple markup, one per line."""
    text_nodes = (
        " ".join(html.unescape(node).split()) for node in re.split("<[^>]*>", markup)
    )
    return "\n".join(filter(None, text_nodes))
