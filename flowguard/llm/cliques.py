"""Find cliques of mutually similar sets without pairwise comparisons.

Symmetric difference size satisfies the triangle inequality, and the maximum distance allowed between two sets is the
sum of their individual budgets. Sets that are each within their own budget of a centroid are thus pairwise similar.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, min_by, pmod, struct

from flowguard.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from flowguard.llm.parity import max_symmetric_difference
from flowguard.llm.tasks import map_groups
from flowguard.operators.joins import Lookup
from flowguard.sources.scratch import materialize

# A majority vote over a few near-duplicates recovers their source text. A poor centroid is slower but loses no links.
_CONSENSUS_SAMPLE_SIZE = 7


def find_cliques(
    groups: DataFrame,
    texts: DataFrame,
    build_sets: Callable[[pa.Array], RaggedArray],
    threshold: Fraction,
) -> DataFrame:
    """Return a materialized table of ``item``, ``weight`` and ``clique``, where each clique is pairwise similar.

    ``groups`` has ``leader``, ``item`` and the number of ``blocks`` to split the group into; ``texts`` has each item's
    ``text`` and ``weight``. Each item is compared once, with the centroid of its largest group, and is omitted if
    it is too distant. The clique id is a hash of the centroid, so groups with identical centroids share a clique.
    """

    def filter_near_centroid(block: pa.Table) -> pa.Table:
        sets = build_sets(block["text"].combine_chunks())
        is_sample = block["item"].is_null().to_numpy()
        elements, counts = np.unique(
            sets.values[np.repeat(is_sample, sets.lengths)], return_counts=True
        )
        centroid = elements[2 * counts > is_sample.sum()]
        intersection_sizes = np.diff(
            lengths_to_offsets(np.isin(sets.values, centroid))[sets.offsets]
        )
        is_near = sets.lengths + len(
            centroid
        ) - 2 * intersection_sizes <= max_symmetric_difference(sets.lengths, threshold)
        matches = block.select(["item", "weight"]).filter(is_near & ~is_sample)
        return matches.append_column(
            "clique",
            pa.array(
                mix64(centroid.sum(keepdims=True)).view(np.int64).repeat(len(matches))
            ),
        )

    largest_group = expr(
        "min_by(struct(leader, blocks), struct(-blocks, leader)) AS home"
    )
    assigned_texts = Lookup(
        groups.groupBy("item").agg(largest_group).select("item", "home.*"), ["item"]
    ).attach(texts, "inner")
    members = assigned_texts.selectExpr(
        "leader", "pmod(item, blocks) AS block", "item", "weight", "text"
    )
    sample_buckets = assigned_texts.groupBy(
        "leader", "blocks", pmod("item", lit(_CONSENSUS_SAMPLE_SIZE))
    )
    samples = sample_buckets.agg(min_by("text", "item").alias("text"))
    samples = samples.selectExpr(
        "leader", "explode(sequence(0L, blocks - 1)) AS block", "text"
    )
    blocks = members.unionByName(samples, allowMissingColumns=True)
    schema = "item bigint, weight bigint, clique bigint"
    return materialize(
        map_groups(blocks, ["leader", "block"], filter_near_centroid, schema)
    )


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Link each ``item`` in a non-singleton clique to the clique's smallest item, ``peer``.

    ``links`` is the total weight of the clique's other members.
    """
    totals = cliques.groupBy("clique").agg(
        F.min("item").alias("peer"), F.sum("weight").alias("total")
    )
    linked = Lookup(totals, ["clique"]).attach(cliques).filter("total > weight")
    return linked.selectExpr("item", "peer", "total - weight AS links")


def find_main_cliques(groups: DataFrame, cliques: DataFrame) -> Lookup:
    """Return a lookup from each ``leader`` to ``main_clique``, the clique containing the most members of its group."""
    member_counts = groups.join(cliques, "item").groupBy("leader", "clique").count()
    main_clique = max_by("clique", struct("count", "clique")).alias("main_clique")
    return Lookup(member_counts.groupBy("leader").agg(main_clique), ["leader"])
