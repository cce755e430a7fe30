"""Exact Jaccard verification within candidate groups, using bounded-size tiles and without emitting all pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
)

from flowguard.llm.arrays import RaggedArray
from flowguard.llm.cliques import build_clique_links, find_cliques, find_main_cliques
from flowguard.llm.components import find_component_roots
from flowguard.llm.parity import (
    max_symmetric_difference,
    dense_sketches,
    hamming_distances,
)
from flowguard.llm.tasks import map_batches, chunk_batches
from flowguard.operators.joins import Lookup
from flowguard.session import get_shuffle_partitions
from flowguard.sources.scratch import materialize

BLOCK_SIZE = 1000
# Smaller blocks reduce task skew, but each group member is shuffled once for every block it is compared with.
_MIN_USEFUL_BLOCK_SIZE = 200
_BLOCK_BYTES = 2**21
# Small enough that intersection counts within a batch are exact in float32.
_COLUMN_BATCH_SIZE = 4096
_RESULT_COLUMNS = ("leader", "item", "peer", "links")


class _Member(NamedTuple):
    leader: int
    low_block: int
    high_block: int
    block: int
    item: int
    weight: int
    counted_in: list[int]
    elements: np.ndarray


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds similar members within candidate groups, given a function that maps texts to sorted sets.

    Large groups are split into blocks of at most ``block_size`` members, and each tile compares a pair of blocks.
    A first pass marks members as settled. Settled members are never compared with each other, so a large cluster
    of near-duplicates takes linear time. With ``count_links``, that pass settles members that provably form a
    clique; otherwise it settles every member it can connect to the group's leader.
    """

    sets_of: Callable[[pa.Array], RaggedArray]
    threshold: Fraction
    count_links: bool = False
    block_size: int = BLOCK_SIZE

    def spanning_links(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (``item``, ``peer``) edges with the same connected components as the similar pairs in the groups.

        ``groups`` has ``leader`` and ``item``; ``texts`` has one row per item with its ``text`` and ``weight``.
        With ``count_links``, an item's ``links`` values sum to the total weight of all items similar to it.
        """
        texts = materialize(
            texts.select("item", "text", "weight", octet_length("text").alias("size"))
        )
        leaders = groups.groupBy("item").agg(collect_list("leader").alias("leaders"))
        # A pair that appears in several groups is counted only in the group with the smallest leader.
        earlier_leaders_expr = (
            "filter(leaders, other -> other < leader)"
            if self.count_links
            else "slice(leaders, 1, 0)"
        )
        members = texts.join(leaders, "item").withColumn("leader", explode("leaders"))
        members = members.withColumn("counted_in", expr(earlier_leaders_expr)).drop(
            "leaders"
        )

        unsettled = members.withColumn("is_settled", lit(False))
        # A tile holds two blocks and should not be much larger than an evenly sized shuffle partition.
        rows_per_partition = groups.count() // get_shuffle_partitions(
            groups.sparkSession
        )
        block_size = min(
            self.block_size, max(rows_per_partition // 2, _MIN_USEFUL_BLOCK_SIZE)
        )
        layout = _plan_block_layout(unsettled, block_size)
        if not layout.rows:
            return self._compare(_build_tiles(unsettled, layout)).drop("leader")
        if self.count_links:
            cliques = find_cliques(
                layout.attach(groups, "inner"), texts, self.sets_of, self.threshold
            )
            settled_links = build_clique_links(cliques)
            marked = _mark_clique_members(
                members, cliques, find_main_cliques(groups, cliques)
            )
        else:
            settled_links = materialize(
                self._compare(_blocks_with_leader(members, layout)).filter(
                    "peer = leader"
                )
            )
            marked = members.join(
                settled_links.select("leader", "item", "peer"),
                ["leader", "item"],
                "left",
            )
            marked = marked.withColumn("is_settled", isnotnull("peer"))
        remaining_links = self._compare(
            _build_tiles(marked, _plan_block_layout(marked, block_size))
        )
        return settled_links.drop("leader").unionByName(remaining_links.drop("leader"))

    def _compare(self, tiles: DataFrame) -> DataFrame:
        tile_keys = _Member._fields[:3]
        sorted_tiles = (
            tiles.select(*_Member._fields[:-1], "text")
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, "block")
        )
        return map_batches(
            sorted_tiles,
            self._compare_tiles,
            ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
        )

    def _compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        members = (
            _Member(*fields)
            for chunk in chunk_batches(batches)
            for fields in zip(
                *(column.to_pylist() for column in chunk.columns[:-1]),
                self.sets_of(chunk["text"]).rows(),
            )
        )
        tiles = groupby(members, key=lambda member: member[:3])
        for rows in batched(
            (row for _, tile in tiles for row in self._compare_tile(list(tile))), 10_000
        ):
            yield pa.record_batch(
                list(np.array(rows, np.int64).T), names=_RESULT_COLUMNS
            )

    def _compare_tile(self, members: list[_Member]) -> list[tuple[int, int, int, int]]:
        """Return each linked member's component root (smallest connected item in the tile) and total link weight."""
        members.sort(key=lambda member: member.item)
        if len(members) == 2:
            return self._compare_two(*members)
        pairs = self._similar_pairs(members)
        if not len(pairs):
            return []
        items, weights = np.array(
            [(member.item, member.weight) for member in members]
        ).T
        link_weights = np.zeros(len(members), np.int64)
        np.add.at(link_weights, pairs.ravel(), weights[pairs[:, ::-1].ravel()])
        results = zip(
            items.tolist(),
            items[find_component_roots(pairs, len(members))].tolist(),
            link_weights.tolist(),
        )
        return [
            (members[0].leader, item, root, weight)
            for item, root, weight in results
            if weight
        ]

    def _compare_two(
        self, left: _Member, right: _Member
    ) -> list[tuple[int, int, int, int]]:
        """Compare two members directly. Most tiles are a single pair, which is cheaper to intersect than to sketch."""
        covers_tile_blocks = {left.block, right.block} == {
            left.low_block,
            left.high_block,
        }
        if not covers_tile_blocks or not set(left.counted_in).isdisjoint(
            right.counted_in
        ):
            return []
        difference_size = len(
            np.setxor1d(left.elements, right.elements, assume_unique=True)
        )
        if difference_size > max_symmetric_difference(
            len(left.elements) + len(right.elements), self.threshold
        ):
            return []
        return [
            (left.leader, left.item, left.item, right.weight),
            (left.leader, right.item, left.item, left.weight),
        ]

    def _similar_pairs(self, members: list[_Member]) -> np.ndarray:
        """Return index pairs of similar members, one from each tile block, excluding pairs counted elsewhere."""
        sets = [member.elements for member in members]
        sizes = np.array([len(elements) for elements in sets])
        sketches = dense_sketches(sets)
        blocks = np.array([member.block for member in members])
        low_indices = np.flatnonzero(blocks == members[0].low_block)
        high_indices = np.flatnonzero(blocks == members[0].high_block)

        max_distances = max_symmetric_difference(
            sizes[low_indices, None] + sizes[high_indices], self.threshold
        )
        is_candidate = (
            hamming_distances(sketches[low_indices], sketches[high_indices])
            <= max_distances
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1)
            if members[0].low_block == members[0].high_block
            else is_candidate
        )
        pairs = np.column_stack([low_indices[rows], high_indices[columns]])
        if self.count_links:
            pairs = pairs[
                _intersection_sizes(
                    [np.array(member.counted_in, np.int64) for member in members], pairs
                )
                == 0
            ]
        summed_sizes = sizes[pairs[:, 0]] + sizes[pairs[:, 1]]
        return pairs[
            summed_sizes - 2 * _intersection_sizes(sets, pairs)
            <= max_symmetric_difference(summed_sizes, self.threshold)
        ]


def _intersection_sizes(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using incidence matrix products for many pairs."""
    if len(pairs) <= 2 * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[left], sets[right], assume_unique=True))
                for left, right in pairs
            ],
            int,
        )
    is_paired = np.bincount(pairs.ravel(), minlength=len(sets)) > 0
    paired_sets, (left_indices, right_indices) = (
        list(compress(sets, is_paired)),
        (np.cumsum(is_paired) - 1)[pairs.T],
    )
    _, element_ids, element_counts = np.unique(
        np.concatenate(paired_sets), return_inverse=True, return_counts=True
    )
    is_shared = element_counts[element_ids] > 1
    rows = np.repeat(
        np.arange(len(paired_sets)), [len(elements) for elements in paired_sets]
    )[is_shared]
    columns = (np.cumsum(element_counts > 1) - 1)[element_ids[is_shared]]
    num_columns = np.count_nonzero(element_counts > 1)

    overlaps = np.zeros(len(pairs), np.int64)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(paired_sets), min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T)[left_indices, right_indices].astype(
            np.int64
        )
    return overlaps


def _mark_clique_members(
    members: DataFrame, cliques: DataFrame, main_cliques: Lookup
) -> DataFrame:
    """Mark each group's main clique as settled. Pairs within other cliques may be compared but are not recounted."""
    marked = main_cliques.attach(
        members.join(cliques.drop("weight"), "item", "left"), key_source=members
    )
    return marked.withColumns(
        {
            "is_settled": expr("coalesce(clique = main_clique, false)"),
            "counted_in": array_compact(array_append("counted_in", col("clique"))),
        }
    )


def _plan_block_layout(members: DataFrame, block_size: int) -> Lookup:
    """Compute each group's total ``blocks`` and its ``open_blocks``, which hold unsettled members and come first.

    Groups that consist of a single open block are omitted.
    """

    def block_count_expr(condition: str) -> str:
        count_expr = f"count_if({condition})"
        size_expr = f"sum(IF({condition}, size, 0))"
        return f"least({count_expr}, ceil(greatest({count_expr} / {block_size}, {size_expr} / {_BLOCK_BYTES})))"

    layout = members.groupBy("leader").agg(
        expr(f"{block_count_expr('NOT is_settled')} AS open_blocks"),
        expr(
            f"{block_count_expr('NOT is_settled')} + {block_count_expr('is_settled')} AS blocks"
        ),
    )
    return Lookup(layout.filter("blocks > 1 OR open_blocks = 0"), ["leader"])


def _blocks_with_leader(members: DataFrame, layout: Lookup) -> DataFrame:
    """Build one tile per block of each large group, replicating the leader into every block."""
    block_expr = expr(
        "explode(IF(item = leader, sequence(0L, blocks - 1), array(pmod(item, blocks))))"
    )
    with_block = layout.attach(members, "inner").withColumn("block", block_expr)
    return with_block.withColumns(
        {"low_block": col("block"), "high_block": col("block")}
    )


def _build_tiles(members: DataFrame, layout: Lookup) -> DataFrame:
    """Pair each open block with itself and with every other block in its group."""
    block_expr = "IF(is_settled, open_blocks + pmod(item, blocks - open_blocks), pmod(item, open_blocks)) AS block"
    with_layout = (
        layout.attach(members)
        .fillna(1, ["open_blocks", "blocks"])
        .filter("open_blocks > 0")
    )
    replicated = with_layout.selectExpr(
        "*",
        block_expr,
        "explode(sequence(0L, IF(is_settled, open_blocks, blocks) - 1)) AS met",
    )
    return replicated.withColumns(
        {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
    )
