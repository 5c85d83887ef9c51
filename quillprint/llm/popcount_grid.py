"""Clustering of 64-bit fingerprints by Hamming distance, using a range join on segment popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. The Manhattan distance
between two embeddings is a lower bound on the fingerprints' Hamming distance, so a range join on
the embeddings has no false negatives. Each candidate pair is then verified exactly.

A grid over all 32 axes would have far too many neighbouring cells, and one over a few wide
segments would put nearly all points into the same cells. However, points within Manhattan distance
r differ on at most r axes. The axes are therefore partitioned into groups, with one grid for each
way of omitting r groups. Points within distance r share a cell in at least one of these grids.

Each task emits only the edges of a spanning forest of its matches, rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, expr

from quillprint.errors import InputError
from quillprint.llm.batches import runs
from quillprint.llm.components import connected_components
from quillprint.operators.skew import look_up
from quillprint.session import store

BLOCK_SIZE = 512

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Two random segments have the same popcount with probability 6/16.
_CHANCE_OF_EQUAL_COUNTS = 0.375
_COMPARISONS_PER_SHUFFLED_ROW = 50
_POINTS_PER_TASK = 2_000_000
_CELL = ["grid", "cell"]


def find_hamming_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Find connected components of distinct ``node`` values within Hamming distance ``radius``.

    Returns ``node`` and ``component`` for nodes with at least one edge. A cell with more than
    ``BLOCK_SIZE`` points is first searched block by block. Such a hot cell is usually one cluster of
    near-duplicates, which this pass already connects, so only the points outside its largest
    component are then compared with the other blocks.
    """
    if not 0 <= radius <= _SEGMENTS - 2:
        raise InputError(f"The distance must lie between 0 and {_SEGMENTS - 2} bits.")
    num_points = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    masks = _build_grid_masks(num_points, radius)
    num_partitions = max(parallelism, num_points * len(masks) // _POINTS_PER_TASK)
    points = _assign_grid_cells(fingerprints.repartition(num_partitions), masks)
    block_counts = points.groupBy(_CELL).agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    hot_cells = store(block_counts.filter("blocks > 1"), "crowded")
    points = look_up(points, hot_cells, _CELL, "node", "left")
    tiled_points = points.withColumn(
        "tile", expr("pmod(xxhash64(grid, node), coalesce(blocks, 1))")
    )
    components = connected_components(_find_links(tiled_points, radius))
    if hot_cells.isEmpty():
        return components
    outlier_edges = _find_links(
        _build_outlier_tiles(points.filter("blocks > 1"), components), radius
    )
    return connected_components(components.toDF("a", "b").unionByName(outlier_edges))


def _build_grid_masks(num_points: int, radius: int) -> list[int]:
    """Build a bitmask of the axes in each grid. Larger inputs get more grids with finer cells."""

    def estimate_cost(num_groups: int) -> float:
        expected_neighbours = num_points * _CHANCE_OF_EQUAL_COUNTS ** (
            _SEGMENTS * (1 - radius / num_groups)
        )
        return comb(num_groups, radius) * (
            _COMPARISONS_PER_SHUFFLED_ROW + expected_neighbours / 2
        )

    num_groups = min(range(radius + 2, _SEGMENTS + 1), key=estimate_cost)
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, _SEGMENTS, num_groups))
        for group in range(num_groups)
    ]
    return [sum(subset) for subset in combinations(group_masks, num_groups - radius)]


def _assign_grid_cells(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Assign each node to a cell in every grid. The embedding packs each popcount into two bits."""
    low = f"(node & {_LOW_BITS}L)"
    high = f"(shiftrightunsigned(node, 1) & {_LOW_BITS}L)"
    embeddings = fingerprints.selectExpr(
        "node", f"({low} ^ {high}) | shiftleft({low} & {high}, 1) AS counts"
    )
    signed_masks = ", ".join(f"{mask - (mask >> 63 << 64)}L" for mask in masks)
    return embeddings.selectExpr(
        "*", f"posexplode(array({signed_masks})) AS (grid, mask)"
    ).selectExpr("grid", "counts & mask AS cell", "node")


def _build_outlier_tiles(points: DataFrame, components: DataFrame) -> DataFrame:
    """Build block pairs that compare each point outside its cell's largest component with all others."""
    labelled = points.join(components, "node", "left").selectExpr(
        *_CELL, "node", "coalesce(component, node) AS component"
    )
    labelled = store(labelled, "crowds")
    cell_stats = (
        labelled.groupBy(*_CELL, "component")
        .count()
        .groupBy(_CELL)
        .agg(
            expr("max((count, component)).component AS core"),
            expr(f"ceil(max(count) / {BLOCK_SIZE}) AS core_blocks"),
            expr(f"ceil((sum(count) - max(count)) / {BLOCK_SIZE}) AS outer_blocks"),
        )
    )
    mixed_cell_points = look_up(
        labelled, store(cell_stats.filter("outer_blocks > 0"), "cells"), _CELL, "node"
    )
    block_pairs = mixed_cell_points.selectExpr(
        *_CELL,
        "node",
        """IF(component = core,
            outer_blocks + pmod(xxhash64(node), core_blocks),
            pmod(xxhash64(node), outer_blocks)) AS own""",
        "explode(sequence(0, outer_blocks + IF(component = core, 0, core_blocks) - 1)) AS other",
    )
    return block_pairs.withColumn("tile", expr("sort_array(array(own, other))"))


def _find_links(points: DataFrame, radius: int) -> DataFrame:
    """Find spanning edges between points within ``radius`` in each tile of each cell."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["nodes"].value_lengths().to_numpy(), 2**16):
                yield _find_spanning_links(batch["nodes"][chunk], radius)

    tiles = points.groupBy(*_CELL, "tile").agg(collect_list("node").alias("nodes"))
    return (
        tiles.filter("size(nodes) > 1")
        .select("nodes")
        .mapInArrow(search_tiles, "a long, b long")
    )


def _find_spanning_links(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    bits = tiles.flatten().to_numpy().view(np.uint64)
    tile_sizes = tiles.value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    # With popcounts encoded in unary, their Manhattan distance equals the number of differing bits.
    low = bits & _LOW_BITS
    high = bits >> 1 & _LOW_BITS
    unary_counts = low | high | (low & high) << 1
    nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(bits))
    for offset in range(1, tile_sizes.max()):
        active = active[active + offset < tile_ends[active]]
        candidates = active[
            np.bitwise_count(unary_counts[active] ^ unary_counts[active + offset])
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset]) <= radius
        ]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` and the result both map every element to its set's root."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
