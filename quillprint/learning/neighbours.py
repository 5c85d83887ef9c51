"""Distributed k-nearest-neighbour search over labelled authors, using the classifier's distance.

A k-d tree partitions the feature space into cells, and Spark cogroups queries and labelled authors
by cell. The first pass searches each author's own cell to find a radius that contains enough
neighbours; the second searches every cell within that radius. Only the top k candidate pairs per
author and cell are emitted.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quillprint.columns import FEATURES
from quillprint.functions import named_columns
from quillprint.functions.numbers import from_fixed_point
from quillprint.functions.vectors import array, double_array
from quillprint.operators.centroids import assemble_vectors
from quillprint.operators.skew import look_up, top_per_group
from quillprint.session import materialize

# The tree is split until no cell has more than TASK_ROWS labelled authors and there are a few
# cells per core. Each task then splits its cell further, down to CELL_ROWS.
CELL_ROWS = 512
TASK_ROWS = 100_000

_QUANTILES = (0, 0.1, 0.5, 0.9, 1)
_ROUTED_AT_ONCE = 512
_DISTANCES_AT_ONCE = 2**16
_MATCHES = "user_id bigint, neighbour_id bigint, mbti string, distance double"
# Values <= `cut` on a node's `axis` go to the node at index `child`, and the rest to `child + 1`.
# `low` and `high` are the node's bounds on that axis. A cell is a leaf node.
_NODE = np.dtype(
    [(name, int) for name in ("parent", "child", "axis")]
    + [(name, float) for name in ("cut", "low", "high")]
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_authors(
    authors: DataFrame, labelled: DataFrame, count: int = 10, slack: float = 3.0
) -> DataFrame:
    """Return the ``count`` nearest ``labelled`` authors for each author, excluding self-matches.

    Distances are exact, but the search is approximate: cells farther away than the radius divided
    by ``slack`` are pruned. Each neighbour is therefore at most ``slack`` times as far away as the
    true neighbour of the same rank, and a ``slack`` of 1 gives an exact search.
    """
    # Ties are broken by id, so among identical vectors only the smallest ids can be selected.
    points = assemble_vectors(labelled, "user_id", "mbti", "0D AS reach")
    known = materialize(
        top_per_group(points, ["vector"], "user_id", count + 1, "n").drop("n")
    )
    tree = _build_cell_tree(known)
    index = materialize(_route_to_cells(known, tree))

    queries = assemble_vectors(authors, "user_id")
    own_cell_queries = queries.selectExpr("*", "0D AS reach", "double('inf') AS radius")
    radii = (
        _search_neighbours(_route_to_cells(own_cell_queries, tree), index, count)
        .filter(f"place = {count}")
        .select("user_id", "distance")
    )
    radius_queries = (
        queries.join(radii, "user_id", "left")
        .selectExpr(*queries.columns, "coalesce(distance, double('inf')) AS radius")
        .selectExpr("*", f"radius / {slack!r}D AS reach")
    )
    return _search_neighbours(
        _route_to_cells(radius_queries, tree), index, count
    ).selectExpr(
        "user_id",
        "place",
        "neighbour_id",
        "mbti",
        f"{from_fixed_point('distance')} AS distance",
    )


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored as an array of nodes, with the root at index 0."""

    nodes: np.ndarray

    @classmethod
    def single_cell(cls) -> "CellTree":
        """Return a tree that contains only the root node."""
        return cls(np.zeros(1, _NODE))

    @classmethod
    def fit(cls, vectors: np.ndarray, cell_rows: int) -> "CellTree":
        """Build a tree in memory with at most ``cell_rows`` distinct vectors per cell."""
        tree = cls.single_cell()
        while True:
            oversized = {
                cell: np.quantile(vectors[rows], _QUANTILES, axis=0, method="lower").T
                for cell, rows in _group_by_cell(
                    *tree.cells(vectors, np.zeros(len(vectors)))
                ).items()
                if len(rows) > cell_rows
            }
            if not (next_tree := tree.split(oversized)):
                return tree
            tree = next_tree

    def split(self, quantiles: dict[int, np.ndarray]) -> "CellTree | None":
        """Split each given cell on the axis with the widest spread, using its ``_QUANTILES``.

        Return ``None`` if no cell can be split.
        """
        nodes, children = self.nodes.copy(), []
        for cell, per_axis in sorted(quantiles.items()):
            minimum, lower, median, upper, maximum = np.transpose(per_axis)
            spreads = upper - lower if (upper > lower).any() else maximum - minimum
            if not spreads.any():
                continue
            axis = spreads.argmax()
            upper_bound = upper[axis] if upper[axis] > lower[axis] else maximum[axis]
            cut = min(median[axis], np.nextafter(upper_bound, -np.inf))
            child = len(nodes) + len(children)
            nodes[cell] = (
                nodes["parent"][cell],
                child,
                axis,
                cut,
                *self._span(cell, axis),
            )
            children += [(cell, 0, 0, 0, 0, 0)] * 2
        return (
            CellTree(np.append(nodes, np.array(children, _NODE))) if children else None
        )

    def cells(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the cells within each row's ``reach``."""
        rows = np.arange(len(vectors))
        node_ids = np.zeros_like(rows)
        distances = np.zeros(len(rows))
        matches = []
        while len(rows):
            is_leaf = self.nodes["child"][node_ids] == 0
            matches.append((rows[is_leaf], node_ids[is_leaf]))
            rows = rows[~is_leaf]
            distances = distances[~is_leaf]
            nodes = self.nodes[node_ids[~is_leaf]]
            values = vectors[rows, nodes["axis"]]
            is_right = values > nodes["cut"]
            far_distances = distances + np.abs(
                nodes["cut"] - np.clip(values, nodes["low"], nodes["high"])
            )
            crosses_cut = (far_distances <= reach[rows]) & (reach[rows] > 0)
            rows = np.concatenate([rows, rows[crosses_cut]])
            near_child = nodes["child"] + is_right
            far_child = nodes["child"] + ~is_right
            node_ids = np.concatenate([near_child, far_child[crosses_cut]])
            distances = np.concatenate([distances, far_distances[crosses_cut]])
        return tuple(map(np.concatenate, zip(*matches)))

    def _span(self, place: int, axis: int) -> tuple[float, float]:
        low, high = -np.inf, np.inf
        while place:
            parent = self.nodes[self.nodes["parent"][place]]
            if parent["axis"] == axis and parent["child"] == place:
                high = min(high, parent["cut"])
            elif parent["axis"] == axis:
                low = max(low, parent["cut"])
            place = self.nodes["parent"][place]
        return low, high


def _build_cell_tree(known: DataFrame) -> CellTree:
    """Build the tree level by level, splitting all oversized cells by their authors' quantiles."""
    total = known.count()
    cores = known.sparkSession.sparkContext.defaultParallelism
    cell_rows = min(max(total // (4 * cores), CELL_ROWS), TASK_ROWS)
    quantiles = array(
        f"percentile_approx(vector[{axis}], {double_array(_QUANTILES)}, 200)"
        for axis in range(len(FEATURES))
    )
    tree = CellTree.single_cell()
    while True:
        cells = _route_to_cells(known.select("vector", "reach"), tree).groupBy("cell")
        oversized = cells.agg(*named_columns(quantiles=quantiles, n="count(*)")).filter(
            f"n > {cell_rows}"
        )
        if not (next_tree := tree.split(dict(oversized.drop("n").collect()))):
            return tree
        tree = next_tree


def _route_to_cells(points: DataFrame, tree: CellTree) -> DataFrame:
    """Return one row for each point and each ``cell`` within its ``reach``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTED_AT_ONCE):
                chunk = batch.slice(start, _ROUTED_AT_ONCE)
                rows, cells = tree.cells(_to_matrix(chunk), chunk["reach"].to_numpy())
                yield chunk.take(rows).append_column("cell", pa.array(cells))

    return points.mapInArrow(route_batches, f"{points.schema.toDDL()}, cell bigint")


def _search_neighbours(queries: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """Return each query's top matches in its cells. Hot cells are salted across several tasks."""
    queries = materialize(queries)
    salt_counts = materialize(
        queries.groupBy("cell").agg(
            *named_columns(parts=f"ceil(count(*) / {TASK_ROWS})")
        )
    )

    def group_by_salted_cell(rows: DataFrame, salt_expr: str):
        with_salt_counts = look_up(rows, salt_counts, ["cell"], "user_id")
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS part").groupBy(
            "cell", "part"
        )

    matches = (
        group_by_salted_cell(queries, "pmod(xxhash64(user_id), parts)")
        .cogroup(group_by_salted_cell(index, "explode(sequence(0L, parts - 1))"))
        .applyInArrow(
            lambda cell_queries, known: _search_block(cell_queries, known, count),
            _MATCHES,
        )
    )
    return top_per_group(matches, ["user_id"], "distance, neighbour_id", count, "place")


def _search_block(queries: pa.Table, known: pa.Table, count: int) -> pa.Table:
    known = known.sort_by("user_id")
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(known):
        matches += _top_k_per_cell(queries, known, count)
    query_rows, neighbour_rows, distances = map(
        np.concatenate, zip(*matches, strict=True)
    )
    return pa.table(
        {
            "user_id": queries["user_id"].take(query_rows),
            "neighbour_id": known["user_id"].take(neighbour_rows),
            "mbti": known["mbti"].take(neighbour_rows),
            "distance": distances,
        }
    )


def _top_k_per_cell(queries: pa.Table, known: pa.Table, count: int) -> Iterator[tuple]:
    """Yield query indices, ``known`` indices and distances of each query's top matches per cell."""
    points = _to_matrix(queries)
    targets = _to_matrix(known)
    point_ids = queries["user_id"].to_numpy()
    target_ids = known["user_id"].to_numpy()
    radii = queries["radius"].to_numpy()
    tree = CellTree.fit(targets, CELL_ROWS)
    targets_by_cell = _group_by_cell(*tree.cells(targets, np.zeros(len(targets))))
    for cell, query_rows in _group_by_cell(
        *tree.cells(points, queries["reach"].to_numpy())
    ).items():
        target_rows = targets_by_cell[cell]
        for rows in np.array_split(
            query_rows, 1 + len(query_rows) * len(target_rows) // _DISTANCES_AT_ONCE
        ):
            distances = np.abs(points[rows, None] - targets[target_rows]).sum(axis=2)
            distances[point_ids[rows, None] == target_ids[target_rows]] = np.nan
            top_indices = np.argsort(distances, axis=1, kind="stable")[:, :count]
            top_distances = np.take_along_axis(distances, top_indices, axis=1)
            row, rank = np.nonzero(top_distances <= radii[rows, None])
            yield rows[row], target_rows[top_indices[row, rank]], top_distances[
                row, rank
            ]


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(rows[order], starts[1:]), strict=True))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
