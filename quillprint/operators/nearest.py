"""Nearest-centroid search over a DataFrame of points."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, sort_array

from quillprint.functions import let, named_columns
from quillprint.functions.vectors import dot, double_array, gaps, total
from quillprint.operators.skew import first_per_group
from quillprint.session import materialize

# Up to this many centroids are inlined in the query plan; more are joined in blocks of this size.
BLOCK_SIZE = 2048
_BLOCK_COPIES = 64

# Distance expressions refer to the row's vector as `point` and to a centroid row as `centroid`.
GAPS = gaps("point", "centroid.vector")
L1 = total(GAPS)

# A centroid and its distance, as a struct whose ascending sort order puts the best match first.
_MATCH = "struct(distance, centroid.tie_order, centroid.label, centroid)"
_ALL_MATCHES = f"zip_with(distances, centroids, (distance, centroid) -> {_MATCH})"


def weighted_l1(weights: Sequence[float]) -> str:
    """Return a SQL expression for the L1 distance with per-dimension ``weights``."""
    return dot(GAPS, double_array(weights))


class Centroids:
    """A table of centroids (``label``, ``vector``) to compare against points with a ``vector``.

    Ties are broken by the smallest ``tie_order``, if present, and then by the smallest label.
    A table of up to ``BLOCK_SIZE`` rows is inlined and needs no shuffle. A larger one is split
    into blocks and joined to the points with a salted join; the per-block results are then merged.
    ``keys`` are the columns that uniquely identify a point.
    """

    def __init__(self, table: DataFrame):
        if "tie_order" not in table.columns:
            table = table.withColumn("tie_order", lit(0))
        table = table.selectExpr("tie_order", "label", "* EXCEPT (tie_order, label)")
        json_rows = [
            text
            for (text,) in table.selectExpr("to_json(struct(*))").take(BLOCK_SIZE + 1)
        ]
        self._is_inline = len(json_rows) <= BLOCK_SIZE
        if self._is_inline:
            self.size = len(json_rows)
            row_type = table.schema.simpleString()
            self._literal = from_json(
                lit(f"[{','.join(json_rows)}]"), f"array<{row_type}>"
            )
        else:
            self._table = materialize(table)
            self.size = self._table.count()

    def nearest(
        self,
        points: DataFrame,
        keys: Sequence[str] = ("user_id",),
        distance: str = L1,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Add a ``nearest`` struct with the ``label``, ``distance`` and full ``centroid`` row.

        Centroids with a null distance are ignored; ``nearest`` is null if all distances are null.
        Distances within the relative ``tolerance`` of the minimum are treated as ties.
        """
        with_distances = self._measure(points, distance)
        tolerance_factor = f"(1 + {tolerance!r}D)"
        threshold = f"array_min(distances) * {tolerance_factor}"
        if self._is_inline:
            best_match = _first_match_within_expr("distances", threshold)
            return with_distances.selectExpr(
                *points.columns, f"{best_match} AS nearest"
            )
        tied_in_block = let(
            "reach", threshold, f"filter({_ALL_MATCHES}, m -> m.distance <= reach)"
        )
        min_distance = f"min(nearest.distance) OVER (PARTITION BY {', '.join(keys)})"
        candidates = with_distances.selectExpr(
            *points.columns, f"explode_outer({tied_in_block}) AS nearest"
        ).selectExpr(
            "*", f"nearest.distance <= {min_distance} * {tolerance_factor} AS is_tied"
        )
        order = "is_tied DESC, nearest.tie_order, nearest.label"
        return first_per_group(candidates, keys, order).drop("is_tied")

    def nearest_per_variant(
        self,
        points: DataFrame,
        distances: str,
        num_variants: int,
        keys: Sequence[str] = ("user_id",),
    ) -> DataFrame:
        """Like ``nearest``, for an array of ``distances``; returns one row per point and ``variant``."""
        best_match = let(
            "own",
            "transform(grid, d -> d[k])",
            _first_match_within_expr("own", "array_min(own)"),
        )
        best_matches = let(
            "grid",
            "distances",
            f"transform(sequence(0, {num_variants - 1}), k -> {best_match})",
        )
        matches = self._measure(points, distances).selectExpr(
            *points.columns, f"posexplode({best_matches}) AS (variant, nearest)"
        )
        return self._across_blocks(matches, [*keys, "variant"], "nearest")

    def nearest_per_group(
        self, points: DataFrame, group_col: str, keys: Sequence[str] = ("user_id",)
    ) -> DataFrame:
        """Like ``nearest``, computed separately for each value of the centroids' ``group_col``."""
        sorted_by_group = f"sort_array(transform({_ALL_MATCHES}, m -> struct(m.centroid.{group_col}, m)))"
        best_per_group = f"filter(ranks, (r, idx) -> idx = 0 OR r.{group_col} != ranks[idx - 1].{group_col})"
        matches = self._measure(points, L1).selectExpr(
            *points.columns,
            f"inline({let('ranks', sorted_by_group, best_per_group)}) AS ({group_col}, nearest)",
        )
        return self._across_blocks(matches, [*keys, group_col], "nearest")

    def ranked(
        self, points: DataFrame, keys: Sequence[str] = ("user_id",), distance: str = L1
    ) -> DataFrame:
        """Rank all centroids by distance for each point.

        Returns one row per point and centroid with the ``label``, ``distance``, rank (``place``)
        and the point's minimum distance (``least``).
        """
        matches = (
            self._measure(points, distance)
            .selectExpr("*", "array_min(distances) AS least")
            .selectExpr(
                *keys,
                "least",
                f"posexplode(sort_array({_ALL_MATCHES})) AS (idx, match)",
            )
            .selectExpr(
                *keys,
                "least",
                "idx",
                "match.distance",
                "match.tie_order",
                "match.label",
            )
        )
        rank, min_distance = "idx + 1", "least"
        if not self._is_inline:
            window = (
                f"PARTITION BY {', '.join(keys)} ORDER BY distance, tie_order, label"
            )
            rank = f"row_number() OVER ({window})"
            min_distance = f"min(least) OVER ({window})"
        return matches.selectExpr(
            *keys, "label", "distance", f"{rank} AS place", f"{min_distance} AS least"
        )

    def _measure(self, points: DataFrame, distance: str) -> DataFrame:
        """Add a ``centroids`` array in tie-break order and the corresponding ``distances`` array."""
        distances = let(
            "point", "vector", f"transform(centroids, centroid -> {distance})"
        )
        return self._attach(points).selectExpr("*", f"{distances} AS distances")

    def _attach(self, points: DataFrame) -> DataFrame:
        if self._is_inline:
            return points.withColumn("centroids", sort_array(self._literal))
        num_blocks = math.ceil(self.size / BLOCK_SIZE)
        centroid_blocks = (
            self._table.selectExpr("struct(*) AS centroid")
            .groupBy(*named_columns(_block=f"pmod(xxhash64(centroid), {num_blocks})"))
            .agg(*named_columns(centroids="sort_array(collect_list(centroid))"))
            .selectExpr("*", f"explode(sequence(0L, {_BLOCK_COPIES - 1})) AS _copy")
        )
        return points.selectExpr(
            "*",
            f"pmod(xxhash64(*), {_BLOCK_COPIES}) AS _copy",
            f"explode(sequence(0L, {num_blocks - 1})) AS _block",
        ).join(centroid_blocks, ["_block", "_copy"])

    def _across_blocks(
        self, block_matches: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        return (
            block_matches
            if self._is_inline
            else first_per_group(block_matches, keys, order)
        )


def _first_match_within_expr(distances: str, threshold: str) -> str:
    """Return a SQL expression for the first match within ``threshold``, or null if there is none."""
    first_distance = let(
        "reach", threshold, f"get(filter({distances}, d -> d <= reach), 0)"
    )
    match = let(
        "centroid", f"centroids[array_position({distances}, distance) - 1]", _MATCH
    )
    return let("distance", first_distance, f"if(distance IS NULL, NULL, {match})")
