"""Sharding with fixed virtual slots.

Each record id hashes permanently to one of a few thousand slots. A small, versioned map assigns
each slot to a shard. Rebalancing shard sizes or changing the shard count only updates the map, so
only records in reassigned slots move. Records are processed entirely with SQL expressions, and the
map has one entry per slot regardless of corpus size.

An id with more rows than two average slots is a hot key and would overload its shard. The map lists
hot keys, and their rows are salted across all slots by text and duplicate index. For training mixes
that repeat documents on purpose, every additional copy can be salted in the same way.
"""

import bisect
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from quillprint.errors import InputError
from quillprint.llm.documents import (
    TEXT,
    join_to_documents,
    document_key,
    unpack_struct,
    temp_column_name,
    with_duplicate_index,
)
from quillprint.operators.skew import broadcast_if_small
from quillprint.session import store
from quillprint.sources.outputs import VersionedOutput, publishing

SLOTS = 4096
RANGE_BYTES = 256 * 2**20

_SMALLEST_CROWD = 16
_COPIES_PER_TASK = 256
_SIZE = f"octet_length({TEXT}) + 1L"
_HASH = f"IF(doc_id IS NULL, xxhash64({TEXT}), xxhash64(CAST(doc_id AS long)))"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with the per-slot row and byte counts used to build it.

    ``crowds`` holds the hashes of the hot keys to salt. There are fewer hot keys than slots.
    """

    version: int
    shards: int
    owners: list[int]
    rows: list[int]
    sizes: list[int]
    crowds: list[int] = field(default_factory=list)

    def locate(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``virtual_slot`` and ``shard``. Only rows with hot keys are shuffled."""
        salt_col = temp_column_name()
        return _with_shard(
            _salt_hot_keys(docs, self.crowds, salt_col), self, salt_col
        ).drop(salt_col)

    def moved_since(self, previous: "SlotMap", docs: DataFrame) -> DataFrame:
        """Return records whose shard changed since ``previous``, with their ``previous_shard``."""
        salt_col = temp_column_name()
        salted = _salt_hot_keys(docs, self.crowds + previous.crowds, salt_col)
        before = _with_shard(salted, previous, salt_col).withColumn(
            "previous_shard", col("shard")
        )
        return (
            _with_shard(before, self, salt_col)
            .filter("shard != previous_shard")
            .drop(salt_col)
        )


class ShardLayout:
    """A versioned slot map stored under ``path``. The first version fixes the number of slots."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS):
        self._versions = VersionedOutput(spark, path)
        self._slots = slots

    def read(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or ``None`` if it does not exist."""
        runs = (run for run in self._versions.runs() if version in (None, run.number))
        return next((SlotMap(run.number, **run.notes) for run in runs), None)

    def rebalance(
        self, docs: DataFrame, shards: int, tolerance: float = 0.002, size: str = _SIZE
    ) -> SlotMap:
        """Compute slot statistics and save a rebalanced map as the next version.

        Slots are reassigned until all shards are within ``tolerance`` of the mean size or no move
        improves the balance. ``size`` is the SQL expression for a record's size in bytes.
        """
        current = self.read()
        slots = len(current.owners) if current else self._slots
        if not 1 <= shards <= slots:
            raise InputError(f"The number of shards must lie between 1 and {slots}.")
        rows, sizes = _measure(docs, _HASH, slots, size)
        if hot_keys := _find_hot_keys(docs, rows):
            salt_col = temp_column_name()
            sized = docs.selectExpr("doc_id", "text", f"{size} AS n_bytes")
            salted = _salt_hot_keys(sized, hot_keys, salt_col)
            rows, sizes = _measure(
                salted, _row_hash(hot_keys, salt_col), slots, "n_bytes"
            )
        owners = current.owners if current else [slot % shards for slot in range(slots)]
        owners = _rebalance_slots(owners, sizes, shards, tolerance)
        with self._versions.new_run(
            shards=shards, owners=owners, rows=rows, sizes=sizes, crowds=hot_keys
        ) as run:
            return SlotMap(run.number, **run.notes)

    def assign(
        self, docs: DataFrame, shards: int, position: str = "position"
    ) -> DataFrame:
        """Rebalance for ``docs``, and add ``size``, ``virtual_slot``, ``shard`` and ``position``.

        The size is the text's UTF-8 byte length plus 1, so 1 for null or empty text. Positions are
        zero-based within each shard. Rows are hashed by id, even if their texts are identical, or
        by text if the id is null. Duplicate rows are kept: they get adjacent positions unless their
        id is a hot key, in which case they are salted. A text is never split, even if it exceeds
        the shard size. Other columns are preserved unless an output column has the same name.
        Empty input produces empty output.
        """
        return _with_shard_position(docs, self.rebalance(docs, shards), position)

    def assign_copies(
        self, docs: DataFrame, shards: int, position: str = "position"
    ) -> DataFrame:
        """Like ``assign``, but hash each duplicate of a row to a slot independently.

        Duplicates are then adjacent only by chance. Positions are computed on small placeholder
        rows first, so the texts are shuffled only once, when joined to their assignments.
        """
        sized = docs.selectExpr(f"{document_key()} AS document", f"{_SIZE} AS n_bytes")
        copy_counts = store(sized.groupBy(sized.columns).count(), "copies")
        placeholders = store(_build_placeholder_rows(copy_counts), "records")
        fields = ["size", "virtual_slot", "shard", position]
        assignments = (
            _with_shard_position(
                placeholders,
                self.rebalance(placeholders, shards, size="n_bytes"),
                position,
            )
            .withColumn("size", col("n_bytes"))
            .groupBy("bundle")
            .agg(sort_array(collect_list(struct(*fields))))
        )
        bundle_col = temp_column_name()
        assignment_col = temp_column_name()
        row_number = F.row_number().over(
            Window.partitionBy(bundle_col).orderBy(bundle_col)
        )
        keyed = _with_bundle_key(
            docs, copy_counts.filter(f"count > {_COPIES_PER_TASK}"), bundle_col
        )
        joined = keyed.join(
            assignments.toDF(bundle_col, assignment_col).hint("merge"), bundle_col
        )
        assigned = joined.withColumn(
            assignment_col, element_at(assignment_col, row_number)
        ).drop(bundle_col)
        return unpack_struct(assigned, assignment_col, fields)


def write_shards(assigned: DataFrame, path: str, position: str = "position") -> None:
    """Publish assigned rows to ``path`` as Parquet, partitioned by shard and sorted by position."""
    with publishing(assigned.sparkSession, path) as output_dir:
        assigned.orderBy("shard", position).write.partitionBy("shard").parquet(
            output_dir
        )


def _build_placeholder_rows(copy_counts: DataFrame) -> DataFrame:
    """Build an empty-text placeholder for each copy of a row, in ``bundle``s of bounded size."""
    parallelism = copy_counts.sparkSession.sparkContext.defaultParallelism
    bundle_starts = f"explode(sequence(0L, count - 1, {_COPIES_PER_TASK}L)) AS first"
    copy_indices = f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, count) - 1)) AS number"
    copy_id = "coalesce(IF(number = 0, document.doc_id, NULL), xxhash64(document, number)) AS doc_id"
    return (
        copy_counts.selectExpr("*", bundle_starts)
        .repartition(parallelism, "document", "first")
        .selectExpr("*", copy_indices)
        .selectExpr(
            f"{_bundle_key('document', 'first')} AS bundle",
            copy_id,
            "'' AS text",
            "n_bytes",
        )
    )


def _bundle_key(document: str, first: str) -> str:
    """Build a string join key. A struct key would be cast in the join, losing its partitioning."""
    return f"concat_ws(':', {document}.doc_id, {document}.text_hash, {first})"


def _with_bundle_key(docs: DataFrame, crowds: DataFrame, bundle_col: str) -> DataFrame:
    """Add each row's bundle key. Only the hot documents in ``crowds`` span multiple bundles."""

    def build_key(first: str) -> Column:
        return expr(_bundle_key(document_key(), first))

    if crowds.isEmpty():
        return docs.withColumn(bundle_col, build_key("0L"))
    regular_docs, hot_docs = (
        join_to_documents(docs, crowds.select("document"), how)
        for how in ("left_anti", "left_semi")
    )
    salted_key = build_key(f"{bundle_col} - {bundle_col} % {_COPIES_PER_TASK}")
    salted = with_duplicate_index(hot_docs, document_key(), bundle_col).withColumn(
        bundle_col, salted_key
    )
    return regular_docs.withColumn(bundle_col, build_key("0L")).union(salted)


def _with_shard_position(
    docs: DataFrame, slot_map: SlotMap, position: str
) -> DataFrame:
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, row_count in zip(slot_map.owners, slot_map.rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    salt_col = temp_column_name()
    sharded = _with_shard(
        _salt_hot_keys(docs.drop(position), slot_map.crowds, salt_col),
        slot_map,
        salt_col,
    )
    row_hash = _row_hash(slot_map.crowds, salt_col)
    numbered = _with_slot_position(
        sharded, row_hash, max(slot_map.sizes), position
    ).drop(salt_col)
    return numbered.withColumn(
        position, _lookup_by_slot(slot_offsets, "long") + col(position)
    )


def _with_virtual_slot(docs: DataFrame, row_hash: str, slots: int) -> DataFrame:
    return docs.drop("size", "virtual_slot", "shard").selectExpr(
        "*",
        f"{_SIZE} AS size",
        f"CAST(pmod({row_hash}, {slots:d}) AS int) AS virtual_slot",
    )


def _with_shard(docs: DataFrame, slot_map: SlotMap, salt_col: str) -> DataFrame:
    slotted = _with_virtual_slot(
        docs, _row_hash(slot_map.crowds, salt_col), len(slot_map.owners)
    )
    return slotted.withColumn("shard", _lookup_by_slot(slot_map.owners, "int"))


def _measure(
    docs: DataFrame, row_hash: str, slots: int, size: str
) -> tuple[list[int], list[int]]:
    """Return the row count and byte size of each slot."""
    rows, sizes = [0] * slots, [0] * slots
    by_slot = _with_virtual_slot(docs, row_hash, slots).groupBy("virtual_slot")
    for slot, *totals in by_slot.agg(count("*"), F.sum(expr(size))).collect():
        rows[slot], sizes[slot] = totals
    return rows, sizes


def _find_hot_keys(docs: DataFrame, rows: list[int]) -> list[int]:
    """Return the hashes of ids with too many rows, checking only slots big enough to hold one."""
    threshold = 2 * sum(rows) // len(rows) + _SMALLEST_CROWD
    if max(rows) < threshold:
        return []
    candidates = _with_virtual_slot(docs, _HASH, len(rows)).filter(
        _lookup_by_slot(rows, "long") >= threshold
    )
    hot_keys = candidates.groupBy(expr(_HASH)).count().filter(col("count") >= threshold)
    return sorted(key for key, _ in hot_keys.collect())


def _is_hot_key(crowds: list[int]) -> str:
    return f"{_HASH} IN ({', '.join(f'{key:d}L' for key in crowds)})"


def _salt_hot_keys(docs: DataFrame, crowds: list[int], salt_col: str) -> DataFrame:
    """If there are hot keys, add ``salt_col``: the duplicate index for their rows, otherwise 0."""
    if not crowds:
        return docs
    regular_docs = docs.filter(f"NOT {_is_hot_key(crowds)}").withColumn(
        salt_col, lit(0)
    )
    return regular_docs.union(
        with_duplicate_index(docs.filter(_is_hot_key(crowds)), document_key(), salt_col)
    )


def _row_hash(crowds: list[int], salt_col: str) -> str:
    if not crowds:
        return _HASH
    return f"IF({_is_hot_key(crowds)}, xxhash64({_HASH}, {TEXT}, {salt_col}), {_HASH})"


def _with_slot_position(
    sharded: DataFrame, row_hash: str, max_slot_bytes: int, position: str
) -> DataFrame:
    """Add each row's zero-based position within its slot, ordered by hash.

    Slots grow with the corpus. Once ``max_slot_bytes`` reaches ``RANGE_BYTES``, slots are split into
    hash ranges that are counted first and then sorted in separate tasks. The result is the same.
    """

    def row_index_within(partition_col: str) -> Column:
        sort_keys = expr(row_hash), xxhash64(expr(TEXT))
        return (
            F.row_number().over(Window.partitionBy(partition_col).orderBy(*sort_keys))
            - 1
        )

    prefix_bits = (max_slot_bytes // RANGE_BYTES).bit_length()
    if not prefix_bits:
        return sharded.withColumn(position, row_index_within("virtual_slot"))
    range_col = temp_column_name()
    ranged = sharded.withColumn(
        range_col,
        expr(
            f"(virtual_slot, shiftright({row_hash}, {64 - prefix_bits}) AS leading_bits)"
        ),
    )
    offset_expr = f"sum(count) OVER (PARTITION BY {range_col}.virtual_slot ORDER BY {range_col}) - count"
    offsets = (
        ranged.groupBy(range_col)
        .count()
        .select(range_col, expr(offset_expr).alias(position))
    )
    joined = ranged.join(broadcast_if_small(store(offsets, "offsets")), range_col)
    return joined.withColumn(
        position, col(position) + row_index_within(range_col)
    ).drop(range_col)


def _lookup_by_slot(values: Sequence[int], data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{data_type}>")[
        col("virtual_slot")
    ]


def _rebalance_slots(
    owners: list[int], sizes: list[int], shards: int, tolerance: float
) -> list[int]:
    """Reassign the slots of removed shards, then move slots from larger shards to smaller ones."""
    owners = [
        owner if owner < shards else slot % shards for slot, owner in enumerate(owners)
    ]
    slots_by_shard = [[] for _ in range(shards)]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        slots_by_shard[owners[slot]].append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    while move := _find_next_move(slots_by_shard, loads, tolerance):
        source, target, index = move
        size, slot = slots_by_shard[source].pop(index)
        bisect.insort(slots_by_shard[target], (size, slot))
        loads[source] -= size
        loads[target] += size
        owners[slot] = target
    return owners


def _find_next_move(
    slots_by_shard: list[list], loads: list[int], tolerance: float
) -> tuple | None:
    """Return the source shard, target shard and slot index of the next move, or ``None``.

    Each move reduces the load gap between two shards, which guarantees termination.
    """
    mean = sum(loads) / len(loads)
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap <= tolerance * mean:
            break
        index = max(bisect.bisect_left(slots_by_shard[source], (gap // 2 + 1,)) - 1, 0)
        if slots_by_shard[source][index][0] < gap:
            return source, target, index
    return None
