"""Incremental, reversible deduplication of lines that are repeated across many documents.

Exact tables record which documents contain each line, and the document count per line. Sharded
cuckoo filters store only the repeated lines, at a few bytes each. They rule out most lines on the
map side, so only candidates are shuffled for the join with the exact counts. Inserting and deleting
documents updates the counts, and a line is added to or removed from its filter when its count
crosses the threshold. Texts are never modified in place, so deleting documents can restore lines.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from quillprint.llm.batches import WHITESPACE, Shared, set_default_arrow_batch_size
from quillprint.llm.cuckoo import CuckooFilter
from quillprint.llm.documents import (
    pack_passthrough_columns,
    select_keyed_text,
    restore_passthrough_columns,
)
from quillprint.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    look_up,
    anti_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from quillprint.session import create_local_table, store
from quillprint.sources.outputs import VersionedOutput

LINES_PER_SHARD = 5_000_000

# A line is keyed by the two halves of a 128-bit digest: one selects the shard, the other the bucket.
_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, owner long",
    "filters": "shard long, content binary",
}
_LINES_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, line int, high long, low long"
)


@dataclass(frozen=True)
class RepeatedLineRule:
    """Minimum line length (in code points) and document count for a line to count as repeated.

    Lines are compared after trimming whitespace and lowercasing A-Z. ``shards`` is the initial
    shard count; the index is resharded once it averages more than ``LINES_PER_SHARD`` per shard.
    """

    min_length: int = 40
    min_docs: int = 5
    shards: int = 256


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a changing set of documents. Updates return a new index.

    An update scans the existing tables but shuffles and writes only the changed rows, as a delta on
    top of them. ``save`` compacts the deltas and persists the index beyond the Spark application.

    Attributes:
        references: one row per line and document that contains it.
        counts: per line, the document count and the highest document id, which keeps the line.
        filters: per shard, the cuckoo filter of its repeated lines.
    """

    rule: RepeatedLineRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: RepeatedLineRule = RepeatedLineRule()
    ) -> "LineIndex":
        """Create an empty index."""
        return cls(
            rule,
            *(
                create_local_table(spark, [], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load the latest version of the index saved at ``path``."""
        run = VersionedOutput(spark, path).latest()
        tables = (
            spark.read.schema(schema).parquet(f"{run.folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(RepeatedLineRule(**run.notes), *tables)

    def save(self, path: str) -> "LineIndex":
        """Write the index as a new version at ``path`` and return it reloaded from there."""
        spark = self.counts.sparkSession
        with VersionedOutput(spark, path).new_run(**asdict(self.rule)) as run:
            for name in _TABLE_SCHEMAS:
                getattr(self, name).write.parquet(f"{run.folder}/{name}")
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of ``docs`` to the index.

        Rows with the same id are treated as one document, so inserts are idempotent. To replace a
        text, delete its document first. Rows with a null id are ignored.
        """
        input_lines = _lines(docs.filter("doc_id IS NOT NULL"), self.rule.min_length)
        input_refs = input_lines.select(*_KEY_COLUMNS, "document.doc_id").distinct()
        existing_refs = bloom_prefilter(
            self.references, docs.selectExpr("bigint(doc_id)"), "doc_id"
        )
        new_refs = store(
            input_refs.join(existing_refs, input_refs.columns, "left_anti"),
            "references",
        )
        increments = new_refs.groupBy(_KEY_COLUMNS).agg(
            count("*").alias("gain"), F.max("doc_id").alias("newest")
        )
        existing_counts = bloom_prefilter(self.counts, new_refs, "low")
        updated_counts = increments.join(
            existing_counts, _KEY_COLUMNS, "left"
        ).selectExpr(
            *_KEY_COLUMNS,
            "coalesce(n_docs, 0) AS n_before",
            "coalesce(n_docs, 0) + gain AS n_docs",
            "greatest(owner, newest) AS owner",
        )
        return self._revise(self.references.unionByName(new_refs), updated_counts)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown and null ids are ignored."""
        deleted_ids = broadcast_if_small(
            store(docs.select("doc_id").distinct(), "deleted")
        )
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        removed_refs = self.references.join(deleted_ids, "doc_id", "left_semi")
        decrements = store(
            removed_refs.groupBy(_KEY_COLUMNS).agg(count("*").alias("loss")), "losses"
        )
        affected_refs = look_up(
            remaining_refs, decrements, _KEY_COLUMNS, "doc_id", "left_semi"
        )
        new_owners = affected_refs.groupBy(_KEY_COLUMNS).agg(
            F.max("doc_id").alias("heir")
        )
        updated_counts = (
            self.counts.join(broadcast_if_small(decrements), _KEY_COLUMNS)
            .join(new_owners, _KEY_COLUMNS, "left")
            .selectExpr(
                *_KEY_COLUMNS,
                "n_docs AS n_before",
                "n_docs - loss AS n_docs",
                "heir AS owner",
            )
        )
        return self._revise(remaining_refs, updated_counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop each repeated line from every document containing it except the one with the highest id.

        Returns every input row, including duplicates, with ``n_lines``, the zero-based indices of
        the ``dropped`` lines and the remaining ``text``. A null or empty text counts as one empty
        line. Rows with a null id lose all repeated lines. Text and line lengths are unlimited.
        Other columns pass through unless an output column has the same name. Empty input produces
        empty output.
        """
        candidates = store(self._suspects(docs), "suspects")
        repeated_lines = look_up(
            candidates, self._repeated(self.counts), _KEY_COLUMNS, "document"
        )
        dropped_lines = (
            repeated_lines.filter("NOT document.doc_id <=> owner")
            .groupBy("document")
            .agg(sort_array(collect_set("line")).alias("dropped"))
        )
        annotated = _with_dropped_lines(
            pack_passthrough_columns(docs), store(dropped_lines, "drops")
        )
        kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
        deduplicated = annotated.selectExpr(
            "*", r"split(text, '\n') AS lines"
        ).selectExpr(
            "own",
            "CAST(size(lines) AS long) AS n_lines",
            "coalesce(dropped, array()) AS dropped",
            rf"IF(dropped IS NULL, text, array_join({kept_lines_expr}, '\n')) AS text",
        )
        return restore_passthrough_columns(deduplicated, "n_lines", "dropped", "text")

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.rule.min_docs).drop("n_docs")

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", pmod("high", lit(self.rule.shards)))

    def _revise(self, references: DataFrame, updated_counts: DataFrame) -> "LineIndex":
        """Upsert ``updated_counts`` into the counts table and update the filters to match."""
        updated_counts = store(updated_counts, "counts")
        counts = anti_join(self.counts, updated_counts, *_KEY_COLUMNS).unionByName(
            updated_counts.drop("n_before")
        )
        required_shards = -(-counts.count() // LINES_PER_SHARD)
        if required_shards > self.rule.shards:
            return replace(self, references=references, counts=counts)._resharded(
                2 * required_shards
            )
        crossings = updated_counts.withColumn(
            "enters", col("n_docs") >= self.rule.min_docs
        ).filter(col("enters") != (col("n_before") >= self.rule.min_docs))
        by_shard = (
            self._sharded(crossings)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated_filters = store(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]), "filters"
        )
        overflowed_shards = updated_filters.filter("content IS NULL").select("shard")
        if not overflowed_shards.isEmpty():
            repeated_lines = self._sharded(self._repeated(counts)).join(
                broadcast(overflowed_shards), "shard"
            )
            rebuilt_filters = repeated_lines.groupBy("shard").applyInArrow(
                _build_filter, _TABLE_SCHEMAS["filters"]
            )
            updated_filters = store(
                updated_filters.filter("content IS NOT NULL").unionByName(
                    rebuilt_filters
                ),
                "filters",
            )
        filters = anti_join(self.filters, updated_filters, "shard").unionByName(
            updated_filters
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _resharded(self, num_shards: int) -> "LineIndex":
        """Return a copy with ``num_shards`` shards and all filters rebuilt from the exact counts."""
        index = replace(self, rule=replace(self.rule, shards=num_shards))
        by_shard = index._sharded(self._repeated(self.counts)).groupBy("shard")
        filters = by_shard.applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"])
        return replace(index, filters=store(filters, "filters"))

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the candidate repeated lines, i.e. those that match the cuckoo filters.

        The filters are broadcast if they are small enough. Otherwise the distinct line keys are
        shuffled to their shard's filter.
        """
        if fits_broadcast(self.filters):
            filters = {
                shard: CuckooFilter(content)
                for shard, content in self.filters.collect()
            }
            shared_filters = Shared(docs.sparkSession, filters)
            num_shards = self.rule.shards
            return _lines(
                docs,
                self.rule.min_length,
                lambda keys: _probe_shards(keys, shared_filters.value, num_shards),
            )
        lines = store(_lines(docs, self.rule.min_length), "lines")
        probe_keys = self._sharded(lines.select(_KEY_COLUMNS).distinct())
        by_shard = probe_keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        matched_keys = store(
            by_shard.applyInArrow(_probe_filter, "high long, low long"), "passed"
        )
        return look_up(lines, matched_keys, _KEY_COLUMNS, "document", "left_semi")


def _with_dropped_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Add the ``dropped`` column. If a shuffle is needed, a Bloom filter lets unaffected texts skip it."""
    if fits_broadcast(dropped_lines):
        return docs.join(broadcast(dropped_lines), "document", "left")
    key = xxhash64("document").alias("key")
    candidates, unchanged_parts = split_by_bloom_filter(
        docs.select("*", key), dropped_lines.select(key), "key"
    )
    annotated = candidates.join(dropped_lines, "document", "left")
    for part in unchanged_parts:
        annotated = annotated.unionByName(part, allowMissingColumns=True)
    return annotated


def _lines(
    docs: DataFrame, min_length: int, digest_filter: Callable | None = None
) -> DataFrame:
    """Return the index and digest of each line that meets ``min_length`` and passes ``digest_filter``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines_per_text = pc.split_pattern(batch["text"], "\n")
            normalized = pc.ascii_lower(
                pc.ascii_trim(lines_per_text.flatten(), WHITESPACE)
            )
            selected = np.flatnonzero(
                pc.utf8_length(normalized).to_numpy() >= min_length
            )
            line_bytes = (
                normalized.take(selected)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            digest_bytes = b"".join(map(xxhash.xxh3_128_digest, line_bytes))
            digests = np.frombuffer(digest_bytes, "<i8").reshape(-1, 2)
            if digest_filter:
                mask = digest_filter(digests)
                selected, digests = selected[mask], digests[mask]
            row_indices = pc.list_parent_indices(lines_per_text).to_numpy()[selected]
            line_numbers = (
                selected - lines_per_text.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            yield pa.record_batch(
                [
                    batch["document"].take(row_indices),
                    line_numbers,
                    digests[:, 0],
                    digests[:, 1],
                ],
                names=["document", "line", *_KEY_COLUMNS],
            )

    set_default_arrow_batch_size(docs.sparkSession)
    return select_keyed_text(docs).mapInArrow(hash_lines, _LINES_SCHEMA)


def _probe_shards(
    keys: np.ndarray, filters: dict[int, CuckooFilter], num_shards: int
) -> np.ndarray:
    shard_ids = keys[:, 0] % num_shards
    order = np.argsort(shard_ids)
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    mask = np.zeros(len(keys), bool)
    for shard, row_indices in zip(unique_shards.tolist(), np.split(order, starts[1:])):
        if shard in filters:
            mask[row_indices] = filters[shard].contains(keys[row_indices, 1])
    return mask


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(asked) or not len(stored):
        return asked.select(_KEY_COLUMNS)[:0]
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    return asked.select(_KEY_COLUMNS).filter(
        cuckoo_filter.contains(asked["low"].to_numpy())
    )


def _build_filter(lines: pa.Table) -> pa.Table:
    return _make_filter_row(
        lines, CuckooFilter.of(np.sort(lines["low"].to_numpy())).to_bytes()
    )


def _update_filter(crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply threshold crossings to a shard's filter. Return no row if none, null content on overflow."""
    if not len(crossings):
        return stored[:0]
    if not len(stored):
        return _build_filter(crossings)
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    keys = crossings["low"].to_numpy()
    is_insert = crossings["enters"].to_numpy()
    cuckoo_filter.remove(keys[~is_insert])
    all_inserted = cuckoo_filter.add(np.sort(keys[is_insert]))
    return _make_filter_row(
        crossings, cuckoo_filter.to_bytes() if all_inserted else None
    )


def _make_filter_row(lines: pa.Table, content: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": lines["shard"][:1], "content": pa.array([content], pa.binary())}
    )
