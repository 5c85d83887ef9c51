"""A distributed positional inverted index, with exact phrase and proximity search.

The index is partitioned by document: a segment covers a few megabytes of complete texts and has
one posting list per term. Building it needs no shuffle, and neither frequent words nor heavily
duplicated texts cause oversized posting lists or skewed tasks. A search joins the posting lists to
the query terms. Each segment starts from the rarest term of a phrase and intersects its positions,
shifted by the term's offset in the phrase, with those of the other terms in ascending frequency.

A small set of query items is broadcast and segments are searched map-side; only the few segments
that span two file splits are shuffled. A large set stays in a table and is joined to the relevant
posting lists in blocks of bounded size, so the index is still read only once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint.errors import InputError
from quillprint.llm.batches import (
    Shared,
    lengths_to_offsets,
    set_default_arrow_batch_size,
    expand_ranges,
    runs,
    split_words,
    slice_by_bytes,
)
from quillprint.llm.documents import TEXT, select_keyed_text
from quillprint.operators.skew import narrowed
from quillprint.session import store

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

# Target number of segments and of query blocks handled by each join task.
_SEGMENTS_PER_TASK, _BLOCKS_PER_TASK = 8, 8
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DOCUMENT = "struct<doc_id: long, text_hash: long>"
# Each segment starts with a header row (the empty term) holding its documents and, in `positions`,
# their start offsets. It ends with a row for this sentinel term, which can never be a word.
_END = " "
_POSTINGS = (
    f"segment long, term string, positions array<int>, documents array<{_DOCUMENT}>"
)
_PASSAGES = f"document {_DOCUMENT}, item_id string, start long, end long"


class _EncodedPhrases(NamedTuple):
    """Phrases as rows of indices into ``terms``, padded with -1, and each phrase's source item."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


@dataclass(frozen=True)
class PositionalIndex:
    """The persisted posting lists of a corpus, reusable across searches.

    A task can detect that it holds a complete segment only if the rows are ``in_file_order``.
    """

    postings: DataFrame
    in_file_order: bool = False

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index all rows and write them to the new directory ``path``. Null texts have no words."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for row_slice in slice_by_bytes(
                    batch["text"], segment_bytes, row_bytes=16
                ):
                    yield from _build_inverted_index(
                        batch[row_slice], next(segment_ids)
                    )

        set_default_arrow_batch_size(docs.sparkSession)
        postings = select_keyed_text(docs).mapInArrow(build_segments, _POSTINGS)
        # These options make Parquet delta-encode the ascending positions.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        postings.write.options(**write_options).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS).parquet(path), in_file_order=True)

    def documents(self) -> DataFrame:
        """Return the ``document`` key and ``n_words`` of every indexed row."""
        return self.postings.where("term = ''").selectExpr(
            """inline(transform(documents, (document, at) -> named_struct(
                'document', document, 'n_words', CAST(positions[at + 1] - positions[at] AS long))))
            """
        )

    def search(self, items: DataFrame, window: int, slack: int = 0) -> DataFrame:
        """Find every ``window``-word n-gram of the items' ``text``; shorter items match in full.

        A match may contain up to ``slack`` intervening words in total. Returns ``document``,
        ``item_id`` as a string, and the word offsets ``start`` and ``end`` (exclusive) of each
        passage. Overlapping matches are merged into passages, which may still overlap each other.
        """
        if window < 1 or slack < 0:
            raise InputError(
                "A search needs a window of at least 1 and a slack of at least 0."
            )
        texts = items.selectExpr(
            "CAST(item_id AS string) AS item_id", f"{TEXT} AS text"
        )
        n_bytes = texts.selectExpr(
            "sum(octet_length(concat_ws('', item_id, text)) + 8)"
        ).first()[0]
        if (n_bytes or 0) <= QUERY_BLOCK_BYTES:
            return self._search_in_place(
                _phrases(texts.distinct().toArrow(), window), slack
            )
        n_item_buckets = n_bytes // (QUERY_BLOCK_BYTES * _BLOCKS_PER_TASK) + 1
        return self._search_by_join(
            store(texts.distinct(), "items"), n_item_buckets, window, slack
        )

    def _search_by_join(
        self, items: DataFrame, n_item_buckets: int, window: int, slack: int
    ) -> DataFrame:
        """Cogroup and search each pair of segment bucket (``team``) and item bucket (``share``)."""

        def extract_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms, _, _ = _encode_terms(batch["text"])
                yield pa.record_batch(
                    {"term": pa.concat_arrays([terms, pa.array([""])])}
                )

        def search_cogroup(posting_lists: pa.Table, bucket_items: pa.Table) -> pa.Table:
            segments = list(
                _group_by_segment(posting_lists.sort_by("segment").to_batches())
            )
            results = []
            for block in slice_by_bytes(
                bucket_items["text"], QUERY_BLOCK_BYTES, row_bytes=8
            ):
                phrases = _phrases(bucket_items[block], window)
                for rows in segments:
                    results += _align_to_schema(
                        _search_segment(rows, phrases, slack), schema
                    )
            return pa.Table.from_batches(results, schema)

        schema = to_arrow_schema(StructType.fromDDL(_PASSAGES))
        join_key = xxhash64("term").alias("key")
        query_keys = store(
            items.mapInArrow(extract_terms, "term string").select(join_key).distinct(),
            "terms",
        )
        n_segments = self.postings.where("term = ''").count()
        parallelism = items.sparkSession.sparkContext.defaultParallelism
        n_segment_buckets = (
            max(n_segments // _SEGMENTS_PER_TASK, min(n_segments, parallelism)) + 1
        )
        replicated_postings = narrowed(
            _fill_null_lists(self.postings).select("*", join_key), query_keys, "key"
        ).selectExpr(
            "* EXCEPT (key)",
            f"pmod(hash(segment), {n_segment_buckets}) AS team",
            f"explode(sequence(0, {n_item_buckets - 1})) AS share",
        )
        replicated_items = items.repartition("text").selectExpr(
            "*",
            f"explode(sequence(0, {n_segment_buckets - 1})) AS team",
            f"pmod(hash(item_id, text), {n_item_buckets}) AS share",
        )
        cogrouped = replicated_postings.groupBy("team", "share").cogroup(
            replicated_items.groupBy("team", "share")
        )
        return store(cogrouped.applyInArrow(search_cogroup, _PASSAGES), "found")

    def _search_in_place(self, phrases: _EncodedPhrases, slack: int) -> DataFrame:
        spark = self.postings.sparkSession
        in_file_order = self.in_file_order
        shared_phrases = Shared(spark, phrases)
        terms = spark.createDataFrame(
            pa.table({"term": ["", _END, *phrases.terms.to_pylist()]})
        )
        combined_schema = StructType.fromDDL(f"{_PASSAGES}, {_POSTINGS}")
        arrow_schema = to_arrow_schema(combined_schema)

        def search_segment(rows: pa.Table) -> pa.Table:
            return _search_segment(rows, shared_phrases.value, slack)

        def search_complete_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_by_segment(batches):
                boundary_terms = rows["term"][0].as_py(), rows["term"][-1].as_py()
                is_complete = in_file_order and boundary_terms == ("", _END)
                yield from _align_to_schema(
                    search_segment(rows) if is_complete else rows, arrow_schema
                )

        query_postings = _fill_null_lists(self.postings).join(
            broadcast(terms), "term", "left_semi"
        )
        results = store(
            query_postings.mapInArrow(search_complete_segments, combined_schema),
            "found",
        )
        passages = results.where("segment IS NULL").select(
            "document", "item_id", "start", "end"
        )
        partial_segments = results.where("term IS NOT NULL").drop(*passages.columns)
        if not partial_segments.isEmpty():
            remaining_passages = partial_segments.groupBy("segment").applyInArrow(
                search_segment, _PASSAGES
            )
            passages = passages.unionByName(store(remaining_passages, "found"))
        shared_phrases.broadcast.destroy()
        return passages


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, each word's index into them, and each text's first word offset."""
    content, word_offsets, text_offsets = split_words(texts, _SEPARATORS)
    buffers = pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(content)
    encoded = pa.StringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()
    return (
        pc.ascii_rtrim(encoded.dictionary, " "),
        encoded.indices.to_numpy(),
        text_offsets,
    )


def _build_inverted_index(
    docs: pa.RecordBatch, segment_id: int
) -> Iterator[pa.RecordBatch]:
    def make_batch(
        terms: pa.Array, positions: pa.Array, documents: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(terms), segment_id, np.int64),
            terms,
            positions,
            documents,
        ]
        return pa.record_batch(
            columns, names=["segment", "term", "positions", "documents"]
        )

    terms, term_ids, doc_offsets = _encode_terms(docs["text"])
    documents = pa.ListArray.from_arrays([0, len(docs)], docs["document"])
    yield make_batch(
        pa.array([""]), pa.array([doc_offsets], pa.list_(pa.int32())), documents
    )
    sorted_keys = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    positions = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(term_ids)), sorted_keys.astype(np.int32)
    )
    yield make_batch(terms, positions, pa.nulls(len(terms), documents.type))
    yield make_batch(
        pa.array([_END]), pa.array([[]], positions.type), pa.nulls(1, documents.type)
    )


def _phrases(items: pa.Table, window: int) -> _EncodedPhrases:
    terms, term_ids, item_offsets = _encode_terms(items["text"].combine_chunks())
    lengths = np.diff(item_offsets)
    item_indices, starts = expand_ranges(
        item_offsets[:-1], np.maximum(lengths - window + 1, lengths > 0)
    )
    padded = np.append(term_ids, np.full(window, -1, term_ids.dtype))
    phrases = np.lib.stride_tricks.sliding_window_view(padded, window)[starts]
    phrases[np.arange(window) >= lengths[item_indices, None]] = -1
    return _EncodedPhrases(
        terms, phrases, item_indices, items["item_id"].combine_chunks()
    )


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with the same segment id."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["segment"].to_numpy(), prepend=-1)
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*boundaries, len(batch)])
            )

    for _, group in groupby(
        split_batches(), key=lambda batch: batch["segment"][0].as_py()
    ):
        yield pa.Table.from_batches(group)


def _fill_null_lists(postings: DataFrame) -> DataFrame:
    """Replace null ``documents`` with empty arrays; long null runs convert slowly to Python."""
    return postings.withColumn("documents", expr("coalesce(documents, array())"))


def _align_to_schema(rows: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Project the rows onto ``schema``, filling missing columns with nulls."""
    columns = [
        (
            rows[field.name]
            if field.name in rows.column_names
            else pa.nulls(len(rows), field.type)
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches()


def _search_segment(rows: pa.Table, phrases: _EncodedPhrases, slack: int) -> pa.Table:
    header = rows.filter(pc.field("term") == "")
    doc_offsets = pc.list_flatten(header["positions"]).to_numpy()
    encoded = {
        "term": pc.index_in(rows["term"], phrases.terms),
        "positions": rows["positions"],
    }
    term_rows = pa.table(encoded).drop_null().sort_by("term")
    frequencies = np.zeros(len(phrases.terms), np.int64)
    frequencies[term_rows["term"].to_numpy()] = pc.list_value_length(
        term_rows["positions"]
    ).to_numpy()
    postings = _PostingLists(
        frequencies, pc.list_flatten(term_rows["positions"]).to_numpy()
    )

    # Pack the item index into the high 32 bits so that passages of different items never merge.
    starts = ends = np.zeros(0, np.int64)
    for phrase, start, end in postings.matches(phrases.words, slack):
        within_doc = (
            end <= doc_offsets[np.searchsorted(doc_offsets, start, side="right")]
        )
        item_bits = phrases.items[phrase[within_doc]] << 32
        starts, ends = _merge_overlapping_spans(
            np.append(starts, item_bits | start[within_doc]),
            np.append(ends, item_bits | end[within_doc]),
        )
    item_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    return pa.table(
        {
            "document": pc.list_flatten(header["documents"]).take(doc_indices),
            "item_id": phrases.item_ids.take(item_indices),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
        }
    )


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = starts >= np.append(0, ends)[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


class _PostingLists:
    """A segment's posting lists as one sorted array of ``term_id << 32 | position`` keys."""

    _CANDIDATES_AT_ONCE = 2**19

    def __init__(self, frequencies: np.ndarray, positions: np.ndarray):
        self._frequencies = frequencies
        self._firsts = lengths_to_offsets(frequencies)
        self._positions = positions
        term_ids = np.repeat(np.arange(len(frequencies)), frequencies)
        self._keys = np.append(term_ids << 32 | positions, len(frequencies) << 32)

    def matches(
        self, phrases: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index, start and end of all matches, in batches of bounded size."""
        frequencies = np.append(self._frequencies, 2**31 - 1).astype(np.int32)[phrases]
        min_frequencies = frequencies.min(axis=1)
        candidates = np.flatnonzero(min_frequencies)
        costs = (
            min_frequencies[candidates].astype(np.int64) * (slack + 1)
            + phrases.shape[1]
        )
        for batch_slice in runs(costs, self._CANDIDATES_AT_ONCE):
            batch = candidates[batch_slice]
            words = phrases[batch]
            rarity_order = np.argsort(frequencies[batch], axis=1)
            phrase, start = self._intersect(words, rarity_order, slack)
            phrase, start, end = self._in_order(words, phrase, start, slack)
            yield batch[phrase], start, end

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after its position, or at least 2^32 if none."""
        base = term_ids.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def _intersect(
        self, words: np.ndarray, rarity_order: np.ndarray, slack: int
    ) -> tuple:
        """Find the starts for which every word of a phrase is within ``slack`` of its offset."""
        anchors = words[np.arange(len(words)), rarity_order[:, 0]]
        phrase, entries = expand_ranges(
            self._firsts[anchors], self._frequencies[anchors]
        )
        starts = (self._positions[entries] - rarity_order[phrase, 0])[
            :, None
        ] - np.arange(slack + 1)
        candidates = (phrase[:, None] << 32 | starts)[starts >= 0]
        phrase = candidates >> 32
        start = candidates & 0xFFFFFFFF
        for offsets in rarity_order.T[1:]:
            term = words[phrase, offsets[phrase]]
            expected_pos = start + offsets[phrase]
            within_slack = (term < 0) | (
                self._next(term, expected_pos) <= expected_pos + slack
            )
            phrase = phrase[within_slack]
            start = start[within_slack]
        return phrase, start

    def _in_order(
        self, words: np.ndarray, phrase: np.ndarray, start: np.ndarray, slack: int
    ):
        """Keep candidates whose words occur in order beginning at ``start``, and add their ends."""
        end = start
        for offset in range(words.shape[1]):
            term = words[phrase, offset]
            end = np.where(term < 0, end, self._next(term, end) + 1)
            within_slack = end - start <= offset + 1 + (slack if offset else 0)
            phrase = phrase[within_slack]
            start = start[within_slack]
            end = end[within_slack]
        return phrase, start, end
