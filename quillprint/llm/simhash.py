"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from quillprint.llm.batches import (
    WHITESPACE,
    set_default_arrow_batch_size,
    expand_ranges,
    split_words,
    slice_by_bytes,
)
from quillprint.llm.documents import join_to_documents, select_keyed_text, document_key
from quillprint.llm.popcount_grid import find_hamming_components
from quillprint.operators.skew import first_per_group, salted_join
from quillprint.session import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_CHUNK = 2**18
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``document`` key and SimHash ``fingerprint`` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    lowercasing A-Z. A text shorter than ``shingle_words`` forms a single shingle, and a text with
    no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            hashes = [
                _compute_simhash(texts[chunk], shingle_words)
                for chunk in slice_by_bytes(texts)
            ]
            yield batch.select(["document"]).append_column(
                "fingerprint", np.concatenate(hashes)
            )

    set_default_arrow_batch_size(docs.sparkSession)
    schema = "document struct<doc_id: long, text_hash: long>, fingerprint long"
    return select_keyed_text(docs).mapInArrow(fingerprint_batches, schema)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns ``document``, ``fingerprint`` and the cluster's ``leader`` for each input row. The leader
    is the document with the smallest id, with null ids last and ties broken by text hash.
    Fingerprints are deduplicated before the search. All shingles are used, however long the text.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows
    share a cluster. Other columns are ignored. Empty input produces empty output.
    """
    fingerprinted = store(fingerprints(docs, shingle_words), "fingerprints")
    min_document = expr(
        "min(named_struct('unnamed', document.doc_id IS NULL, 'document', document))"
    )
    nodes = fingerprinted.groupBy(col("fingerprint").alias("node")).agg(
        min_document.alias("first")
    )
    nodes = store(nodes, "nodes")
    components = find_hamming_components(nodes.select("node"), max_distance)
    linked = store(nodes.join(components, "node"), "linked")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = salted_join(linked.drop("first"), leaders, ["component"], "node")
    clusters = nodes.join(node_leaders, "node", "left").selectExpr(
        "node AS fingerprint", "coalesce(leader, first).document AS leader"
    )
    clustered = salted_join(
        fingerprinted, store(clusters, "groups"), ["fingerprint"], "document"
    )
    return clustered.select("document", "fingerprint", "leader")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster: the leader, with all its columns."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    doc_counts = clusters.groupBy(
        "document", expr("document = leader AS leads")
    ).count()
    duplicates = store(doc_counts.filter("NOT leads OR count > 1"), "surplus")
    unique_docs = join_to_documents(docs, duplicates.select("document"), "left_anti")
    duplicated_leaders = duplicates.filter("leads").select("document")
    if duplicated_leaders.isEmpty():
        return unique_docs
    leader_rows = join_to_documents(docs, duplicated_leaders, "left_semi").select(
        expr(document_key()).alias("document"), struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_group(leader_rows, ["document"], "to_json(row)").select("row.*")
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    content, starts, text_offsets = split_words(texts, WHITESPACE.encode())
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices, word_indices = expand_ranges(text_offsets[:-1], shingle_counts)
    ends = (
        starts[np.minimum(word_indices + shingle_words, text_offsets[text_indices + 1])]
        - 1
    )
    starts = starts[word_indices]
    buffer = content.tobytes()
    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(word_indices), _SHINGLES_PER_CHUNK):
        chunk = slice(offset, offset + _SHINGLES_PER_CHUNK)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [digest(buffer[start:end], _SEED) for start, end in bounds], "<u8"
        )
        # Deriving bit counts from a histogram of byte values is much faster than counting bits.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                text_indices[chunk] * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1).view("<i8").ravel()
