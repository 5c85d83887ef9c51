"""Level-wise mining of maximal frequent phrases of any length.

A phrase is *frequent* if it occurs in enough distinct texts, and *maximal* if no longer frequent
phrase contains it. Each level counts only at positions where the previous level found a frequent
phrase, and doubles the maximum length, so a phrase of n tokens takes about log n levels.

A phrase that is always preceded by the same token is not extended, since no phrase that starts with
it can be maximal (the backward pruning of Wang and Han). A long passage is therefore extended only
from its first token. The cost is quadratic in length only for a repeating token sequence that many
distinct texts share.

Each level shuffles one token window per start position, bucketed by its leading tokens, and counts
the phrases of all the level's lengths exactly within each bucket. Hashes are used only to assign
buckets and prune start positions.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.learning import windows
from quillprint.operators.annotators import with_tokens
from quillprint.operators.entities import Gazetteer
from quillprint.session import store

MIN_TEXTS = 5
# Target number of tokens across all windows in one bucket.
BUCKET_TOKENS = 2_000_000
# Maximum Bloom filter size in 64-bit words (64 MB). Saturation costs time but not correctness.
FILTER_WORDS = 2**23

# Join key: the phrase itself if short, otherwise its MD5 hash prefixed with a space. No phrase
# starts with a space, so the two forms cannot collide.
_KEY = "if(octet_length(phrase) <= 32, phrase, concat(' ', md5(phrase)))"
_KEYS_PER_WORD, _SPARE_WORDS = 4, 1024
# Persist start positions only from this phrase length on. Most texts contain a shorter frequent
# phrase, so persisting earlier would save nothing.
_STORED_FROM = 8


def mine_maximal_phrases(posts: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Return each maximal frequent ``phrase`` with its ``n_tokens``, ``n_texts`` and ``n_posts``.

    Tokens are compared exactly and joined by single spaces. Posts with identical tokens are
    deduplicated into one text, so neither duplicate posts nor repeats within a text make a phrase
    frequent. A null text has no tokens.
    """
    if min_texts < 2:
        raise InputError("A frequent phrase must occur in at least two texts.")
    joined = with_tokens(posts).select(
        *named_columns(text="array_join(tokens, ' ')", size="size(tokens)")
    )
    # Filter on an aggregate so that Spark cannot push the predicate down and tokenise twice.
    texts = joined.groupBy("text").agg(
        *named_columns(copies="count(*)", size="max(size)")
    )
    texts = store(texts.where("size > 0"), "texts", "zstd")
    candidates = reduce(DataFrame.union, _count_ngrams_by_level(texts, min_texts))
    suffixes = (
        candidates.where("n_tokens > 1")
        .selectExpr("phrase", "explode(sequence(1, n_tokens - 1)) AS kept")
        .selectExpr("substring_index(phrase, ' ', -kept) AS phrase")
    )
    subphrases = suffixes.union(candidates.where("n_tokens IS NULL").select("phrase"))
    return (
        candidates.where("n_tokens IS NOT NULL")
        .join(
            subphrases.selectExpr(f"{_KEY} AS key").distinct(),
            expr(f"{_KEY} = key"),
            "left_anti",
        )
        .drop("digest")
    )


def compute_phrase_coverage(posts: DataFrame, phrases: Gazetteer) -> DataFrame:
    """Return ``n_tokens``, ``n_in_phrases`` and their ratio, ``share``, for each ``user_id``.

    The ``share`` is 0 for a user with no tokens.
    """
    covered_tokens = "aggregate(spans, 0L, (total, span) -> total + span.end_idx - span.start_idx + 1)"
    tokenised = with_tokens(posts).selectExpr(
        "post_id", "user_id", "tokens", "size(tokens) AS size"
    )
    return (
        phrases.with_spans(tokenised)
        .groupBy("user_id")
        .agg(
            *named_columns(n_tokens="sum(size)", n_in_phrases=f"sum({covered_tokens})")
        )
        .selectExpr("*", "n_in_phrases / greatest(n_tokens, 1) AS share")
    )


def _count_ngrams_by_level(texts: DataFrame, min_texts: int) -> Iterator[DataFrame]:
    """Yield the ``windows.tally`` output for phrase lengths 1, 2, 3 to 4, 5 to 8 and so on."""
    stored_positions = positions = texts.selectExpr(
        "text", "copies", "sequence(1, size) AS starts"
    )
    ((n_positions,),) = texts.selectExpr("coalesce(sum(size), 0)").collect()
    lengths = range(1, 2)
    hot_digests = []
    filters = {}
    while True:
        level_counts = store(
            _count(positions, n_positions, lengths, hot_digests, min_texts), "level"
        )
        yield level_counts
        max_length = lengths[-1]
        extendable = level_counts.where(f"n_tokens = {max_length}")
        n_extendable, n_positions, hot_digests = extendable.selectExpr(
            "count(*)",
            "sum(n_texts)",
            f"collect_list(if(n_texts * {2 * max_length} > {BUCKET_TOKENS}, digest, NULL))",
        ).first()
        if not n_extendable:
            return
        filters = filters | {max_length: _build_bloom_filter(extendable, n_extendable)}
        positions = _filter_start_positions(filters, stored_positions)
        lengths = range(max_length + 1, 2 * max_length + 1)
        if max_length >= _STORED_FROM:
            stored_positions = positions = store(positions, "places")
            filters = {}


def _count(
    places: DataFrame,
    n_places: int,
    lengths: range,
    crowded: Sequence[int],
    min_texts: int,
) -> DataFrame:
    """Count the phrases of the given ``lengths`` that begin at each text's ``starts``.

    ``crowded`` holds the digests of hot prefixes, whose windows would overflow a single bucket.
    """
    cores = places.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(cores, math.ceil(n_places * lengths[-1] / BUCKET_TOKENS))
    blocks = places.mapInArrow(
        lambda batches: windows.pack(batches, lengths, crowded, n_buckets),
        "bucket bigint, block binary",
    )
    return (
        blocks.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: windows.tally(bucket, min_texts),
            from_arrow_schema(windows.TALLIES),
        )
    )


def _filter_start_positions(
    filters: dict[int, Broadcast], places: DataFrame
) -> DataFrame:
    """Keep only the ``starts`` that pass the Bloom filter for every phrase length."""

    def filter_batches(batches):
        bloom_filters = {
            length: broadcast.value for length, broadcast in filters.items()
        }
        return (windows.sift(batch, bloom_filters) for batch in batches)

    return places.mapInArrow(
        filter_batches, "text string, copies bigint, starts array<int>"
    )


def _build_bloom_filter(phrases: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of each phrase's ``digest``, sized for ``count`` keys."""
    words = np.zeros(
        min(count // _KEYS_PER_WORD + _SPARE_WORDS, FILTER_WORDS), np.int64
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(digest >> {shift} & 63))" for shift in windows.BIT_SHIFTS
    )
    by_word = phrases.groupBy(
        *named_columns(word=f"(digest >> {windows.WORD_SHIFT}) % {len(words)}")
    )
    word_masks = by_word.agg(*named_columns(bits=f"bit_or({bit_mask})")).toArrow()
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(words)
