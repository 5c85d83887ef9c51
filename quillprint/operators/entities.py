"""Named entity matching against a gazetteer of tokenised phrases."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quillprint.functions import let, named_columns, quoted
from quillprint.operators.skew import fits_broadcast, look_up, bloom_prefilter

# A gazetteer within both limits is inlined into the query plan; a larger one is joined.
INLINE_PHRASES = 4000
INLINE_PHRASE_BYTES = 4000

_OPENER_BUCKETS = 2**19
_NO_SPANS = "CAST(array() AS array<struct<start_idx: int, end_idx: int>>)"


class Gazetteer:
    """Finds the phrases of a ``(phrase array<string>)`` table in tokenised posts."""

    def __init__(self, phrases: DataFrame):
        # Tokens never contain spaces, so phrases can safely be compared as space-joined strings.
        self._phrases = phrases.filter(
            "size(phrase) > 0 AND forall(phrase, token -> token != '' AND NOT contains(token, ' '))"
        ).selectExpr("array_join(phrase, ' ') AS name", "size(phrase) AS width")

    def with_spans(self, posts: DataFrame) -> DataFrame:
        """Add ``spans`` to posts with ``post_id`` and ``tokens``.

        A span is an inclusive ``(start_idx, end_idx)`` struct. Overlapping matches are merged
        into one span; adjacent matches remain separate.
        """
        if self._inline_matches is not None:
            return posts.withColumn(
                "spans", expr(_merge_matches_expr(self._inline_matches))
            )
        if fits_broadcast(self._phrases):
            matched_df = self._with_joined_matches(posts)
        else:
            matched_df = self._with_sifted_matches(posts)
        return matched_df.selectExpr(
            *posts.columns, f"{_merge_matches_expr('matches')} AS spans"
        )

    def occurrences(self, posts: DataFrame, *kept: str) -> DataFrame:
        """Return one row per match, including nested matches.

        Rows have the ``kept`` columns, which must include ``post_id``, plus ``name`` and ``width``.
        """
        ngrams = (
            posts.selectExpr(*kept, "tokens", "posexplode(tokens) AS (_idx, _token)")
            .join(self._openers(), expr(f"{_token_bucket_expr('_token')} = _opener"))
            .selectExpr("*", "explode(_widths) AS width")
            .selectExpr(
                *kept,
                "width",
                "array_join(slice(tokens, _idx + 1, width), ' ') AS name",
            )
        )
        return look_up(ngrams, self._phrases, ["name", "width"], "post_id", "left_semi")

    def _openers(self) -> DataFrame:
        """Return phrase lengths by first-token hash bucket; bucketing bounds the broadcast size."""
        buckets = self._phrases.groupBy(
            *named_columns(_opener=_token_bucket_expr("split_part(name, ' ', 1)"))
        )
        return broadcast(buckets.agg(*named_columns(_widths="collect_set(width)")))

    @cached_property
    def _inline_matches(self) -> str | None:
        """SQL for the longest match at each token, or None if the gazetteer is too large to inline.

        The expression uses hash set lookups and needs no shuffle.
        """
        rows = self._phrases.selectExpr(
            f"if(octet_length(name) <= {INLINE_PHRASE_BYTES}, name, NULL)", "width"
        ).take(INLINE_PHRASES + 1)
        if len(rows) > INLINE_PHRASES or any(name is None for name, _ in rows):
            return None
        if not rows:
            return _NO_SPANS
        names_by_width = defaultdict(set)
        for name, width in rows:
            names_by_width[width].add(name)
        when_clauses = " ".join(
            f"WHEN {_matches_phrase_expr(names, width)} THEN {_span('idx', width)}"
            for width, names in sorted(names_by_width.items(), reverse=True)
        )
        first_token_condition = _matches_first_token_expr(name for name, _ in rows)
        return f"""array_compact(transform(tokens, (token, idx) ->
            if({first_token_condition}, CASE {when_clauses} END, NULL)))"""

    def _with_joined_matches(self, posts: DataFrame) -> DataFrame:
        """Add ``matches`` by joining on the n-grams that start with a phrase's first token.

        Each post is exploded into its tokens plus a trailing sentinel row, then re-aggregated. The
        gazetteer is broadcast, so no shuffle is needed for posts partitioned by post or author.
        """
        keys = [name for name in ("post_id", "user_id") if name in posts.columns]
        non_key_cols = [name for name in posts.columns if name not in keys]
        ngrams = (
            posts.selectExpr(
                "*", "posexplode(array_append(tokens, NULL)) AS (_idx, _token)"
            )
            .withColumn(
                "_opener",
                expr(f"if(_token IS NULL, NULL, {_token_bucket_expr('_token')})"),
            )
            .join(self._openers(), "_opener", "left")
            .filter("_token IS NULL OR _widths IS NOT NULL")
            .selectExpr("*", "explode_outer(_widths) AS _width")
            .selectExpr(
                *keys,
                *(
                    f"if(_token IS NULL, {name}, NULL) AS {name}"
                    for name in non_key_cols
                ),
                "_idx",
                "_width",
                "array_join(slice(tokens, _idx + 1, _width), ' ') AS _name",
            )
        )
        phrase_lookup = self._phrases.selectExpr(
            "name AS _name", "width AS _width", "true AS _is_known"
        )
        matches_expr = (
            f"sort_array(collect_list(if(_is_known, {_span('_idx', '_width')}, NULL)))"
        )
        return (
            ngrams.join(broadcast(phrase_lookup), ["_name", "_width"], "left")
            .filter("_width IS NULL OR _is_known")
            .groupBy(keys)
            .agg(
                *named_columns(
                    **{name: f"any_value({name}, true)" for name in non_key_cols},
                    matches=matches_expr,
                )
            )
        )

    def _with_sifted_matches(self, posts: DataFrame) -> DataFrame:
        """Add ``matches`` for a gazetteer that is too large to broadcast; scans posts twice.

        In such a gazetteer nearly every token starts phrases of many lengths. A Bloom filter drops
        non-matching n-grams, so few besides the true matches are shuffled and compared. Adaptive
        query execution splits the skewed partition of a phrase that occurs in most posts.
        """
        keys = [name for name in ("post_id", "user_id") if name in posts.columns]
        ngram_expr = "slice(tokens, _idx + 1, width)"
        ngrams = (
            posts.selectExpr(
                *keys, "tokens", "posexplode_outer(tokens) AS (_idx, _token)"
            )
            .join(self._openers(), expr(f"{_token_bucket_expr('_token')} = _opener"))
            .selectExpr("*", "explode(_widths) AS width")
            .filter("(_idx + width <= size(tokens)) IS TRUE")
            # Without explode, the hash would be recomputed for each word of the Bloom filter.
            .selectExpr("*", f"explode(array(xxhash64({ngram_expr}))) AS _hash")
        )
        phrase_hashes = self._phrases.selectExpr("xxhash64(split(name, ' ')) AS _hash")
        matches_by_post = (
            bloom_prefilter(ngrams, phrase_hashes, "_hash")
            .selectExpr(
                *keys,
                "_idx",
                "width",
                f"explode(array(array_join({ngram_expr}, ' '))) AS name",
            )
            .join(self._phrases, ["name", "width"], "left_semi")
            .groupBy(*named_columns(**{f"_{key}": key for key in keys}))
            .agg(
                *named_columns(
                    matches=f"sort_array(collect_list({_span('_idx', 'width')}))"
                )
            )
        )
        join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
        joined_df = posts.join(matches_by_post, join_condition, "left")
        return joined_df.withColumn("matches", expr(f"coalesce(matches, {_NO_SPANS})"))


def _token_bucket_expr(token: str) -> str:
    return f"pmod(xxhash64({token}), {_OPENER_BUCKETS})"


def _span(start: str, width: int | str) -> str:
    return f"named_struct('start_idx', {start}, 'end_idx', {start} + {width} - 1)"


def _merge_matches_expr(matches: str) -> str:
    """Build SQL that merges overlapping matches, which must be sorted by start, into spans.

    Once the end indices are also sorted, a span ends wherever the n-th end precedes the next start.
    """
    starts_expr = "filter(hits.start_idx, (start, n) -> n = 0 OR start > ends[n - 1])"
    ends_expr = (
        "filter(ends, (stop, n) -> n + 1 = size(hits) OR stop < hits[n + 1].start_idx)"
    )
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (start_idx, end_idx) -> struct(start_idx, end_idx))"
    merged_expr = let("ends", "sort_array(hits.end_idx)", spans_expr)
    return let("hits", matches, f"if(size(hits) < 2, hits, {merged_expr})")


def _matches_phrase_expr(names: set[str], width: int) -> str:
    if width == 1:
        return _matches_first_token_expr(names)
    ngram_expr = f"array_join(slice(tokens, idx + 1, {width}), ' ')"
    return (
        f"{_matches_first_token_expr(names)} AND {ngram_expr} IN {_sql_in_list(names)}"
    )


def _matches_first_token_expr(names: Iterable[str]) -> str:
    return f"token IN {_sql_in_list(name.partition(' ')[0] for name in names)}"


def _sql_in_list(values: Iterable[str]) -> str:
    return f"({', '.join(map(quoted, sorted(set(values))))})"
