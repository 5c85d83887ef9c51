"""Engagement and linguistic features aggregated over groups of posts.

Every feature is a total divided by the number of posts, regardless of what its name suggests:
``word_length`` is letters per post, and ``vocab_size`` is distinct lemmas per post.

All features are computed in a single pass. Each post is exploded into a header row with its
post-level counts and one row per token. These rows are aggregated per distinct lemma and then
summed. Both steps use partial aggregation before any shuffle, so they tolerate skew by author;
posts already partitioned by author are not shuffled at all. A task holds the aggregation state of
all its authors, so inputs with many timelines should go through ``repartition_by_author`` first,
as those of a ``Corpus`` do.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

from quillprint.columns import FEATURES, LINGUISTIC_FEATURES, POST_FEATURES
from quillprint.functions import named_columns
from quillprint.functions.numbers import round_half_even
from quillprint.functions.text import is_word, sentence_ends, text_length, token_kind
from quillprint.operators.annotators import Annotator, with_tokens
from quillprint.operators.skew import look_up
from quillprint.operators.timelines import repartition_by_author
from quillprint.session import materialize

POSTS_PER_PART = 4096
VIEWS_PER_PASS = 62

# The post column that each engagement feature averages.
_ENGAGEMENT_COLUMNS = {
    "hashtags": "hashtags_count",
    "mentions": "mentions_count",
    "favs": "fav_count",
    "rts": "rt_count",
    "media_ll": "has_media",
    "url_ll": "has_url",
    "reply_ll": "is_reply",
}
# The token kind that each of these features counts.
_TOKEN_KIND_BY_FEATURE = {
    "question_marks": "question",
    "exclamation_marks": "exclamation",
    "numbers": "number",
    "emoticons": "emoticon",
    "special_characters": "special",
}
_LETTER_COUNT_EXPR = "sum(if(kind = 'alpha', length(form), 0))"
_ADJECTIVE_COUNT_EXPR = "count_if(kind = 'alpha' AND pos = 'ADJ')"
_TOKEN_COUNT_AGGS = {
    "uses": "count(*)",
    "letters": _LETTER_COUNT_EXPR,
    "adjective_uses": _ADJECTIVE_COUNT_EXPR,
}
_POST_COUNT_EXPR = "sum(if(post IS NULL, 0, uses))"
_TOTAL_AGGS = {
    **{
        feature: f"sum(uses * double(post.{column}))"
        for feature, column in _ENGAGEMENT_COLUMNS.items()
    },
    **{
        feature: f"sum(if(kind = '{kind}', uses, 0))"
        for feature, kind in _TOKEN_KIND_BY_FEATURE.items()
    },
    "tokens_count": "sum(uses * post.n_tokens)",
    "word_length": "sum(letters)",
    "sent_length": "sum(uses * post.n_tokens / greatest(post.n_sentences, 1))",
    "vocab_size": "count(lemma)",
    "tweet_length": "sum(uses * post.n_chars)",
    "named_entities": "sum(uses * post.n_entities)",
    "adjectives": "sum(adjective_uses)",
}


def engagement_features(posts: DataFrame) -> DataFrame:
    """Compute ``n_posts`` and the seven engagement features per ``user_id``; reads no text."""
    mean_aggs = {
        feature: f"avg(double({column}))"
        for feature, column in _ENGAGEMENT_COLUMNS.items()
    }
    return posts.groupBy("user_id").agg(*named_columns(n_posts="count(*)", **mean_aggs))


def compute_post_features(
    posts: DataFrame,
    annotator: Annotator,
    features: Sequence[str] = POST_FEATURES,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute ``n_posts`` and the selected features, unrounded, grouped by ``keys``."""
    engagement_cols = [
        column for feature, column in _ENGAGEMENT_COLUMNS.items() if feature in features
    ]
    mean_aggs = {
        feature: f"{_TOTAL_AGGS[feature]} / {_POST_COUNT_EXPR}" for feature in features
    }
    token_counts = _aggregate_token_counts(posts, annotator, keys, engagement_cols)
    return token_counts.groupBy(*keys).agg(
        *named_columns(n_posts=_POST_COUNT_EXPR, **mean_aggs)
    )


def compute_full_history_features(
    posts: DataFrame, annotator: Annotator, activity: DataFrame
) -> DataFrame:
    """Like ``compute_post_features``, for any number of posts per author and any partitioning.

    Posts are shuffled by author before being exploded into tokens. Authors with many rows in
    ``activity``, a cheap proxy for the posts, are salted into parts. Only those parts' distinct
    lemmas are shuffled again, to deduplicate them across parts.
    """
    salted_df = split_skewed_authors(posts, activity).repartition("user_id", "part")
    partitioned_df = repartition_by_author(salted_df, activity.count(), "part")
    sum_aggs = {name: f"sum({name})" for name in ("n_posts", *POST_FEATURES)}
    mean_aggs = {name: f"sum({name}) / sum(n_posts)" for name in POST_FEATURES}
    return (
        _aggregate_token_counts(
            partitioned_df,
            annotator,
            ("user_id", "part"),
            list(_ENGAGEMENT_COLUMNS.values()),
        )
        .groupBy(
            "user_id", "part", *named_columns(shared="if(part IS NULL, NULL, lemma)")
        )
        .agg(*named_columns(n_posts=_POST_COUNT_EXPR, **_TOTAL_AGGS))
        .groupBy("user_id", "shared")
        .agg(*named_columns(**sum_aggs | {"vocab_size": "max(vocab_size)"}))
        .groupBy("user_id")
        .agg(*named_columns(n_posts="sum(n_posts)", **mean_aggs))
    )


def split_skewed_authors(posts: DataFrame, activity: DataFrame) -> DataFrame:
    """Add a ``part`` salt column for authors with many rows in ``activity``; null for other authors.

    Each post with a null ``user_id`` gets its own part.
    """
    part_counts = activity.groupBy("user_id").agg(
        *named_columns(parts=f"ceil(count(*) / {POSTS_PER_PART})")
    )
    salt_expr = "if(user_id IS NULL, post_id, pmod(xxhash64(post_id), parts))"
    joined_df = look_up(
        posts,
        materialize(part_counts.filter("parts > 1")),
        ["user_id"],
        "post_id",
        "left",
    )
    return joined_df.select(*posts.drop("part").columns, expr(salt_expr).alias("part"))


def compute_post_features_by_view(
    posts: DataFrame, annotator: Annotator, num_views: int
) -> DataFrame:
    """Compute features for overlapping subsets of each author's posts, sharing the annotation.

    The subsets, or *views*, are numbered from 0, and a post belongs to every view from its
    ``first_view`` to its ``last_view``. Returns one row per ``user_id`` and non-empty ``view``.
    Totals are aggregated per bitmask of views and expanded to individual views only at the end.
    """
    batch_dfs = (
        _compute_view_features(
            posts,
            annotator,
            first_view,
            min(first_view + VIEWS_PER_PASS, num_views) - 1,
        )
        for first_view in range(0, num_views, VIEWS_PER_PASS)
    )
    return reduce(DataFrame.unionByName, batch_dfs)


def _compute_view_features(
    posts: DataFrame, annotator: Annotator, first_view: int, last_view: int
) -> DataFrame:
    """Compute features for ``first_view`` through ``last_view``, which must fit in one bitmask."""
    mask_expr = f"""shiftleft(2L, least(last_view, {last_view}) - {first_view})
        - shiftleft(1L, greatest(first_view - {first_view}, 0))"""
    masked_df = posts.filter(
        f"first_view <= {last_view} AND last_view >= {first_view}"
    ).withColumn("mask", expr(mask_expr))
    # Emit two rows per word: one counts the occurrence in its post's views, and the other counts
    # the lemma once in the union of the views of all its occurrences.
    tokens_df = (
        _explode_tokens(
            masked_df,
            annotator,
            ("user_id", "mask"),
            list(_ENGAGEMENT_COLUMNS.values()),
        )
        .selectExpr(
            "*",
            "explode(if(kind = 'alpha', array(true, false), array(true))) AS is_use",
        )
        .selectExpr(
            "* EXCEPT (kind, lemma)",
            "if(is_use, mask, NULL) AS own_mask",
            "if(is_use, kind, NULL) AS kind",
            "if(is_use, NULL, lemma) AS lemma",
        )
    )
    mean_aggs = {name: f"sum({name}) / sum(n_posts)" for name in POST_FEATURES}
    return (
        tokens_df.groupBy("user_id", "own_mask", "post", "kind", "lemma")
        .agg(*named_columns(mask="bit_or(mask)", **_TOKEN_COUNT_AGGS))
        .groupBy("user_id", "mask")
        .agg(*named_columns(n_posts=_POST_COUNT_EXPR, **_TOTAL_AGGS))
        .selectExpr("*", f"explode(sequence({first_view}, {last_view})) AS view")
        .filter(f"bit_get(mask, view - {first_view}) = 1")
        .groupBy("user_id", "view")
        .agg(*named_columns(n_posts="sum(n_posts)", **mean_aggs))
    )


def post_text_counts(posts: DataFrame, annotator: Annotator) -> DataFrame:
    """Compute the per-post counts that the linguistic features are aggregated from."""
    post_count_cols = ("n_chars", "n_tokens", "n_sentences", "n_entities")
    return (
        _explode_tokens(posts, annotator, ("post_id", "user_id"), ())
        .groupBy("post_id", "user_id")
        .agg(
            *named_columns(
                **{column: f"sum(post.{column})" for column in post_count_cols},
                n_letters=_LETTER_COUNT_EXPR,
                n_adjectives=_ADJECTIVE_COUNT_EXPR,
                n_questions="count_if(kind = 'question')",
                n_exclamations="count_if(kind = 'exclamation')",
                n_numbers="count_if(kind = 'number')",
                n_emoticons="count_if(kind = 'emoticon')",
                n_special="count_if(kind = 'special')",
            )
        )
    )


def compute_single_text_features(texts: DataFrame, key: str) -> DataFrame:
    """Compute the linguistic features of each row's ``text`` independently, without a shuffle.

    No lexicon or gazetteer is used: each word is its own lemma, and the adjective and named entity
    counts are always 0.
    """
    feature_exprs = {
        **{
            f: f"size(filter(kinds, k -> k = '{kind}'))"
            for f, kind in _TOKEN_KIND_BY_FEATURE.items()
        },
        "tokens_count": "size(tokens)",
        "word_length": "length(array_join(words, ''))",
        "sent_length": f"size(tokens) / greatest(size({sentence_ends('tokens')}), 1)",
        "vocab_size": "size(array_distinct(words))",
        "tweet_length": text_length("text"),
        "named_entities": "0",
        "adjectives": "0",
    }
    kinds_expr = f"transform(tokens, token -> if({is_word('token')}, NULL, {token_kind('token')}))"
    return (
        with_tokens(texts)
        .withColumn("kinds", expr(kinds_expr))
        .withColumn("words", expr("filter(tokens, (token, idx) -> kinds[idx] IS NULL)"))
        .withColumn("kinds", array_compact("kinds"))
        .selectExpr(
            key,
            *(
                f"double({feature_exprs[name]}) AS {name}"
                for name in LINGUISTIC_FEATURES
            ),
        )
    )


def author_features(post_features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join post features with author profiles and round the result."""
    keys = [name for name in post_features.columns if name not in POST_FEATURES]
    joined_df = post_features.join(profiles, "user_id")
    return round_features(joined_df.selectExpr(*keys, "description", *FEATURES))


def round_features(df: DataFrame) -> DataFrame:
    """Round the twenty double-typed features to five decimals."""
    feature_exprs = {name: name for name in ("followers_friends_ratio", *POST_FEATURES)}
    # Floating-point error can move a sum of fractions just off an exact half; pre-round to fix it.
    feature_exprs["sent_length"] = "round(sent_length, 11)"
    return df.selectExpr(
        *(
            (
                f"{round_half_even(feature_exprs[c])} AS {c}"
                if c in feature_exprs
                else f"`{c}`"
            )
            for c in df.columns
        )
    )


def _aggregate_token_counts(
    posts: DataFrame,
    annotator: Annotator,
    keys: Sequence[str],
    engagement_cols: Sequence[str],
) -> DataFrame:
    tokens_df = _explode_tokens(posts, annotator, keys, engagement_cols)
    lemma_key = named_columns(lemma="if(kind = 'alpha', lemma, NULL)")
    return tokens_df.groupBy(*keys, "post", "kind", *lemma_key).agg(
        *named_columns(**_TOKEN_COUNT_AGGS)
    )


def _explode_tokens(
    posts: DataFrame,
    annotator: Annotator,
    keys: Sequence[str],
    engagement_cols: Sequence[str],
) -> DataFrame:
    post_fields = ", ".join(
        (
            *engagement_cols,
            f"{text_length('text')} AS n_chars",
            "size(tokens) AS n_tokens",
            "n_sentences",
            "n_entities",
        )
    )
    tokens_df = (
        annotator.annotate_posts(posts)
        .selectExpr(*keys, "tokens", f"struct({post_fields}) AS post")
        .selectExpr(
            *keys, "post", "posexplode(array_prepend(tokens, NULL)) AS (slot, token)"
        )
        .selectExpr(*keys, "if(slot = 0, post, NULL) AS post", "token")
    )
    return annotator.describe_tokens(tokens_df)
