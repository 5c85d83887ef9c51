"""Word statistics: out-of-vocabulary words, vocabulary sizes, frequent and distinctive lemmas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions import named_columns
from quillprint.functions.text import is_word, tokenize
from quillprint.operators.annotators import token_table
from quillprint.operators.lexicon import Lexicon
from quillprint.operators.skew import broadcast_if_small, anti_join, top_per_group
from quillprint.session import materialize

_WORD_LEMMA_EXPR = "if(kind = 'alpha', lemma, NULL)"


def count_tokens(posts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``token``."""
    return (
        token_table(posts).groupBy("token").agg(*named_columns(occurrences="count(*)"))
    )


def filter_unknown_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the rows whose ``token`` is a word that matches no ``form`` in the lexicon table."""
    known_tokens = lexicon.selectExpr("form AS token")
    return anti_join(tokens.filter(is_word("token")), known_tokens, "token")


def lexicon_gaps(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the words missing from the lexicon, with occurrence, post and author counts."""
    return (
        lexicon.look_up(token_table(posts, "post_id", "user_id"))
        .filter("NOT is_known AND kind = 'alpha'")
        .groupBy("post_id", "user_id", "token")
        .agg(*named_columns(uses="count(*)"))
        .groupBy("token")
        .agg(
            *named_columns(
                occurrences="sum(uses)",
                n_posts="count(*)",
                authors="count(DISTINCT user_id)",
            )
        )
    )


def lexicon_accuracy(tagged_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count, per gold part of speech, how often lexicon lookup matches the gold tag and lemma."""
    tokens = (
        tagged_posts.selectExpr("inline(tokens)")
        .selectExpr("form AS token", "lemma AS gold_lemma", "pos AS gold_pos")
        .dropna()
    )
    return (
        lexicon.look_up(tokens)
        .groupBy("gold_pos")
        .agg(
            *named_columns(
                n_tokens="count(*)",
                known="count_if(is_known)",
                pos_correct="count_if(pos = gold_pos)",
                lemma_correct="count_if(lemma = gold_lemma)",
            )
        )
        .withColumnRenamed("gold_pos", "pos")
    )


def estimate_vocabulary_sizes(
    posts: DataFrame, lexicon: Lexicon, precision: int = 13
) -> DataFrame:
    """Return ``n_posts`` and a theta sketch estimate of distinct ``lemmas`` for each author.

    The sketch keeps the ``2 ** precision`` smallest hashes, regardless of input order. It is
    exact up to that many lemmas; above that, precision 13 gives a standard error of about 1.1%.
    """
    tokens = posts.filter("user_id IS NOT NULL").selectExpr(
        "user_id", f"posexplode_outer({tokenize('text')}) AS (idx, token)"
    )
    sketch = (
        f"theta_sketch_agg(if(kind = 'alpha', xxhash64(lemma), NULL), {precision:d})"
    )
    return (
        lexicon.look_up(tokens)
        .groupBy("user_id")
        .agg(
            *named_columns(
                n_posts="count_if(coalesce(idx, 0) = 0)",
                lemmas=f"theta_sketch_estimate({sketch})",
            )
        )
    )


def frequent_lemmas(
    posts: DataFrame, lexicon: Lexicon, one_in: int = 1000
) -> DataFrame:
    """Return the lemmas whose relative frequency among words is at least ``1 / one_in``.

    Tokens are aggregated before the lexicon lookup, so only each task's distinct tokens are
    shuffled. That costs no more than a sketch would and keeps the counts exact.
    """
    token_counts = token_table(posts).groupBy("token").count()
    lemma_counts = materialize(
        lexicon.look_up(token_counts)
        .filter("kind = 'alpha'")
        .groupBy("lemma")
        .agg(*named_columns(occurrences="sum(count)"))
    )
    return lemma_counts.withColumn(
        "total_words", lemma_counts.agg(F.sum("occurrences")).scalar()
    ).filter(f"occurrences * {one_in:d} >= total_words")


def distinctive_lemmas(
    posts: DataFrame, lexicon: Lexicon, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most distinctive lemmas for each ``mbti`` label.

    Lemmas are ranked by the share of the label's authors using them minus that of other authors.
    """
    # Add a null sentinel lemma for every author, so its count is the number of authors per label.
    tokens = posts.selectExpr(
        "user_id", "mbti", f"explode(array_prepend({tokenize('text')}, NULL)) AS token"
    )
    author_counts = materialize(
        lexicon.look_up(tokens)
        .selectExpr("user_id", "mbti", f"{_WORD_LEMMA_EXPR} AS lemma")
        .distinct()
        .groupBy("mbti", "lemma")
        .agg(*named_columns(authors="count(*)"))
        .selectExpr("*", "sum(authors) OVER (PARTITION BY lemma) - authors AS others")
    )
    label_sizes = author_counts.filter("lemma IS NULL").selectExpr(
        "mbti", "authors AS inside", "greatest(others, 1) AS outside"
    )
    # Cross-multiply the two shares so that their difference is computed exactly.
    score = "CAST(authors AS decimal(19, 0)) * outside - CAST(others AS decimal(19, 0)) * inside"
    candidates = author_counts.filter("lemma IS NOT NULL").join(
        broadcast_if_small(label_sizes), "mbti"
    )
    return top_per_group(
        candidates, ["mbti"], f"{score} DESC, lemma", top_n, "place"
    ).selectExpr(
        "mbti",
        "place",
        "lemma",
        "authors",
        "authors / inside AS inside_share",
        "others / outside AS outside_share",
    )
