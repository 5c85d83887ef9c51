"""Infer part-of-speech tags for unknown words by label propagation from the lexicon.

Words and *cues* form a sparse bipartite graph. A word's cues are its features: its suffixes, its
stems and the classes of adjacent words in the posts. Lexicon words are seeds with fixed labels.
Each iteration averages the class distributions of words into their cues, and those of cues back
into the unknown words, until convergence. A cue is weighted by how well its seed words agree.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quillprint.functions import named_columns
from quillprint.functions.text import is_word, lowercase_first
from quillprint.functions.vectors import array
from quillprint.learning.spelling import opens_sentence
from quillprint.operators.annotators import with_tokens
from quillprint.operators.skew import look_up
from quillprint.operators.vocabulary import filter_unknown_words
from quillprint.session import materialize, materialize_with_metrics, store

log = logging.getLogger(__name__)

# Propagation has converged when an iteration adds at most this fraction of the total label mass.
TOLERANCE = 0.005
# A cue is wide (a hot key) if it has more than 1 / WIDE_CUES of all edges, so there are fewer than
# WIDE_CUES such cues.
WIDE_CUES = 10_000

_ENDINGS = (1, 2, 3, 4)
_STEM_CUTS = (0, 1, 2)
_SHORTEST_STEM = 3
# A class is part of a word's context if it appears on a given side in at least _COMPANY_SHARE of
# the word's occurrences, and the word occurs at least _COMPANY_USES times.
_COMPANY_SHARE, _COMPANY_USES = 0.25, 6
# Weight of an unknown word's vote on a cue, relative to that of a lexicon word.
_UNKNOWN_VOICE = 0.1
# A cue's weight is the agreement among its lexicon words raised to this power.
_SHARPNESS = 12
# Fixed-point scale for shares, so that sums do not depend on the order of addition.
_GRID = 10**6


def induce_classes(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary word in the posts with its ``occurrences`` and ``pos``.

    ``base`` is the word's mid-sentence form, which represents it in the graph. A word that
    receives no label is tagged ``X``; ties go to the class that sorts first.
    """
    bigrams = with_tokens(posts).selectExpr(
        "inline(arrays_zip(array_prepend(tokens, NULL), tokens)) AS (previous, token)"
    )
    bigram_counts = store(
        bigrams.dropna(subset="token").groupBy("previous", "token").count(), "pairs"
    )
    mid_sentence_count = f"sum(if({opens_sentence('previous')}, 0, count))"
    counts = bigram_counts.groupBy("token").agg(
        *named_columns(occurrences="sum(count)", inner_uses=mid_sentence_count)
    )
    counts = materialize(counts.filter(is_word("token")))
    unknown_words = materialize(
        _with_base_forms(filter_unknown_words(counts, lexicon), counts, lexicon)
    )
    seeds = lexicon.filter("pos IS NOT NULL").selectExpr("form AS word", "pos")
    words = (
        unknown_words.selectExpr("base AS word").distinct().join(seeds, "word", "full")
    )
    edges = materialize(
        _build_edges(words, _compute_context_classes(bigram_counts, counts, seeds))
    )
    classes = (
        propagate_labels(edges)
        .groupBy("word")
        .agg(*named_columns(pos="min(struct(-share, pos)).pos"))
    )
    return unknown_words.join(
        classes.union(seeds).toDF("base", "pos"), "base", "left"
    ).selectExpr("token", "occurrences", "coalesce(pos, 'X') AS pos", "base")


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Return the ``share`` of each ``pos``, in millionths, for the unlabelled words in ``edges``.

    Each edge has a ``word``, a nullable ``pos`` and a ``cue``. Shares start at zero and never
    decrease, so the change in their sum measures convergence. Only the wide (hot) cues are
    broadcast. The number of other cues grows with the vocabulary, and none of them is large enough
    to skew a shuffle.
    """
    votes, metrics = materialize_with_metrics(
        edges.groupBy("cue", "pos").count(), edges="coalesce(sum(count), 0)"
    )
    seed_count = "if(pos IS NULL, 0, count)"
    # With this smoothing, a cue shared only by unknown words has an agreement of two thirds.
    agreement = f"(max({seed_count}) + 0.3D) / (sum({seed_count}) + 0.45D)"
    cues = votes.groupBy("cue").agg(
        *named_columns(
            words="sum(count)",
            is_wide=f"sum(count) > {metrics['edges'] // WIDE_CUES}",
            voices=f"sum({seed_count}) + {_UNKNOWN_VOICE}D * (1 + sum(count) - sum({seed_count}))",
            pull=f"bigint({_GRID} * pow({agreement}, {_SHARPNESS})) + 1",
        )
    )
    shared_cues = materialize(cues.filter("words > 1"))
    rate = "pull / sum(pull) OVER (PARTITION BY word) / voices AS rate"
    links = look_up(edges.filter("pos IS NULL"), shared_cues, ["cue"], "word")
    is_first = "cue = min(cue) OVER (PARTITION BY word) AS is_first"
    links = store(links.selectExpr("word", "cue", "is_wide", rate, is_first), "links")
    seed_votes = votes.filter("pos IS NOT NULL").join(shared_cues.hint("merge"), "cue")
    seed_masses = seed_votes.selectExpr(
        "cue", "is_wide", "pos", f"count * {_GRID} AS mass", "0L AS arrived"
    )
    masses = seed_masses = store(seed_masses, "masses")
    propagated_mass, iterations = 0, 0
    while True:
        shares = _compute_class_shares(links, masses)
        contributions = links.join(shares.hint("merge"), "word").selectExpr(
            "cue",
            "is_wide",
            "pos",
            f"bigint({_UNKNOWN_VOICE}D * share)",
            "if(is_first, share, 0)",
        )
        by_cue = seed_masses.union(contributions).groupBy("cue", "is_wide", "pos")
        masses = store(
            by_cue.agg(*named_columns(mass="sum(mass)", arrived="sum(arrived)")),
            "masses",
        )
        ((total,),) = masses.selectExpr("coalesce(sum(arrived), 0)").collect()
        delta = total - propagated_mass
        propagated_mass = total
        iterations = iterations + 1
        if delta <= TOLERANCE * propagated_mass:
            log.info("The word classes settled after %d rounds.", iterations)
            return materialize(shares)


def _compute_class_shares(links: DataFrame, masses: DataFrame) -> DataFrame:
    """Sum the cues' class contributions per word. Wide cues are joined only after the shuffle."""
    share_columns = ("word", "pos", "bigint(rate * mass) AS share")
    by_word = links.filter("is_wide").repartition("word")
    wide = by_word.join(broadcast(masses.filter("is_wide")), "cue")
    narrow = links.filter("NOT is_wide").join(
        masses.filter("NOT is_wide").hint("merge"), "cue"
    )
    return (
        wide.selectExpr(*share_columns)
        .union(
            narrow.selectExpr(*share_columns).filter("share > 0").repartition("word")
        )
        .groupBy("word", "pos")
        .agg(*named_columns(share="sum(share)"))
        .filter("share > 0")
    )


def _with_base_forms(
    unknown_words: DataFrame, counts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Add ``base``, lowercasing the first letter if that form exists and the token is rare mid-sentence."""
    vocabulary = counts.select("token").union(lexicon.select("form")).distinct()
    base = "if(is_known AND 2 * (inner_uses - 1) < occurrences, small, token) AS base"
    return (
        unknown_words.withColumn("small", expr(lowercase_first("token")))
        .join(
            vocabulary.selectExpr("token AS small", "true AS is_known"), "small", "left"
        )
        .selectExpr("token", "occurrences", base)
    )


def _compute_context_classes(
    bigram_counts: DataFrame, counts: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return each frequent ``word`` with the classes that often precede or follow it (``company``)."""
    contexts = bigram_counts.selectExpr(
        "count",
        "stack(2, token, '<', previous, previous, '>', token) AS (token, side, word)",
    )
    cooccurrences = (
        look_up(contexts, seeds, ["word"], "token")
        .groupBy("token", *named_columns(neighbour="concat(side, pos)"))
        .agg(*named_columns(meetings="sum(count)"))
    )
    frequent_neighbour = (
        f"if(meetings >= {_COMPANY_SHARE} * occurrences, neighbour, NULL)"
    )
    return (
        counts.filter(f"occurrences >= {_COMPANY_USES}")
        .join(cooccurrences, "token", "left")
        .groupBy(*named_columns(word="token"))
        .agg(
            *named_columns(
                company=f"array_join(sort_array(collect_list({frequent_neighbour})), '')"
            )
        )
    )


def _build_edges(words: DataFrame, company: DataFrame) -> DataFrame:
    """Build word-cue edges. Cues are split by initial case, since German capitalises nouns."""
    suffixes = [f"concat('-', right(word, {n_chars}))" for n_chars in _ENDINGS]
    stems = [
        f"if(length(word) >= {_SHORTEST_STEM + n_chars}, left(word, length(word) - {n_chars}) || '-', NULL)"
        for n_chars in _STEM_CUTS
    ]
    context_cues = [
        f"concat('-', right(word, {n_chars}), ' ', company)" for n_chars in (0, 2)
    ]
    cues = f"array_distinct(array_compact({array([*suffixes, *stems, *context_cues])}))"
    letter_case = r"if(word RLIKE r'^\p{Lu}', 'A ', 'a ') AS letter_case"
    return (
        words.join(company, "word", "left")
        .selectExpr("word", "pos", letter_case, f"explode({cues}) AS cue")
        .selectExpr("word", "pos", "concat(letter_case, cue) AS cue")
    )
