"""Literal, case-sensitive substring search over posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from quillprint.functions import let
from quillprint.functions.text import text_length
from quillprint.functions.vectors import string_array
from quillprint.operators.skew import (
    fits_broadcast,
    look_up,
    bloom_prefilter,
    salted_join,
)
from quillprint.session import store

# Up to this many terms are inlined and checked one by one. Larger sets are joined to the posts.
INLINE_TERMS = 64
# A term's join key (anchor) is one of its byte n-grams, using the largest of these widths that fits.
ANCHOR_WIDTHS = (8, 4, 2, 1, 0)


def search_posts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` and post whose text contains it.

    Posts are not shuffled unless there are too many terms to broadcast.
    """
    distinct_terms = terms.select("term").dropna().distinct()
    texts = posts.filter("text IS NOT NULL").selectExpr(
        "post_id", "user_id", "text", f"{text_length('text')} AS text_length"
    )
    collected_terms = [term for (term,) in distinct_terms.take(INLINE_TERMS + 1)]
    if len(collected_terms) <= INLINE_TERMS:
        terms_expr = f"CAST({string_array(collected_terms)} AS array<string>)"
        matches = texts.selectExpr(
            "*", f"explode(filter({terms_expr}, t -> contains(text, t))) AS term"
        )
    else:
        matches = _candidates(texts, _select_anchor_ngrams(distinct_terms)).filter(
            "contains(text, term)"
        )
    return matches.select("term", "post_id", "user_id", "text_length")


def _select_anchor_ngrams(terms: DataFrame) -> DataFrame:
    """Pick each term's ``anchor``: the hash of its ``width``-byte n-gram shared by the fewest terms."""
    width_expr = f"array_max(filter(array{ANCHOR_WIDTHS}, n -> n <= octet_length(term))) AS width"
    ngrams = terms.selectExpr("term", width_expr).selectExpr(
        "*", _byte_ngram_hashes_expr("term", ["width"])
    )
    shared_ngrams = store(
        ngrams.groupBy("anchor").count().filter("count > 1"), "pieces"
    )
    rarest_ngram = expr("min_by(anchor, (coalesce(count, 1), anchor)) AS anchor")
    with_counts = look_up(ngrams, shared_ngrams, ["anchor"], "term", "left")
    return store(with_counts.groupBy("term", "width").agg(rarest_ngram), "anchors")


def _candidates(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Pair each row of ``texts`` once with every ``term`` whose anchor it contains."""
    anchor_expr = _byte_ngram_hashes_expr(
        "text", [str(n) for (n,) in anchors.select("width").distinct().collect()]
    )
    if fits_broadcast(anchors):
        return texts.selectExpr("*", anchor_expr).join(broadcast(anchors), "anchor")
    # Shuffle the n-grams with a row hash; otherwise the text would be shuffled once per character.
    keyed_texts = texts.withColumn("key", xxhash64("post_id", "user_id", "text"))
    probes = bloom_prefilter(
        keyed_texts.selectExpr("key", anchor_expr), anchors, "anchor"
    )
    hits = (
        salted_join(probes, anchors, ["anchor"], "key").select("key", "term").distinct()
    )
    return keyed_texts.join(hits, "key")


def _byte_ngram_hashes_expr(text: str, widths: list[str]) -> str:
    """Return a SQL expression that explodes ``text`` into distinct byte n-gram hashes (``anchor``).

    Uses bytes because they can be indexed in constant time, whereas finding a character requires
    scanning everything before it.
    """
    hashes_by_width = ", ".join(f"""transform(
            sequence(1, IF({width} = 0, 1, greatest(length(bytes) - {width} + 1, 1))),
            place -> xxhash64(substring(bytes, place, {width})))""" for width in widths)
    hashes = let("bytes", f"CAST({text} AS binary)", f"concat({hashes_by_width})")
    return f"explode(array_distinct({hashes})) AS anchor"
