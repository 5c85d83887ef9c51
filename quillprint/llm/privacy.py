"""Information-theoretic sanitisation of personal data (PII).

Direct identifiers, such as e-mail addresses, are detected by regex. They are the protected
entities. Masking them is not enough if a co-occurring term, such as a surname, re-identifies them.
How much a term t discloses about an entity e is estimated from the corpus as the pointwise mutual
information log2(p(e, t) / (p(e) p(t))), out of the -log2(p(e)) bits that identify e. A term that
discloses too large a share is generalised, or removed if its generalisation also does.

Everything runs as SQL expressions. A term co-occurs with an entity if a document contains both, at
any distance. Three optimisations reduce the number of pairs without changing the result: identical
texts are deduplicated, entities that occur in exactly the same texts are grouped into a *cohort*,
and a pair is pruned if its term is too common to disclose the entity even if it occurred in all of
the entity's documents.

A *directory*, a text with many entities, would still produce a cross product of entities and terms.
For these texts, entities that occur in exactly the same directories are grouped into a *listing*.
A pair's directory counts are then added to its counts from other texts, so the result stays exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from quillprint.functions import let
from quillprint.llm.documents import (
    pack_passthrough_columns,
    restore_passthrough_columns,
)
from quillprint.llm.expressions import prefix_scan
from quillprint.operators.skew import fits_broadcast, look_up, salted_join
from quillprint.session import store

REMOVED = "[REMOVED]"
DIRECTORY_ENTITIES = 16

_TERM = r"[\p{L}\p{M}\p{N}]+"
_ENTITIES = "explode(entities) AS entity"
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0,
    (checksum, product) -> checksum + IF(product > 9, product - 9, product))"""


class _IdentifierDetector(NamedTuple):
    """A detector for one identifier kind: a cheap prefilter, a regex and a per-match validator."""

    kind: str
    possible: str
    pattern: str
    valid: str


# Possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
_IDENTIFIERS = (
    _IdentifierDetector(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _IdentifierDetector(
        "ip",
        "has_digits",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"forall(split(span.value, r'\.'), part -> try_cast(part AS int) <= 255)",
    ),
    _IdentifierDetector(
        "card",
        "has_digits",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND {_LUHN_SUM} % 10 = 0",
    ),
    _IdentifierDetector(
        "phone",
        "has_digits AND contains(text, '+')",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
)
IDENTIFIER_KINDS = tuple(detector.kind for detector in _IDENTIFIERS)


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds at which a term discloses an entity, and how such a term is replaced.

    Attributes:
        max_share: the fraction of an entity's information content at which a term discloses it.
        min_support: the minimum number of distinct texts in which the two co-occur. At 1, a word
            seen only in one text with an entity discloses it; raise it to keep such rare words.
        generalisation: SQL for a broader form of the lowercase ``term``, or null if it has none.
    """

    max_share: float = 0.9
    min_support: int = 1
    generalisation: str = "IF(length(term) > 4, concat(left(term, 2), '*'), NULL)"


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the identifiers in each document, along with the terms that disclose them.

    Returns every input row with ``spans`` and the ``sanitized`` text in place of ``text``. A span
    has ``start`` and ``end`` (code points, end exclusive), ``kind`` (one of ``IDENTIFIER_KINDS``,
    or ``term``) and its ``replacement``; spans are sorted by start. Identifiers of different kinds
    may overlap. A disclosing term is replaced throughout every document that contains its entity;
    documents without identifiers are never changed.

    Null texts are treated as empty, null ids are preserved, and duplicate rows count as copies. The
    disclosure threshold is inclusive. Texts are never truncated, and empty input gives empty
    output. Other columns are passed through unless an output column has the same name.
    """
    parsed = _detect_identifiers(docs)
    texts = _aggregate_distinct_texts(parsed).selectExpr(
        "*", f"size(entities) > {DIRECTORY_ENTITIES} AS is_directory"
    )
    pairs = _build_candidate_pairs(
        parsed, texts, _find_frequent_entities(texts, policy), policy
    )
    replacements = _build_replacement_maps(
        pairs, _compute_disclosures(pairs, policy), policy
    )
    replacement = (
        f"replacements[{_term_bucket('lower(span.value)')}][lower(span.value)]"
    )
    term_spans = f"""filter(
        transform({_term_spans()}, span -> {_span_with_replacement(replacement)}),
        span -> span.replacement IS NOT NULL)"""
    identifier_spans = f"""transform(identifiers, span -> {_span_with_replacement("'[' || upper(span.kind) || ']'")})"""
    annotated = _with_replacements(parsed, replacements).selectExpr(
        "own",
        "text",
        f"sort_array(concat({identifier_spans}, IF(replacements IS NULL, array(), {term_spans}))) AS spans",
    )
    sanitized = _replace_spans("spans", "IF(span.end > done, span.replacement, '')")
    return restore_passthrough_columns(
        annotated.withColumn("sanitized", expr(sanitized)), "spans", "sanitized"
    )


def disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the disclosure statistics that ``sanitize`` uses, to help tune a policy.

    There is one row per hashed ``entity`` and disclosing ``form`` (a term or a generalisation),
    with their document counts, ``disclosed_bits`` and ``entity_bits``.
    """
    parsed = _detect_identifiers(docs)
    texts = _aggregate_distinct_texts(parsed).withColumn("is_directory", lit(False))
    entities = _find_frequent_entities(texts, policy)
    stats = store(
        _compute_disclosures(
            _build_candidate_pairs(parsed, texts, entities, policy), policy
        ),
        "evidence",
    )
    return look_up(stats, entities, ["cohort", "n_entity"], "form").select(
        "form",
        "entity",
        "n_entity",
        "n_both",
        "n_form",
        "entity_bits",
        "disclosed_bits",
    )


def _detect_identifiers(docs: DataFrame) -> DataFrame:
    """Add the ``identifiers`` spans and a ``masked`` text in which spaces replace them."""
    spans_by_kind = [
        f"IF({prefilter}, filter({_match_spans('text', kind, pattern)}, span -> {validator}), array())"
        for kind, prefilter, pattern, validator in _IDENTIFIERS
    ]
    identifiers = let(
        "has_digits",
        "text RLIKE '[0-9]'",
        f"sort_array(concat({', '.join(spans_by_kind)}))",
    )
    masked = _replace_spans(
        "identifiers", "repeat(' ', span.end - greatest(span.start, done))"
    )
    return (
        pack_passthrough_columns(docs)
        .withColumn("text_hash", col("document.text_hash"))
        .withColumn("identifiers", expr(identifiers))
        .withColumn("masked", expr(masked))
    )


def _aggregate_distinct_texts(parsed: DataFrame) -> DataFrame:
    """Return ``entities``, ``terms`` and ``copies`` for each distinct text that has identifiers."""
    normalised = f"IF(span.kind IN ('card', 'phone'), {_DIGITS}, lower(span.value))"
    entities = f"array_distinct(transform(identifiers, span -> xxhash64(span.kind, {normalised})))"
    extracted = (
        f"array(named_struct('entities', {entities}, 'terms', {_distinct_terms()}))"
    )
    rows = parsed.selectExpr(
        "text_hash", f"inline(IF(size(identifiers) > 0, {extracted}, array()))"
    )
    return store(rows.groupBy(rows.columns).agg(count("*").alias("copies")), "texts")


def _find_frequent_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``entity`` that occurs in at least ``min_support`` distinct texts.

    ``cohort`` is a hash of those texts. Entities in a cohort have identical counts, so a long list
    of addresses is paired only once. ``listing`` is a hash of the directories among those texts,
    or null if there are none.
    """
    mentions = texts.selectExpr("text_hash", "copies", "is_directory", _ENTITIES)
    listing = "~bit_xor(IF(is_directory, text_hash, NULL)) AS listing"
    counts = _count(
        mentions, ["entity"], "n_entity", "bit_xor(text_hash) AS cohort", listing
    )
    return store(
        counts.filter(f"support >= {policy.min_support:d}").drop("support"), "entities"
    )


def _count(rows: DataFrame, keys: list[str], name: str, *more: str) -> DataFrame:
    """Count documents and distinct texts (``support``) per key, given one row per key and text."""
    return rows.groupBy(*keys).agg(
        F.sum("copies").alias(name), count("*").alias("support"), *map(expr, more)
    )


def _build_candidate_pairs(
    parsed: DataFrame, texts: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Within each text, pair each ``form`` of each ``term`` with each ``cohort`` it might disclose.

    In a directory, the listing is used as the cohort. It is represented by its rarest entity, which
    is the easiest to disclose.
    """
    mentions = texts.selectExpr("text_hash", "is_directory", _ENTITIES)
    cohorts = (
        look_up(mentions, entities, ["entity"], "text_hash")
        .groupBy(
            "text_hash", "listing", expr("IF(is_directory, listing, cohort) AS cohort")
        )
        .agg(F.min("n_entity").alias("n_entity"))
    )
    forms = texts.selectExpr(
        "text_hash", "copies", "explode(terms) AS term"
    ).selectExpr(
        "*", f"explode(array_compact(array(term, {policy.generalisation}))) AS form"
    )
    forms_with_counts = look_up(
        forms, _frequencies(parsed, forms, policy), ["form"], "text_hash"
    )
    might_disclose = _is_disclosing(_disclosed_bits("least(n_entity, n_form)"), policy)
    candidates = (
        look_up(forms_with_counts, store(cohorts, "cohorts"), ["text_hash"], "form")
        .withColumn("entity_bits", expr(f"log2({parsed.count()}L / n_entity)"))
        .filter(f"cohort <=> listing OR {might_disclose}")
    )
    return store(candidates, "pairs")


def _frequencies(
    parsed: DataFrame, forms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Compute the corpus-wide document frequency ``n_form`` for at least the given ``forms``."""
    doc_forms = let(
        "terms",
        _distinct_terms(),
        f"array_union(terms, transform(terms, term -> {policy.generalisation}))",
    )
    occurrences = parsed.selectExpr(f"explode({doc_forms}) AS form")
    distinct_forms = store(forms.select("form").distinct(), "forms")
    if fits_broadcast(distinct_forms):
        occurrences = occurrences.join(broadcast(distinct_forms), "form", "left_semi")
    return store(
        occurrences.groupBy("form").agg(count("*").alias("n_form")), "frequencies"
    )


def _compute_disclosures(pairs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    keys = ["cohort", "listing", "n_entity", "entity_bits", "form", "n_form"]
    counts = _count(
        pairs.select(*keys, "text_hash", "copies").distinct(), keys, "n_both"
    )
    counts = store(counts, "counts")
    listing_counts = counts.filter("cohort = listing").selectExpr(
        "listing", "form", "struct(n_both, support) AS listed"
    )
    totals = {
        name: expr(f"{name} + IF(cohort != listing, coalesce(listed.{name}, 0), 0)")
        for name in ("n_both", "support")
    }
    return (
        look_up(counts, listing_counts, ["listing", "form"], "cohort", "left")
        .withColumns(totals)
        .filter(f"support >= {policy.min_support:d}")
        .withColumn("disclosed_bits", expr(_disclosed_bits("n_both")))
        .filter(_is_disclosing("disclosed_bits", policy))
    )


def _disclosed_bits(n_both: str) -> str:
    return f"entity_bits + log2({n_both} / n_form)"


def _is_disclosing(bits: str, policy: RedactionPolicy) -> str:
    return f"{bits} > 0 AND {bits} >= {policy.max_share}D * entity_bits"


def _build_replacement_maps(
    pairs: DataFrame, disclosing_pairs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Map disclosing terms to their replacements, per text and ``_term_bucket``."""
    keys = disclosing_pairs.selectExpr(
        "explode(array_compact(array(cohort, listing))) AS cohort", "form"
    )
    matched_pairs = look_up(
        pairs, store(keys.distinct(), "disclosures"), keys.columns, "text_hash"
    )
    terms = matched_pairs.groupBy("text_hash", "term").agg(
        expr("bool_or(form = term) AS discloses"),
        expr(f"bool_or(form <=> ({policy.generalisation})) AS broader_discloses"),
    )
    replacement = (
        f"coalesce(IF(broader_discloses, NULL, {policy.generalisation}), '{REMOVED}')"
    )
    maps = (
        terms.filter("discloses")
        .groupBy("text_hash", expr(f"{_term_bucket('term')} AS drawer"))
        .agg(expr(f"map_from_entries(collect_list((term, {replacement}))) AS entries"))
        .groupBy("text_hash")
        .agg(expr("map_from_entries(collect_list((drawer, entries))) AS replacements"))
    )
    return store(maps, "replacements")


def _term_bucket(term: str) -> str:
    """Return SQL for a term's hash bucket. Spark map lookups are linear, so maps are kept small."""
    return f"pmod(hash({term}), 256)"


def _with_replacements(parsed: DataFrame, replacements: DataFrame) -> DataFrame:
    """Join the replacement maps. If too large to broadcast, shuffle only rows with identifiers."""
    if fits_broadcast(replacements):
        return parsed.join(broadcast(replacements), "text_hash", "left")
    # The generator blocks predicate pushdown, which would make each filter parse the texts again.
    pushdown_barrier = parsed.selectExpr("inline(array(struct(*)))")
    with_identifiers = pushdown_barrier.filter("size(identifiers) > 0")
    joined = salted_join(
        with_identifiers, replacements, ["text_hash"], "document", "left"
    )
    return joined.unionByName(
        pushdown_barrier.filter("size(identifiers) = 0"), allowMissingColumns=True
    )


def _match_spans(text: str, kind: str, pattern: str) -> str:
    """Return SQL for all regex match spans; offsets are prefix sums of gap and match lengths."""
    lengths = f"""zip_with(
        matches, slice(split({text}, r'{pattern}'), 1, size(matches)),
        (value, gap) -> length(gap) + length(value))"""
    spans = f"""zip_with(
        matches, {prefix_scan(lengths, "{} + {}")},
        (value, stop) -> named_struct(
            'start', stop - length(value), 'end', stop, 'kind', '{kind}', 'value', value))"""
    matches = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let("matches", matches, f"IF(size(matches) > 0, {spans}, array())")


def _term_spans() -> str:
    return _match_spans("masked", "term", _TERM)


def _distinct_terms() -> str:
    raw_terms = f"array_distinct(regexp_extract_all(masked, r'{_TERM}', 0))"
    return f"array_distinct(transform({raw_terms}, term -> lower(term)))"


def _span_with_replacement(replacement: str) -> str:
    return f"""named_struct(
        'start', span.start, 'end', span.end, 'kind', span.kind, 'replacement', {replacement})"""


def _replace_spans(spans: str, replacement: str) -> str:
    """Return SQL that replaces sorted spans in the text. ``done`` is the max end of earlier spans.

    UTF-32 allows constant-time access by offset. Each gap is prefixed with a byte order mark;
    otherwise decoding would drop a leading one that is part of the text.
    """
    gap_bytes = "substring(wide, 4 * done + 1, 4 * greatest(span.start - done, 0))"
    gap = f"decode(concat(X'0000FEFF', {gap_bytes}), 'UTF-32')"
    fragment = let("done", "reached[place]", f"concat({gap}, {replacement})")
    rebuilt = f"""concat(
        array_join(transform({spans}, (span, place) -> {fragment}), ''),
        substring(text, element_at(reached, -1) + 1))"""
    running_max_end = prefix_scan(f"concat(array(0), {spans}.end)", "greatest({}, {})")
    body = let(
        "wide", "encode(text, 'UTF-32')", let("reached", running_max_end, rebuilt)
    )
    return f"IF(size({spans}) > 0, {body}, text)"
