"""Annotators for tokens, sentences, lemmas, part-of-speech tags and named entities in posts.

Feature extraction works with any ``Annotator``. Train and predict with the same one, because
nearly every linguistic feature depends on it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from quillprint.functions.text import sentence_ends, token_kind, tokenize
from quillprint.operators.entities import Gazetteer
from quillprint.operators.lexicon import Lexicon

# An annotated token: form, lemma, part of speech, entity tag (B, I or O), sentence-start flag.
Token = tuple[str, str, str, str, bool]
LanguageModel = Callable[[list[str]], Iterable[Sequence[Token]]]

_MODEL_TOKENS_TYPE = pa.list_(
    pa.struct(
        {
            "form": pa.string(),
            "lemma": pa.string(),
            "pos": pa.string(),
            "ent": pa.string(),
            "sent_start": pa.bool_(),
            "sent_idx": pa.int32(),
        }
    )
)


class Annotator(Protocol):
    """Annotates in two steps, so that posts are read once and exploded once."""

    def annotate_posts(self, posts: DataFrame) -> DataFrame:
        """Add the non-null columns ``tokens`` (an array), ``n_sentences`` and ``n_entities``."""

    def describe_tokens(self, tokens: DataFrame) -> DataFrame:
        """Add ``form``, ``kind``, ``lemma`` and ``pos`` to exploded rows of one ``token`` each."""


@dataclass(frozen=True)
class RuleAnnotator:
    """Annotates with patterns, a lexicon and a gazetteer, entirely inside the JVM."""

    lexicon: Lexicon
    gazetteer: Gazetteer

    def annotate_posts(self, posts: DataFrame) -> DataFrame:
        """Tokenise ``text`` and count its sentences and gazetteer spans."""
        return self.gazetteer.with_spans(with_tokens(posts)).selectExpr(
            "* EXCEPT (spans)",
            f"size({sentence_ends('tokens')}) AS n_sentences",
            "size(spans) AS n_entities",
        )

    def describe_tokens(self, tokens: DataFrame) -> DataFrame:
        """Look up each token in the lexicon."""
        return self.lexicon.look_up(tokens).selectExpr("*", "token AS form")


class PassthroughAnnotator:
    """Uses the existing ``tokens`` column of pre-annotated posts unchanged."""

    def annotate_posts(self, posts: DataFrame) -> DataFrame:
        """Count the tagged sentence and entity starts, treating a null token list as empty."""
        return posts.withColumn("tokens", expr("coalesce(tokens, array())")).selectExpr(
            "*",
            "size(filter(tokens, (token, idx) -> idx = 0 OR token.sent_start)) AS n_sentences",
            "size(filter(tokens, token -> token.ent = 'B')) AS n_entities",
        )

    def describe_tokens(self, tokens: DataFrame) -> DataFrame:
        """Unpack each token struct, falling back to its form if the lemma is null."""
        return tokens.selectExpr(
            "*",
            "token.form AS form",
            f"{token_kind('token.form')} AS kind",
            "coalesce(token.lemma, token.form) AS lemma",
            "token.pos AS pos",
        )


class ModelAnnotator(PassthroughAnnotator):
    """Annotates with a Python language model that is loaded once per task and run in batches.

    ``load_model`` returns a function that maps a list of texts to one token sequence per text.
    """

    def __init__(self, load_model: Callable[[], LanguageModel]):
        self._load_model = load_model

    def annotate_posts(self, posts: DataFrame) -> DataFrame:
        """Run the model on ``text`` and count the sentences and entities it detects."""
        return super().annotate_posts(self._with_tokens(posts))

    def token_table(self, posts: DataFrame) -> DataFrame:
        """Return one row per token from the model, with its position, kind and annotations."""
        tokens = self._with_tokens(posts).selectExpr(
            "post_id", "posexplode(coalesce(tokens, array())) AS (idx, token)"
        )
        return self.describe_tokens(tokens).selectExpr(
            "post_id",
            "idx",
            "form AS token",
            "token.sent_idx AS sent_idx",
            "kind",
            "lemma",
            "pos",
            "token.ent = 'B' AS starts_entity",
        )

    def _with_tokens(self, posts: DataFrame) -> DataFrame:
        load_model = self._load_model

        def add_sentence_indices(tokens: Sequence[Token]) -> list[tuple]:
            indexed_tokens, sent_idx = [], -1
            for token in tokens:
                sent_idx += bool(token[-1]) or not indexed_tokens
                indexed_tokens.append((*token, sent_idx))
            return indexed_tokens

        def annotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for batch in batches:
                texts = batch.to_pylist()
                predictions = iter(model([text for text in texts if text is not None]))
                aligned = (() if text is None else next(predictions) for text in texts)
                yield pa.array(
                    list(map(add_sentence_indices, aligned)), _MODEL_TOKENS_TYPE
                )

        annotate_udf = arrow_udf(annotate, from_arrow_type(_MODEL_TOKENS_TYPE))
        return posts.withColumn("tokens", annotate_udf("text"))


def with_tokens(posts: DataFrame) -> DataFrame:
    """Tokenise each post's ``text`` into the array column ``tokens``."""
    return posts.withColumn("tokens", expr(tokenize("text")))


def token_table(posts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per token: the ``keys`` of its post, its position ``idx`` and ``token``."""
    return posts.selectExpr(*keys, f"posexplode({tokenize('text')}) AS (idx, token)")


def build_sentence_table(posts: DataFrame) -> DataFrame:
    """Return one row per sentence: ``post_id``, ``sent_idx``, ``start_idx`` and ``n_tokens``."""
    return (
        with_tokens(posts)
        .selectExpr("post_id", f"{sentence_ends('tokens')} AS ends")
        .selectExpr(
            "post_id",
            """inline(transform(ends, (stop, sent_idx) -> named_struct(
                'sent_idx', sent_idx,
                'start_idx', coalesce(get(ends, sent_idx - 1), 0),
                'n_tokens', stop - coalesce(get(ends, sent_idx - 1), 0))))""",
        )
    )


def build_entity_span_table(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row per named entity: ``post_id``, ``start_idx`` and ``end_idx``."""
    # With a plain inline, Spark would infer a non-empty filter on spans and run the match twice.
    return (
        gazetteer.with_spans(with_tokens(posts))
        .selectExpr("post_id", "inline_outer(spans)")
        .where("start_idx IS NOT NULL")
    )
