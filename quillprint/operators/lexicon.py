"""Lookup-based lemmatisation and part-of-speech tagging."""

from functools import cached_property

from pyspark.sql import DataFrame

from quillprint.functions.text import token_kind
from quillprint.operators.skew import broadcast_if_small


class Lexicon:
    """Case-sensitive token lookup in a ``(form, lemma, pos)`` table with one row per form."""

    def __init__(self, table: DataFrame):
        self._table = table

    def look_up(self, tokens: DataFrame) -> DataFrame:
        """Add ``lemma``, ``pos``, ``kind`` and ``is_known`` to rows with a ``token``.

        If the lexicon has no value for a token, ``lemma`` defaults to the token and ``pos`` to ``X``.
        """
        return tokens.join(self._entries, "token", "left").selectExpr(
            *tokens.columns,
            "coalesce(lemma, token) AS lemma",
            "coalesce(pos, 'X') AS pos",
            f"coalesce(kind, {token_kind('token')}) AS kind",
            "kind IS NOT NULL AS is_known",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        # Precompute the kind of each form so that most tokens skip pattern matching.
        return broadcast_if_small(self._table).selectExpr(
            "form AS token", "lemma", "pos", f"{token_kind('form')} AS kind"
        )
