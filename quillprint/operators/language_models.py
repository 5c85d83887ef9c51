"""Language models for ``ModelAnnotator``.

Each function returns a self-contained loader, which Spark serialises to its Python workers.
"""

import re
import string
from collections.abc import Callable

from quillprint.operators.annotators import LanguageModel, Token


def spacy_model(name: str = "de_core_news_sm") -> Callable[[], LanguageModel]:
    """Return a loader for a pretrained spaCy pipeline.

    Both spaCy and the pipeline must be installed on the executors.
    """

    def load() -> LanguageModel:
        try:
            import spacy
        except ImportError as exc:
            raise ImportError(
                f"The language model {name} needs the spacy package."
            ) from exc
        pipeline = spacy.load(name)

        def annotate(texts: list[str]):
            for document in pipeline.pipe(texts):
                yield [
                    (
                        token.text,
                        token.lemma_,
                        token.pos_,
                        token.ent_iob_,
                        bool(token.is_sent_start),
                    )
                    for token in document
                ]

        return annotate

    return load


def suffix_model(
    adjective_suffixes: tuple[str, ...] = ("lich", "ig"),
) -> Callable[[], LanguageModel]:
    """Return a loader for a rule-based model for low-resource languages.

    The model tokenises on whitespace, tags adjectives by suffix, and treats a capitalised token
    in mid-sentence as the start of a named entity.
    """

    def load() -> LanguageModel:
        tokenize = re.compile(r"[^ \t\r\n]+").findall
        lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

        def annotate_text(text: str) -> list[Token]:
            tokens, starts_sentence = [], True
            for form in tokenize(text):
                lemma = form.translate(lowercase_table)
                pos = "ADJ" if lemma.endswith(adjective_suffixes) else "X"
                ent_iob = "B" if "A" <= form[0] <= "Z" and not starts_sentence else "O"
                tokens.append((form, lemma, pos, ent_iob, starts_sentence))
                starts_sentence = form[-1] in ".!?"
            return tokens

        return lambda texts: map(annotate_text, texts)

    return load
