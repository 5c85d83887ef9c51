"""Text annotation and vocabulary statistics reports."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.functions.text import token_kind
from quillprint.operators import annotators, features, vocabulary
from quillprint.operators.language_models import suffix_model
from quillprint.operators.rosters import TRAINING_ROSTER
from quillprint.queries.inputs import Inputs


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each post into one row per token, with its position."""
    return annotators.token_table(Inputs(spark, folder).posts(), "post_id")


def segment_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each post into one row per sentence, with its start token and length."""
    return annotators.build_sentence_table(Inputs(spark, folder).posts())


def classify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each token a single class, such as word, number or emoticon."""
    return tokenize_posts(spark, folder).selectExpr(
        "*", f"{token_kind('token')} AS kind"
    )


def lemmatize_and_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each token's lemma and POS tag in the lexicon."""
    tokens = Inputs(spark, folder).lexicon().look_up(tokenize_posts(spark, folder))
    return tokens.drop("kind", "is_known")


def entity_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find gazetteer entity spans in each post, merging overlapping matches."""
    inputs = Inputs(spark, folder)
    return annotators.build_entity_span_table(inputs.posts(), inputs.gazetteer())


def post_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-post counts that are aggregated into linguistic features."""
    inputs = Inputs(spark, folder)
    annotator = annotators.RuleAnnotator(inputs.lexicon(), inputs.gazetteer())
    return features.post_text_counts(inputs.posts(), annotator)


def custom_annotator(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each token with a Python language model, in this case the suffix model."""
    return annotators.ModelAnnotator(suffix_model()).token_table(
        Inputs(spark, folder).posts()
    )


def lexicon_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary words, which inflate vocabulary size and lower adjective counts."""
    inputs = Inputs(spark, folder)
    return vocabulary.lexicon_gaps(inputs.original_posts(), inputs.lexicon())


def lexicon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure lexicon lookup accuracy against hand-annotated lemmas and POS tags."""
    inputs = Inputs(spark, folder)
    return vocabulary.lexicon_accuracy(inputs.table("tagged_posts"), inputs.lexicon())


def distinctive_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive lemmas for each type's training authors."""
    inputs = Inputs(spark, folder)
    authors = inputs.labelled(TRAINING_ROSTER)
    posts = inputs.corpus.retained_posts(authors).join(authors, "user_id")
    return vocabulary.distinctive_lemmas(posts, inputs.lexicon())


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each author's distinct lemma count over their full post history."""
    inputs = Inputs(spark, folder)
    return vocabulary.estimate_vocabulary_sizes(
        inputs.original_posts(), inputs.lexicon()
    )


def approx_frequent_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lemmas that account for at least 0.1% of all words."""
    inputs = Inputs(spark, folder)
    return vocabulary.frequent_lemmas(inputs.original_posts(), inputs.lexicon())
