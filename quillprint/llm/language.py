"""Language identification by hierarchical classification.

A first stage of one-vs-one linear support vector machines (SVMs) predicts the language family. A
second stage, trained only on that family, distinguishes its closely related languages. Features
are hashed byte n-grams of the full text. Each SVM is trained in its own task, and prediction
requires no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct, xxhash64

from quillprint.errors import InputError
from quillprint.llm.batches import (
    Shared,
    lengths_to_offsets,
    to_padded_bytes,
    set_default_arrow_batch_size,
    slice_by_bytes,
)
from quillprint.llm.documents import VALID_TEXT, unpack_struct, temp_column_name
from quillprint.operators.skew import broadcast_if_small, first_per_group, top_per_group
from quillprint.session import create_local_table, store

LabelGroups = list[list[str]]

UNDETERMINED = "und"
# The model is broadcast. With balanced families, this limit allows about 1,400 languages.
MAX_MODEL_BYTES = 512 * 2**20

# Two- and three-letter ISO 639 codes of closely related languages. A variant, such as pt-BR or
# srp_Latn, belongs to the family of its base language.
FAMILIES = {
    "germanic": """af da de en fy is lb nb nl nn no sv
        afr dan deu eng fry isl ltz nld nno nob nor swe""".split(),
    "romance": "ca es fr gl it oc pt ro cat fra glg ita oci por ron spa".split(),
    "slavic": """be bg bs cs hr mk pl ru sk sl sr uk
        bel bos bul ces hrv mkd pol rus slk slv srp ukr""".split(),
    "baltic": "lt lv lav lit".split(),
    "celtic": "br cy ga gd bre cym gla gle".split(),
    "finnic": "et fi est fin".split(),
    "indic": "bn gu hi mr ne pa ur ben guj hin mar nep pan urd".split(),
    "malayic": "id ms ind msa".split(),
    "turkic": "az kk ky tr tt uz aze kaz kir tat tur uzb".split(),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_BYTES_PER_SVM = 4 * _NUM_FEATURES
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**19
_PENALTY = 10.0
_TOLERANCE = 0.01
# Maps a margin of 1, where the support vectors lie, to a score of 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, in ``itertools.combinations`` order."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per row, the index of the class with the most votes and its minimum margin."""
        margins = features @ self.weights.T
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.full_like(votes, np.inf)
        for margin, pair in zip(margins.T, combinations(range(len(self.classes)), 2)):
            for class_index, class_margin in zip(pair, (margin, -margin)):
                votes[:, class_index] += class_margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], class_margin
                )
        predictions = np.argmax(votes + np.tanh(min_margins) / 2, axis=1)
        return predictions, min_margins[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_rows):
            features = _features(texts.take(valid_rows))
            family, family_margin = self.families.decide(features)
            for index, classifier in enumerate(self.languages):
                in_family = family == index
                language, margin = classifier.decide(features[in_family])
                margin = np.minimum(margin, family_margin[in_family])
                labels[valid_rows[in_family]] = np.array(classifier.classes, object)[
                    language
                ]
                scores[valid_rows[in_family]] = 1 / (1 + np.exp(-_SCORE_SLOPE * margin))
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(6))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 1000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Labels not in ``families`` are clustered into additional families by n-gram similarity. Each
    SVM is trained on at most ``examples_per_class`` full texts per class, sampled by smallest hash.
    Rows with a null label or no letters are ignored, and duplicate texts count once. If no usable
    rows remain, the model has no languages. Raises ``InputError`` if the SVM weights would exceed
    ``MAX_MODEL_BYTES``.
    """
    spark = labelled_df.sparkSession
    set_default_arrow_batch_size(spark)
    texts_df = labelled_df.selectExpr(
        "CAST(lang AS string) AS lang", f"{VALID_TEXT} AS text"
    )
    texts_df = texts_df.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    texts_df = texts_df.withColumn("draw", xxhash64("text"))
    hashes_df = store(texts_df.select("lang", "draw").distinct(), "draws")
    counts_df = hashes_df.groupBy("lang").count()
    labels = counts_df.select("lang").take(MAX_MODEL_BYTES // _BYTES_PER_SVM + 1)
    _check_model_size(len(labels))
    # Hashes are uniform, so this prefilter keeps about twice the required rows before each
    # language is shuffled to a single task.
    is_candidate = f"(draw / pow(2, 64) + 0.5) * count < {2 * examples_per_class + 100}"
    candidates_df = (
        hashes_df.join(broadcast(counts_df), "lang").filter(is_candidate).drop("count")
    )
    sample_keys_df = store(
        top_per_group(candidates_df, ["lang"], "draw", examples_per_class, "rank"),
        "chosen",
    )
    sampled_df = texts_df.join(broadcast_if_small(sample_keys_df), ["lang", "draw"])
    examples_df = first_per_group(sampled_df, ["lang", "draw"], "text").mapInArrow(
        _extract_sparse_features,
        "lang string, rank int, indices array<short>, values array<float>",
    )

    known_groups, unknown_groups = _group_labels(
        [label for (label,) in labels], families
    )
    if len(unknown_groups) > 2:
        examples_df = store(examples_df, "examples")
        unknown_groups = _cluster_languages(unknown_groups, examples_df)
    groups = sorted(known_groups + unknown_groups)
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    _check_model_size(sum(math.comb(len(classes), 2) for classes in class_sets))
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignments = [
        {
            "duel": pair_id,
            "lang": language,
            "sign": sign,
            "quota": examples_per_class // len(class_labels),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, class_labels in zip((1, -1), pair)
        for language in class_labels
    ]
    assignments_df = create_local_table(
        spark, assignments, "duel int, lang string, sign int, quota int"
    )
    svms_df = (
        examples_df.join(broadcast(assignments_df), "lang")
        .filter("rank <= greatest(quota, 1)")
        .groupBy("duel")
        .applyInArrow(_fit_svm, "duel int, weights binary")
    )
    svm_weights = (
        np.frombuffer(weights, np.float32) for _, weights in sorted(svms_df.collect())
    )
    classifiers = [
        OneVsOneClassifier(
            ["+".join(class_labels) for class_labels in classes],
            np.array([next(svm_weights) for _ in combinations(classes, 2)]).reshape(
                -1, _NUM_FEATURES
            ),
        )
        for classes in class_sets
    ]
    return LanguageModel(classifiers[0], classifiers[1:])


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, using only its ``text``.

    The score ranges from 0 to 1 and increases with the predicted class's minimum margin; it exceeds
    0.5 if that class won every pairwise comparison. Tied votes are broken by larger margin, then by
    label order. Text that is null or has no letters gets ``und`` with score 0, as does all text if
    the model has no languages. Text is never truncated. Duplicate rows are preserved, as are other
    columns unless overwritten by a result column of the same name. Empty input gives empty output.
    """
    set_default_arrow_batch_size(docs_df.sparkSession)
    shared_model = Shared(docs_df.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shared_model.value.predict(texts[chunk]) for chunk in _chunk_texts(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it twice when the result
    # is filtered.
    prediction = predict.asNondeterministic()(expr(VALID_TEXT))
    struct_column = temp_column_name()
    return unpack_struct(
        docs_df.withColumn(struct_column, prediction),
        struct_column,
        ["lang_pred", "score"],
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.55
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving the schema.

    The default threshold rejects only near ties, such as text split evenly between two languages.
    A model with no languages cannot score text, so only rows without letters are dropped.
    """
    if not model.languages:
        return docs_df.filter(rf"{VALID_TEXT} RLIKE r'\p{{L}}'")
    scored_df = identify_languages(
        docs_df.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_confident).select("row.*")


def _check_model_size(num_svms: int) -> None:
    if num_svms * _BYTES_PER_SVM > MAX_MODEL_BYTES:
        raise InputError(
            "There are too many languages for one model; clean the labels."
        )


def _group_labels(
    labels: list[str], families: Mapping[str, Sequence[str]]
) -> tuple[LabelGroups, LabelGroups]:
    """Group labels by family, and group those with no known family by base language code."""
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    known_groups = defaultdict(list)
    unknown_groups = defaultdict(list)
    for label in sorted(labels):
        code = re.split("[-_]", label)[0].lower()
        family = family_by_code.get(label) or family_by_code.get(code)
        (known_groups[family] if family else unknown_groups[code]).append(label)
    return list(known_groups.values()), list(unknown_groups.values())


def _cluster_languages(languages: LabelGroups, examples: DataFrame) -> LabelGroups:
    """Cluster languages by cosine similarity, targeting the family count that needs fewest SVMs."""

    def compute_profile(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        indices, values = (
            pc.list_flatten(table[name]) for name in ("indices", "values")
        )
        feature_sums = np.bincount(indices, values, _NUM_FEATURES).astype(np.float32)
        return pa.table(
            {"lang": table["lang"][:1], "profile": [feature_sums.tobytes()]}
        )

    profile_rows = (
        examples.groupBy("lang")
        .applyInArrow(compute_profile, "lang string, profile binary")
        .collect()
    )
    profile_by_label = {
        label: np.frombuffer(values, np.float32) for label, values in profile_rows
    }
    profiles = np.array(
        [sum(map(profile_by_label.get, labels)) for labels in languages]
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    pairs = np.triu_indices(len(languages), 1)
    pairs_by_similarity = np.transpose(pairs)[
        np.argsort(-(profiles @ profiles.T)[pairs], kind="stable")
    ]

    target_clusters = math.ceil((len(languages) ** 2 / 2) ** (1 / 3))
    num_clusters = len(languages)
    cluster_ids = np.arange(len(languages))
    sizes = np.ones(len(languages), int)
    for pair in pairs_by_similarity:
        left, right = cluster_ids[pair]
        if (
            left != right
            and sizes[left] + sizes[right] <= 2 * len(languages) / target_clusters
        ):
            cluster_ids[cluster_ids == right], sizes[left] = (
                left,
                sizes[left] + sizes[right],
            )
            num_clusters -= 1
        if num_clusters <= target_clusters:
            break
    groups = defaultdict(list)
    for cluster_id, labels in zip(cluster_ids.tolist(), languages):
        groups[cluster_id] += labels
    return list(groups.values())


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Slice texts by byte size, with a per-row overhead since even short texts get a full feature row."""
    return slice_by_bytes(texts, _CHUNK_BYTES, row_bytes=_NUM_FEATURES // 2)


def _features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed n-gram relative frequencies, so each row has unit L2 norm."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    content, offsets = to_padded_bytes(pc.utf8_lower(texts), padding, "")
    non_letters = bytes(byte for byte in range(128) if not chr(byte).isalpha())
    letters = content.tobytes().translate(
        bytes.maketrans(non_letters, b" " * len(non_letters))
    )
    # Read four bytes at every offset to get the longest n-grams, then mask to get the shorter ones.
    ngrams = np.ndarray(len(content), "<u4", letters + padding.encode(), strides=(1,))
    masks = np.array([[256**n - 1] for n in range(2, _MAX_NGRAM_LENGTH + 1)], np.uint32)
    counts = 0
    for start in range(0, len(content), 2 * _CHUNK_BYTES):
        end = start + 2 * _CHUNK_BYTES
        buckets = (ngrams[start:end].copy() & masks) * _HASH_MULTIPLIER >> np.uint32(
            32 - _FEATURE_BITS
        )
        row_offsets = np.repeat(
            np.arange(len(texts)) * _NUM_FEATURES, np.diff(offsets.clip(start, end))
        )
        counts += np.bincount(
            (row_offsets + buckets).ravel(), minlength=len(texts) * _NUM_FEATURES
        )
    return np.sqrt(
        counts.reshape(-1, _NUM_FEATURES) / np.diff(offsets)[:, None] / len(masks)
    )


def _extract_sparse_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _chunk_texts(batch["text"]):
            features = _features(batch["text"][chunk])
            offsets = lengths_to_offsets(np.count_nonzero(features, axis=1))
            nonzero = np.nonzero(features)
            yield pa.record_batch(
                {
                    "lang": batch["lang"][chunk],
                    "rank": batch["rank"][chunk],
                    "indices": pa.ListArray.from_arrays(
                        offsets, nonzero[1].astype(np.int16)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, features[nonzero].astype("f4")
                    ),
                }
            )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss, running dual coordinate descent to convergence."""
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    lengths = pc.list_value_length(examples["indices"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    indices = pc.list_flatten(examples["indices"]).to_numpy()
    signs = np.repeat(examples["sign"].to_numpy().astype(np.float32), lengths)
    values = pc.list_flatten(examples["values"]).to_numpy() * signs
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(lengths))
    ridge = 0.5 / _PENALTY
    rng = np.random.default_rng(0)
    while True:
        gradients = (
            np.add.reduceat(weights[indices] * values, offsets[:-1]) - 1 + ridge * duals
        )
        violates_kkt = (gradients < -_TOLERANCE) | (
            (gradients > _TOLERANCE) & (duals > 0)
        )
        if not violates_kkt.any():
            weight_bytes = weights.astype(np.float32).tobytes()
            return pa.table({"duel": examples["duel"][:1], "weights": [weight_bytes]})
        for row in rng.permutation(
            np.flatnonzero(violates_kkt | (duals > 0)).repeat(4)
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            gradient = (
                weights[indices[row_slice]] @ values[row_slice] - 1 + ridge * duals[row]
            )
            step = max(-gradient / (1 + ridge), -duals[row])
            duals[row] += step
            weights[indices[row_slice]] += step * values[row_slice]
