"""Tests for the held-out accuracy and edge-case behaviour of learned models."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from quillprint.columns import FEATURES
from quillprint.learning import clustering, discriminant, neighbours, words
from quillprint.learning.weights import fit_weights
from quillprint.operators import centroids
from quillprint.operators.evaluation import bootstrap_intervals
from quillprint.plans.retraining import ANNOTATED_FEATURES
from quillprint.plans.tuning import predict_tuned, train_weighted
from quillprint.queries.catalogue import REPORTS
from quillprint.queries.learning import (
    learned_lemmatizer,
    train_predict_learned_annotator,
)
from tests.brute_force import (
    fit,
    labels,
    predict,
    units,
    get_usable_labels,
    compute_feature_vectors,
)
from tests.builders import collect_sorted_rows, table
from tests.expected import assert_same_table, expected

AUTHORS_SCHEMA = "user_id bigint, mbti string, " + ", ".join(
    f"{name} double" for name in FEATURES
)
LEARNING_REPORTS = [
    name for name in REPORTS if re.search("learned|annotate_raw|mine_|induce_", name)
]


def majority_baseline_accuracy(archive):
    ((majority_label, _),) = Counter(
        get_usable_labels(archive, "corpus").values()
    ).most_common(1)
    return np.mean(
        [
            label == majority_label
            for label in get_usable_labels(archive, "gold").values()
        ]
    )


def accuracy(rows):
    return np.mean([row.gold == row.prediction for row in rows if row.gold is not None])


def f1(gold, predicted):
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def mean_auc(rows):
    auc_scores = []
    for axis in ("EI", "NS", "FT", "JP"):
        positive_scores, negative_scores = (
            [r.probability for r in rows if r.gold_letter == letter] for letter in axis
        )
        auc_scores.append(
            (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1)
            / 2
        )
    return np.mean(auc_scores)


def spans(rows, column):
    entity_spans = []
    for row in sorted(rows, key=lambda row: row[:2]):
        if row[column] == "B":
            entity_spans.append((row.text_id, row.idx, row.idx))
        elif (
            row[column] == "I"
            and entity_spans
            and entity_spans[-1][::2] == (row.text_id, row.idx - 1)
        ):
            entity_spans[-1] = (*entity_spans[-1][:2], row.idx)
        else:
            assert column == "gold" or row[column] == "O"
    return set(entity_spans)


def make_synthetic_authors(count, copies=0):
    """Generate authors that vary in four features; the first ``copies`` have identical features."""
    vectors = np.zeros((count, len(FEATURES)))
    vectors[copies:, 3:7] = np.random.default_rng(5).integers(
        0, 40, (count - copies, 4)
    )
    rows = [
        (n, "INTJ" if v[3] < 20 else "ENTP", *v) for n, v in enumerate(vectors.tolist())
    ]
    return table(rows, AUTHORS_SCHEMA), vectors


def test_learned_type_classifier(rows, archive):
    assert {row.user_id: row.gold for row in rows} == get_usable_labels(archive, "gold")
    assert all(0 < row.confidence <= 1 for row in rows)
    assert accuracy(rows) >= majority_baseline_accuracy(archive) + 0.2


def test_learned_text_classifier(rows, archive):
    assert {row.user_id: row.gold for row in rows} == get_usable_labels(archive, "gold")
    assert accuracy(rows) >= majority_baseline_accuracy(archive) + 0.12


def get_gold_axis_labels(labels_by_user):
    standard_labels = {
        u: label
        for u, label in labels_by_user.items()
        if re.fullmatch("[EI][NS][FT][JP]", label)
    }
    axes = ("EI", "NS", "FT", "JP")
    return sorted(
        (u, *pair) for u, label in standard_labels.items() for pair in zip(axes, label)
    )


def test_learned_axis_scores(rows, archive):
    assert [row[:3] for row in rows] == get_gold_axis_labels(
        get_usable_labels(archive, "gold")
    )
    assert mean_auc(rows) >= 0.82


def test_learned_description_scores(rows, archive):
    profiles = expected(archive, "profile_features").to_pylist()
    public_user_ids = {
        profile["user_id"] for profile in profiles if not profile["protected"]
    }
    gold = {
        user: label
        for user, label in labels(archive, "gold").items()
        if user in public_user_ids
    }
    assert [row[:3] for row in rows] == get_gold_axis_labels(gold)
    assert mean_auc(rows) >= 0.65


def test_learned_feature_weights(rows, archive):
    weight_by_feature = dict(rows)
    weights = np.array([weight_by_feature[name] for name in FEATURES])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    vectors = compute_feature_vectors(archive)
    gold = get_usable_labels(archive, "gold")
    model = fit(vectors, get_usable_labels(archive, "corpus"))

    def compute_accuracy(feature_weights):
        def predict_label(vector):
            return min(
                model, key=lambda label: abs(vector - model[label]) @ feature_weights
            )

        return np.mean(
            [predict_label(vectors[user]) == label for user, label in gold.items()]
        )

    assert compute_accuracy(weights) >= compute_accuracy(np.ones(len(FEATURES))) + 0.1


def test_learned_pos_tagger(rows):
    assert accuracy(rows) >= 0.95
    adjectives = (
        {r[:2] for r in rows if r[column] == "ADJ"} for column in ("gold", "prediction")
    )
    assert f1(*adjectives) >= 0.85


def read_annotated_posts(archive, subset):
    posts = pq.read_table(f"{archive}/tagged_posts.parquet").to_pylist()
    return [
        p | {"tokens": p["tokens"] or []} for p in posts if p["subset_name"] == subset
    ]


def test_learned_lemmatizer(rows):
    assert accuracy(rows) >= 0.93


def test_lemmatizer_generalizes_to_unseen_forms_with_large_training_set(
    spark, data_dir
):
    large_archive = str(data_dir / "sf0.1")
    train_forms = {
        token["form"]
        for post in read_annotated_posts(large_archive, "train")
        for token in post["tokens"]
    }
    rows = learned_lemmatizer(spark, large_archive).collect()
    assert accuracy([row for row in rows if row.form not in train_forms]) >= 0.55


def test_learned_entity_finder(rows):
    assert f1(spans(rows, "gold"), spans(rows, "prediction")) >= 0.85


def test_learned_annotator_features(rows, archive):
    learned_pdf = pd.DataFrame(row.asDict() for row in rows).set_index("user_id")
    rule_based_pdf = (
        expected(archive, "linguistic_features")
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    annotator_columns = ["vocab_size", "adjectives", "named_entities"]
    np.testing.assert_allclose(
        learned_pdf.drop(columns=annotator_columns),
        rule_based_pdf.drop(columns=annotator_columns),
    )
    assert (
        learned_pdf[annotator_columns].corrwith(rule_based_pdf[annotator_columns]).min()
        >= 0.7
    )


def test_train_predict_learned_annotator(rows, archive):
    rule_based_features = {
        row["user_id"]: row for row in expected(archive, "rounded_features").to_pylist()
    }
    rows_by_part = {
        part: [r for r in rows if r.part == part]
        for part in ("corpus", "gold", "check")
    }
    for name in ("corpus", "gold"):
        assert {
            row.user_id: row.mbti for row in rows_by_part[name]
        } == get_usable_labels(archive, name)
    vectors = {
        r.user_id: units(rule_based_features[r.user_id] | r.asDict())
        for r in rows
        if r.part != "check"
    }
    model = fit(vectors, get_usable_labels(archive, "corpus"))
    for row in rows:
        expected_prediction = (
            predict(vectors[row.user_id], model) if row.part == "gold" else (None, None)
        )
        assert row[-2:] == expected_prediction
    assert (deviations(rows_by_part["check"], archive) <= (0.025, 0.35, 0.45)).all()


def test_annotator_features_approximate_gold_values_with_large_training_set(
    spark, well_annotated
):
    rows = (
        train_predict_learned_annotator(spark, well_annotated)
        .orderBy("user_id")
        .collect()
    )
    check_rows = [row for row in rows if row.part == "check"]
    assert (deviations(check_rows, well_annotated) <= (0.01, 0.15, 0.25)).all()
    learned_pdf = pd.DataFrame(row.asDict() for row in rows if row.part != "check")
    rule_based_pdf = (
        expected(well_annotated, "rounded_features").to_pandas().set_index("user_id")
    )
    for name in ANNOTATED_FEATURES:
        assert (
            np.corrcoef(
                learned_pdf[name].rank(),
                rule_based_pdf[name][learned_pdf.user_id].rank(),
            )[0, 1]
            >= 0.6
        )


def deviations(check_rows, archive):
    held_out_pdf = pd.DataFrame(
        read_annotated_posts(archive, "test"), dtype=object
    ).dropna(subset="user_id")
    gold_features = []
    for _, posts in held_out_pdf.groupby("user_id"):
        tokens = sum(posts.tokens, [])
        alpha_tokens = [token for token in tokens if token["form"].isalpha()]
        lemmas = {token["lemma"] or token["form"] for token in alpha_tokens}
        counts = len(lemmas), [t["pos"] for t in alpha_tokens].count("ADJ")
        gold_features.append(
            np.array([*counts, [t["ent"] for t in tokens].count("B")]) / len(posts)
        )
    predicted_features = [
        [row[name] for name in ANNOTATED_FEATURES] for row in check_rows
    ]
    return np.abs(np.subtract(predicted_features, gold_features)).sum(axis=0) / np.sum(
        gold_features, axis=0
    )


@pytest.mark.parametrize("name", LEARNING_REPORTS)
def test_held_out_labels_do_not_leak_into_results(run_report, archive, falsified, name):
    def get_results_without_labels(folder):
        report = run_report(folder)
        return report.drop_columns(
            set(report.column_names) & {"gold", "gold_letter", "mbti"}
        )

    assert_same_table(
        get_results_without_labels(falsified), get_results_without_labels(archive)
    )


def test_bootstrap_preserves_sample_size_across_blocks(spark, monkeypatch):
    def compute_intervals(num_authors):
        predictions_df = spark.range(num_authors).selectExpr(
            "id AS user_id",
            "'A' AS prediction",
            "if(id % 2 = 0, 'A', 'B') AS gold",
            "1D AS error",
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                bootstrap_intervals(predictions_df).drop("scored")
            )
        ]

    for num_authors, block_rows in ((10_000, 4096), (49, 2)):
        monkeypatch.setattr(
            "quillprint.operators.evaluation.BOOTSTRAP_BLOCK_ROWS", block_rows
        )
        margin = 1.96 * 0.5 / num_authors**0.5
        expected_interval = pytest.approx(
            (0.5, 0.5 - margin, 0.5 + margin), abs=0.2 * margin
        )
        assert compute_intervals(num_authors) == [expected_interval, (1, 1, 1)]


def test_authors_without_known_terms_fall_back_to_majority_label(spark):
    schema = "user_id bigint, mbti string, text string"
    train_texts = [(n, "INTJ", "ruhe " * 50) for n in range(3)]
    train_texts += [(n, "INTP", "Fest " * 75) for n in (3, 4)]
    train_df = words.term_counts(table(train_texts, schema))
    test_texts = [(1, "ENTJ", None), (2, "ENTJ", "neu"), (3, "ENTJ", "fest")]
    test_df = words.term_counts(table(test_texts, schema))
    types_df = words.predict_types(test_df, words.fit_types(train_df))
    assert collect_sorted_rows(types_df, "user_id", "prediction") == [
        (1, "INTJ"),
        (2, "INTJ"),
        (3, "INTP"),
    ]
    axes_df = words.predict_axes(test_df, words.fit_axes(train_df)).where("user_id = 1")
    priors = {"EI": 0, "NS": 1, "FT": 0, "JP": 0.6}
    assert dict(collect_sorted_rows(axes_df, "axis", "probability")) == pytest.approx(
        priors
    )


def test_term_used_by_single_author_affects_prediction(spark):
    schema = "user_id bigint, mbti string, text string"
    train_texts = [
        (1, "INTJ", "ruhe " * 50),
        (2, "INTJ", "ruhe " * 50),
        (3, "INTP", "selten " * 100),
    ]
    model = words.fit_types(words.term_counts(table(train_texts, schema)))
    test_df = words.term_counts(table([(9, None, "selten")], schema))
    assert collect_sorted_rows(words.predict_types(test_df, model), "prediction") == [
        ("INTP",)
    ]


def test_models_are_independent_of_partitioning(spark):
    authors_df, _ = make_synthetic_authors(200, copies=70)
    model = centroids.fit(authors_df)
    coalesced_df = authors_df.coalesce(1)
    repartitioned_df = authors_df.repartition(3)
    assert collect_sorted_rows(
        discriminant.fit_axes(coalesced_df)
    ) == collect_sorted_rows(discriminant.fit_axes(repartitioned_df))
    weights = fit_weights(coalesced_df, model)
    assert weights == fit_weights(repartitioned_df, model)
    assert max(weights, key=weights.get) == FEATURES[3]


def test_saved_weights_suppress_uninformative_features(spark, tmp_path):
    authors_df, _ = make_synthetic_authors(200)
    noisy_df = authors_df.withColumn(FEATURES[4], authors_df[FEATURES[4]] * 1000)
    assert (
        accuracy(centroids.predict(noisy_df, centroids.fit(noisy_df)).collect()) < 0.7
    )
    train_weighted(noisy_df, str(tmp_path))
    assert accuracy(predict_tuned(noisy_df, str(tmp_path)).collect()) > 0.9


def test_nearest_neighbours_are_exact_with_duplicates_and_split_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 6)
    monkeypatch.setattr(neighbours, "TASK_ROWS", 70)
    authors_df, vectors = make_synthetic_authors(600, copies=200)
    distances = abs(vectors[:, None] - vectors).sum(axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    neighbours_df = neighbours.find_nearest_authors(
        authors_df, authors_df, count=3, slack=1
    )
    assert collect_sorted_rows(neighbours_df.drop("mbti")) == [
        (user, rank, neighbour, row[neighbour])
        for user, row in enumerate(distances)
        for rank, neighbour in enumerate(np.argsort(row, kind="stable")[:3], start=1)
    ]


def test_nearest_neighbours_returns_all_other_authors_when_fewer_than_k(spark):
    authors_df, _ = make_synthetic_authors(3)
    assert neighbours.find_nearest_authors(authors_df, authors_df).count() == 6


def test_authors_with_identical_features_share_a_cluster(spark):
    authors_df, _ = make_synthetic_authors(42, copies=40)
    rows = collect_sorted_rows(clustering.cluster_authors(authors_df))
    assert sorted(Counter(cluster for _, cluster, _ in rows).values()) == [1, 1, 40]
    assert {distance for _, _, distance in rows} == {0}
