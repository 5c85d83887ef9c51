"""Tests for the nearest-centroid classifier and stratified splits, using hand-computed values."""

from collections import Counter
from fractions import Fraction

import pytest

from quillprint import InputError
from quillprint.functions.numbers import divide_half_even, exact
from quillprint.operators import centroids, evaluation, splits
from quillprint.operators.nearest import Centroids
from tests.builders import collect_sorted_rows, table

XY_FEATURES = ("x", "y")
POINTS_SCHEMA = "user_id bigint, mbti string, x double, y double"


@pytest.fixture
def model(spark):
    train_rows = [
        (1, "ENFP", 0, 0),
        (2, "ENFP", 2, 4),
        (3, "INTJ", 4, 2),
        (4, "INTJ", 6, 6),
    ]
    return centroids.fit(table(train_rows, POINTS_SCHEMA), XY_FEATURES)


def make_authors_with_class_sizes(**sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return table(enumerate(labels), "user_id bigint, mbti string")


def test_centroids_are_class_means(model):
    assert collect_sorted_rows(model) == [("ENFP", 1, 2), ("INTJ", 5, 4)]


def test_predict_uses_manhattan_distance_and_breaks_ties_by_label_order(model):
    gold = [(1, "ENFP", 1, 1), (2, "INTJ", 6, 4), (3, "INTJ", 3, 3), (4, "ISTP", 1, 10)]
    predictions_df = centroids.predict(table(gold, POINTS_SCHEMA), model, XY_FEATURES)
    assert collect_sorted_rows(predictions_df) == [
        (1, "ENFP", "ENFP", 1),
        (2, "INTJ", "INTJ", 1),
        (3, "ENFP", "INTJ", 3),
        (4, "ENFP", "ISTP", 8),
    ]
    assert collect_sorted_rows(evaluation.compute_metrics(predictions_df)) == [
        (4, 2, 0.5, 3.25)
    ]


def test_ties_use_exact_arithmetic_and_are_broken_by_model_order(spark):
    # In floating point, 0.1 + 0.2 exceeds 0.3.
    rows = [(1, "A", 0.3, 0), (0, "Z", 0.1, 0.2)]
    model_df = table(rows, "model_order int, mbti string, x double, y double")
    origin_df = table([(1, 0, 0)], "user_id bigint, x double, y double")
    assert collect_sorted_rows(centroids.predict(origin_df, model_df, XY_FEATURES)) == [
        (1, "Z", 0.3)
    ]


@pytest.mark.parametrize("in_blocks", [False, True])
def test_distances_within_tolerance_count_as_ties(spark, request, in_blocks):
    if in_blocks:
        request.getfixturevalue("nothing_is_small")
    centroid_rows = enumerate([[5.0], [1.15], [1.09], [1.05], [9.0], [1.0], [1.01]])
    model = Centroids(table(centroid_rows, "label int, vector array<double>"))
    origin_df = table([(1, [0.0])], "user_id bigint, vector array<double>")

    def find_nearest(**options):
        return collect_sorted_rows(
            model.nearest(origin_df, **options), "nearest.label", "nearest.distance"
        )

    assert find_nearest() == [(5, 1.0)]
    assert find_nearest(tolerance=0.1) == [(2, 1.09)]
    assert find_nearest(distance="double(NULL)") == [(None, None)]


def test_divide_half_even_matches_fraction_rounding(spark):
    cases = [
        (total, n) for total in (*range(-9, 10), 10**18 + 1) for n in (1, 2, 3, 4, 2000)
    ]
    quotient = divide_half_even(exact("total"), "count")
    assert collect_sorted_rows(
        table(cases, "total bigint, count bigint").selectExpr("*", quotient)
    ) == sorted(
        (total, count, float(round(Fraction(total, count)))) for total, count in cases
    )


def test_rejects_invalid_models_and_mismatched_features(model):
    points_df = table([(1, "ENFP", 1, 1)], POINTS_SCHEMA)
    with pytest.raises(InputError, match="differ in y, z"):
        centroids.predict(points_df, model.withColumnRenamed("y", "z"), XY_FEATURES)
    with pytest.raises(InputError, match="lacks the features y"):
        centroids.predict(points_df.drop("y"), model, XY_FEATURES)
    with pytest.raises(InputError, match="no rows"):
        centroids.predict(points_df, model.limit(0), XY_FEATURES)
    with pytest.raises(InputError, match="repeated label"):
        centroids.validate_model(model.union(model), XY_FEATURES)


@pytest.mark.parametrize(
    ("row", "message"),
    [((1, "A", None, 0), "null or NaN"), ((1, None, 0, 0), "has no label")],
)
def test_fit_rejects_null_features_and_labels(spark, row, message):
    with pytest.raises(Exception, match=message):
        centroids.fit(table([row], POINTS_SCHEMA), XY_FEATURES).collect()


def test_axis_accuracy_returns_all_axes_without_standard_types(spark):
    predictions_df = table([("infp", "INFP")], "gold string, prediction string")
    assert collect_sorted_rows(evaluation.axis_accuracy(predictions_df)) == [
        (axis, 0, 0, None, None) for axis in ("EI", "FT", "JP", "NS")
    ]


def test_stratified_split_sizes_per_label(spark):
    split_df = splits.stratified_split(make_authors_with_class_sizes(A=50, B=30, C=20))
    sizes = Counter(collect_sorted_rows(split_df, "mbti", "split"))
    assert {
        label: [sizes[label, split] for split in splits.SPLIT_NAMES] for label in "ABC"
    } == {
        "A": [30, 9, 11],
        "B": [18, 6, 6],
        "C": [12, 4, 4],
    }


def test_stratified_split_breaks_remainder_ties_by_label_order(spark):
    split_df = splits.stratified_split(
        make_authors_with_class_sizes(a=1, B=1, C=1, D=1, E=1)
    )
    assert [split for _, split in collect_sorted_rows(split_df, "mbti", "split")] == [
        *("test", "test", "validation", "train", "train")
    ]


def test_stratified_split_depends_on_seed_not_partitioning(spark):
    authors_df = make_authors_with_class_sizes(A=600, B=400)
    assignments = collect_sorted_rows(splits.stratified_split(authors_df))
    assert assignments == collect_sorted_rows(
        splits.stratified_split(authors_df.repartition(7))
    )
    assert assignments != collect_sorted_rows(
        splits.stratified_split(authors_df, seed=1)
    )
    test_user_ids = [
        user for user, label, split in assignments if (label, split) == ("A", "test")
    ]
    assert sum(test_user_ids) / len(test_user_ids) == pytest.approx(300, abs=50)


def test_folds_are_balanced_per_label_and_overall(spark):
    folds = collect_sorted_rows(
        splits.stratified_folds(make_authors_with_class_sizes(A=7, B=3, C=1, D=12), 5),
        "mbti",
        "fold",
    )
    for labels in ("A", "B", "C", "D", "ABCD"):
        sizes = [
            sum(label in labels and fold == n for label, fold in folds)
            for n in range(5)
        ]
        assert max(sizes) - min(sizes) <= 1
