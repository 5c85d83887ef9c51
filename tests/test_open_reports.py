"""Brute-force checks for reports that are iterative, approximate or have several valid outputs."""

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import regex

from quillprint.columns import FEATURES
from quillprint.queries.inputs import Inputs
from tests.brute_force import (
    UNIT_SCALE,
    fit,
    labels,
    predict,
    units,
    get_usable_labels,
    compute_feature_vectors,
)
from tests.expected import expected


@pytest.fixture(scope="module")
def points(archive):
    return compute_feature_vectors(archive)


@pytest.fixture(scope="module")
def training(archive):
    return get_usable_labels(archive, "corpus")


@pytest.fixture(scope="module")
def unlabelled(spark, archive, points):
    return {
        user for (user,) in Inputs(spark, archive).listed("inference").collect()
    } & set(points)


def assert_quotas(archive, split_rows):
    roster_labels = labels(archive, "corpus", "file_labels")
    assert sorted((row.user_id, row.mbti) for row in split_rows) == sorted(
        roster_labels.items()
    )
    quotas = expected(archive, "split_proportions").to_pylist()
    assert Counter((row.mbti, row.split) for row in split_rows) == Counter(
        {(row["mbti"], row["split"]): row["authors"] for row in quotas}
    )


def test_split_roster(rows, archive):
    assert_quotas(archive, rows)


def test_split_train_evaluate(rows, archive, points):
    assert_quotas(archive, rows)
    usable_rows = [row for row in rows if row.user_id in points]
    model = fit(
        points, {row.user_id: row.mbti for row in usable_rows if row.split == "train"}
    )
    test_rows = [row for row in usable_rows if row.split == "test"]
    assert {
        r.user_id: (r.prediction, r.error) for r in rows if r.error is not None
    } == {row.user_id: predict(points[row.user_id], model) for row in test_rows}
    ((accuracy, mean_error),) = {(row.accuracy, row.mean_error) for row in rows}
    assert accuracy == np.mean([row.prediction == row.mbti for row in test_rows])
    assert mean_error == pytest.approx(np.mean([row.error for row in test_rows]))


def test_tune_on_validation(rows, archive):
    assert_quotas(archive, rows)
    sweep_rows = expected(archive, "swept_features").to_pylist()

    def predict_held_out(limit, is_scaled):
        points = {
            row["user_id"]: units(row) for row in sweep_rows if row["variant"] == limit
        }
        usable_rows = [row for row in rows if row.user_id in points]
        train = {row.user_id: row.mbti for row in usable_rows if row.split == "train"}
        scales = np.std([points[user] for user in train], axis=0) / UNIT_SCALE
        weights = 1 / np.where(scales > 0, scales, np.inf) if is_scaled else 1
        model = {label: mean * weights for label, mean in fit(points, train).items()}
        held_out = (row for row in usable_rows if row.split != "train")
        return {row: predict(points[row.user_id] * weights, model) for row in held_out}

    def score_split(params, split):
        return [
            row.mbti == p[0]
            for row, p in predict_held_out(*params).items()
            if row.split == split
        ]

    param_grid = product((10, 30, 60, 120, 240), (False, True))
    best_params = max(
        param_grid, key=lambda params: sum(score_split(params, "validation"))
    )
    assert {row[-3:] for row in rows} == {
        (*best_params, np.mean(score_split(best_params, "test")))
    }
    expected_predictions = predict_held_out(*best_params)
    assert all(
        row[3:5] == pytest.approx(expected_predictions.get(row, (None, None)))
        for row in rows
    )


def test_cross_validate(rows, archive, points, training):
    assert sorted((row.user_id, row.gold) for row in rows) == sorted(training.items())
    for fold in range(5):
        model = fit(points, {row.user_id: row.gold for row in rows if row.fold != fold})
        held_out = [row for row in rows if row.fold == fold]
        assert abs(len(held_out) - len(rows) / 5) < 1
        accuracy = np.mean([row.prediction == row.gold for row in held_out])
        for row in held_out:
            assert row[3:] == (*predict(points[row.user_id], model), accuracy)


def test_forward_feature_selection(rows, archive, points, training):
    model = fit(points, training)
    gold = get_usable_labels(archive, "gold")

    def count_correct(authors, indices):
        return sum(
            predict(points[u], model, indices)[0] == label
            for u, label in authors.items()
        )

    selected, steps = [], []
    while candidates := [
        index for index in range(len(FEATURES)) if index not in selected
    ]:
        selected.append(
            max(
                candidates,
                key=lambda index: count_correct(training, [*selected, index]),
            )
        )
        if steps and count_correct(training, selected) <= steps[-1][2]:
            break
        counts = count_correct(training, selected), count_correct(gold, selected)
        steps.append((len(selected), FEATURES[selected[-1]], *counts))
    assert rows == steps


def test_self_train_centroids(rows, archive, points, training, unlabelled):
    pool = unlabelled - set(training)
    pseudo_labels = {}
    history = []
    while len(history) < 10:
        model = fit(points, training | pseudo_labels)
        history.append({user: predict(points[user], model) for user in pool})
        previous_labels = pseudo_labels
        pseudo_labels = {user: label for user, (label, _) in history[-1].items()}
        if len(history) > 1 and pseudo_labels == previous_labels:
            break
    assert rows == sorted(
        (user, history[0][user][0], *history[-1][user], len(history)) for user in pool
    )


def test_cluster_authors(rows, archive, points):
    def median(users):
        return np.quantile(
            [points[user] for user in users], 0.5, axis=0, method="lower"
        )

    users = [user for user, _, _ in rows]
    assert users == sorted(expected(archive, "author_features")["user_id"].to_pylist())
    centres = {
        n: median(u for u, cluster, _ in rows if cluster == n)
        for n in {row[1] for row in rows}
    }
    assert set(centres) == set(range(len(centres))) and len(centres) <= 16
    assert all(
        distance == abs(points[u] - centres[n]).sum() / UNIT_SCALE
        for u, n, distance in rows
    )
    assert (
        np.mean([distance == predict(points[u], centres)[1] for u, _, distance in rows])
        >= 0.98
    )
    global_median = median(users)
    single_cluster_cost = (
        sum(abs(points[user] - global_median).sum() for user in users) / UNIT_SCALE
    )
    assert sum(distance for _, _, distance in rows) <= 0.6 * single_cluster_cost


def test_similar_authors(rows, archive, points, training, unlabelled):
    neighbours_by_user = defaultdict(list)
    for user, rank, neighbour, label, distance in rows:
        neighbours_by_user[user].append((distance, neighbour))
        assert (rank, label) == (len(neighbours_by_user[user]), training[neighbour])
    assert set(neighbours_by_user) == unlabelled
    in_top_k = []
    for user, neighbours in neighbours_by_user.items():
        candidates = set(training) - {user}
        exact = sorted(
            (abs(points[user] - points[other]).sum() / UNIT_SCALE, other)
            for other in candidates
        )
        assert len(neighbours) == 10 and neighbours == sorted(
            set(neighbours) & set(exact)
        )
        in_top_k += [distance <= exact[9][0] for distance, _ in neighbours]
    assert np.mean(in_top_k) >= 0.97


def test_accuracy_interval(rows, archive):
    predictions = expected(archive, "predict_gold").to_pandas()
    is_correct = predictions.prediction == predictions.gold
    samples = {"accuracy": is_correct, "mean_error": predictions.error}
    assert [row[0] for row in rows] == list(samples)
    for metric, n_scored, estimate, lower, upper in rows:
        values = samples[metric].to_numpy(float)
        assert (n_scored, estimate) == (len(values), pytest.approx(values.mean()))
        bootstrap_means = (
            np.random.default_rng(0).choice(values, (20_000, n_scored)).mean(axis=1)
        )
        bounds = np.quantile(bootstrap_means, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_approx_feature_quantiles(rows, archive, points, training):
    assert len(rows) == len(set(training.values())) * len(FEATURES)
    for label, feature, n, *estimates in rows:
        column = FEATURES.index(feature)
        values = sorted(
            points[u][column] / UNIT_SCALE
            for u, user_label in training.items()
            if user_label == label
        )
        assert n == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            within_tolerance = [
                v
                for i, v in enumerate(values, 1)
                if abs(i - quantile * n) <= 0.01 * n + 1
            ]
            assert estimate in within_tolerance


def test_approx_vocabulary(rows, archive):
    posts = expected(archive, "flatten_posts").to_pylist()
    originals = [
        post for post in posts if not post["is_repost"] and post["user_id"] is not None
    ]
    author_by_post = {post["post_id"]: post["user_id"] for post in originals}
    lemmas = defaultdict(set)
    for occurrence in expected(archive, "word_uses").to_pylist():
        lemmas[author_by_post.get(occurrence["post_id"])].add(occurrence["lemma"])
    assert {row.user_id: row.n_posts for row in rows} == Counter(
        author_by_post.values()
    )
    for user, _, estimate in rows:
        assert estimate == pytest.approx(len(lemmas[user]), rel=0.05)


def kind(token):
    patterns = {
        "alpha": r"\p{L}+",
        "question": r"\?",
        "exclamation": "!",
        "emoticon": r"(?=.*:)\p{P}{2,}",
        "punct": r"\p{P}+",
        "number": r"[-+±~]?([.,]*\p{Nd}[\p{Nd}.,]*)(/(?1))?",
        "other": r"[\x00-\x7F]+",
        "special": ".+",
    }
    return next(
        name for name, pattern in patterns.items() if regex.fullmatch(pattern, token)
    )


def test_custom_annotator(rows, archive):
    expected_rows = []
    for post in expected(archive, "texts").to_pylist():
        tokens = re.findall(r"[^ \t\r\n]+", post["text"] or "")
        sentence = 0
        for idx, token in enumerate(tokens):
            lemma = token.encode().lower().decode()
            is_name = bool(
                idx and tokens[idx - 1][-1] not in ".!?" and re.match("[A-Z]", token)
            )
            pos = "ADJ" if lemma[-4:] == "lich" or lemma[-2:] == "ig" else "X"
            expected_rows.append(
                (
                    post["post_id"],
                    idx,
                    token,
                    sentence,
                    kind(token),
                    lemma,
                    pos,
                    is_name,
                )
            )
            sentence += token[-1] in ".!?"
    assert rows == sorted(expected_rows)
