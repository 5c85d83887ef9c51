"""Reference nearest-centroid classifier in plain Python, for reports that SQL cannot express."""

from fractions import Fraction

import numpy as np

from quillprint.columns import FEATURES
from tests.expected import expected

UNIT_SCALE = 100_000


def units(row):
    return np.array([round(row[name] * UNIT_SCALE) for name in FEATURES])


def compute_feature_vectors(folder):
    """Return each usable author's feature vector as fixed-point integers."""
    rows = expected(folder, "rounded_features").to_pylist()
    return {row["user_id"]: units(row) for row in rows}


def labels(folder, roster_name, query_name="labelled_authors"):
    """Return the label of each author on a roster, including unusable authors."""
    rows = expected(folder, query_name).to_pylist()
    return {
        row["user_id"]: row["mbti"] for row in rows if row["roster_name"] == roster_name
    }


def get_usable_labels(folder, roster_name):
    vectors = compute_feature_vectors(folder)
    return {
        user_id: label
        for user_id, label in labels(folder, roster_name).items()
        if user_id in vectors
    }


def fit(vectors, labels_by_user):
    model = {}
    for label in sorted(set(labels_by_user.values())):
        class_vectors = [
            vectors[user_id]
            for user_id, user_label in labels_by_user.items()
            if user_label == label
        ]
        means = (
            Fraction(int(total), len(class_vectors)) for total in sum(class_vectors)
        )
        model[label] = np.array([round(mean) for mean in means])
    return model


def predict(vector, model, feature_indices=slice(None)):
    """Return the label of the nearest centroid and the L1 distance to it."""
    distance, label = min(
        (abs(vector - centroid)[feature_indices].sum(), label)
        for label, centroid in model.items()
    )
    return label, distance / UNIT_SCALE
