"""Exact, reproducible stratified splits and folds of ``(user_id, mbti)`` tables.

Quotas are computed on the driver from one count per class, far less data than the model file
holds. Author rows stay distributed, and no class is sorted in a single task.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quillprint.functions import named_columns
from quillprint.functions.vectors import array
from quillprint.operators.skew import broadcast_if_small, with_shuffled_position
from quillprint.session import create_local_table, materialize

SPLIT_NAMES = ("train", "validation", "test")
SEED = 42

# Holding out 21% for test and 24% of the rest for validation gives about 60:19:21 train:validation:test.
TEST_PERCENT = 21
VALIDATION_PERCENT = 24


def stratified_split(
    authors: DataFrame,
    test_percent: int = TEST_PERCENT,
    validation_percent: int = VALIDATION_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with one of ``SPLIT_NAMES``, stratified by label."""
    label_counts = _count_by_label(authors)
    test_quotas = allocate_label_quotas(label_counts, test_percent)
    remaining_counts = {
        label: count - test_quotas[label] for label, count in label_counts.items()
    }
    validation_quotas = allocate_label_quotas(remaining_counts, validation_percent)
    return _with_positions(
        authors, seed, test=test_quotas, validation=validation_quotas
    ).selectExpr(
        *authors.columns,
        """CASE WHEN position < test THEN 'test'
            WHEN position < test + validation THEN 'validation'
            ELSE 'train' END AS split""",
    )


def stratified_folds(authors: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, both per label and overall."""
    label_counts = _count_by_label(authors)
    label_offsets = dict(
        zip(label_counts, accumulate(label_counts.values(), initial=0), strict=False)
    )
    return _with_positions(authors, seed, label_start=label_offsets).selectExpr(
        *authors.columns, f"int((label_start + position) % {num_folds:d}) AS fold"
    )


def split_proportions(split_df: DataFrame) -> DataFrame:
    """Return, per label and split, the author count, its share of the label, and the split's overall share."""
    count_exprs = {name: f"count_if(split = '{name}')" for name in SPLIT_NAMES}
    per_label = materialize(
        split_df.groupBy("mbti").agg(*named_columns(size="count(*)", **count_exprs))
    )
    overall_shares = per_label.agg(
        struct(*named_columns(**{s: f"sum({s}) / sum(size)" for s in SPLIT_NAMES}))
    )
    split_structs = array(
        f"""struct('{name}' AS split, {name} AS authors, {name} / size AS label_share,
                   overall.{name} AS overall_share)""" for name in SPLIT_NAMES
    )
    return per_label.withColumn("overall", overall_shares.scalar()).selectExpr(
        "mbti", f"inline({split_structs})"
    )


def allocate_label_quotas(label_counts: dict[str, int], percent: int) -> dict[str, int]:
    """Allocate ``percent`` of all authors, rounded up, across labels by the largest remainder method.

    Each label gets its proportional share rounded down. Leftover slots go to the labels with the
    largest remainders, with ties broken by label order.
    """
    total_count = sum(label_counts.values())
    total_quota = (total_count * percent + 99) // 100
    shares = {
        label: divmod(count * total_quota, max(total_count, 1))
        for label, count in label_counts.items()
    }
    quotas = {label: base_quota for label, (base_quota, _) in shares.items()}
    by_remainder = sorted(shares, key=lambda label: (-shares[label][1], label))
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _count_by_label(authors: DataFrame) -> dict[str, int]:
    return dict(sorted(authors.groupBy("mbti").count().collect()))


def _with_positions(
    authors: DataFrame, seed: int, **per_label: dict[str, int]
) -> DataFrame:
    """Add each author's shuffled ``position`` within their label, plus one column per keyword argument."""
    labels = set().union(*per_label.values())
    rows = [
        {"mbti": label} | {c: values[label] for c, values in per_label.items()}
        for label in labels
    ]
    schema = ", ".join(["mbti string", *(f"{column} bigint" for column in per_label)])
    label_lookup = broadcast_if_small(
        create_local_table(authors.sparkSession, rows, schema)
    )
    return with_shuffled_position(authors, "mbti", "user_id", seed).join(
        label_lookup, "mbti"
    )
