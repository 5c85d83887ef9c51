"""Read and write nearest-centroid models as TSV: an unnamed row index, ``mbti`` and the features.

Cells are never quoted, so a label that is empty or contains a tab or line break is written as a
placeholder. A hidden sidecar file maps placeholders back to their labels.
"""

import hashlib
import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import FEATURES
from quillprint.errors import InputError
from quillprint.functions.numbers import feature_vector
from quillprint.functions.vectors import string_array
from quillprint.session import create_local_table
from quillprint.sources.files import (
    read_files,
    require_extension,
    materialize_and_log_rejections,
)
from quillprint.sources.filesystem import FileSystem
from quillprint.sources.outputs import read_published_metadata, publishing

MODEL_EXTENSION = ".tsv"
REJECTION_REASONS = (
    "bad_extension",
    "bad_header",
    "no_rows",
    "bad_value",
    "repeated_label",
)

_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PARSED_SCHEMA = (
    "file_name string, centroids array<struct<mbti: string, means: array<double>>>"
)


def parse_model_files(
    files: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each file into its ``file_name``, ``status`` and ``centroids`` (null unless ``ok``).

    Columns are matched by name. A file is rejected for ``bad_extension``, ``bad_header``,
    ``no_rows``, ``bad_value`` or ``repeated_label``, whichever applies first.
    """
    expected_columns = string_array(("mbti", *features))
    feature_value = f"try_cast(regexp_extract(get(cells, place), r'{_DECIMAL_PATTERN}', 0) AS double)"
    label = "get(cells, places[0])"
    centroids = f"""transform(slice(lines, 2, size(lines)), cells -> named_struct(
        'mbti', {label},
        'means', transform(slice(places, 2, size(places)), place -> {feature_value}),
        'is_whole', size(cells) = size(header) + 1 AND {label} != ''))"""
    status = f"""CASE
        WHEN NOT endswith(file_name, '{MODEL_EXTENSION}') THEN 'bad_extension'
        WHEN NOT sort_array(header) <=> sort_array({expected_columns}) THEN 'bad_header'
        WHEN size(centroids) = 0 THEN 'no_rows'
        WHEN forall(centroids, c -> c.is_whole AND forall(c.means, x -> abs(x) < double('inf')))
            IS NOT TRUE THEN 'bad_value'
        WHEN size(array_distinct(centroids.mbti)) < size(centroids) THEN 'repeated_label'
        ELSE 'ok' END"""
    lines = r"filter(split(content, '\r?\n'), line -> line != '')"
    return (
        files.selectExpr(
            "file_name", rf"transform({lines}, line -> split(line, '\t')) AS lines"
        )
        .selectExpr("*", "slice(get(lines, 0), 2, array_size(get(lines, 0))) AS header")
        .selectExpr(
            "*",
            f"transform({expected_columns}, name -> int(array_position(header, name))) AS places",
        )
        .selectExpr("*", f"{centroids} AS centroids")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "file_name", "status", "if(status = 'ok', centroids, NULL) AS centroids"
        )
    )


def explode_centroids(
    parsed: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode valid files to one row per centroid; ``model_order`` is its position in the file."""
    return parsed.selectExpr(
        "file_name", "posexplode(centroids) AS (model_order, centroid)"
    ).selectExpr(
        "file_name",
        "model_order",
        "centroid.mbti AS mbti",
        *(
            f"centroid.means[{position}] AS `{name}`"
            for position, name in enumerate(features)
        ),
    )


def load_valid_models(
    files: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse model files and apply ``explode_centroids``, logging and skipping rejected files."""
    return explode_centroids(
        materialize_and_log_rejections(
            parse_model_files(files, features), "model", REJECTION_REASONS
        ),
        features,
    )


def parse_single_model(
    files: DataFrame,
    name: str,
    features: Sequence[str] = FEATURES,
    placeholders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a model from a DataFrame of exactly one file, failing if it is missing or invalid.

    The result is a local table, so it is unaffected if the file is later replaced.
    """
    parsed = parse_model_files(files, features)
    rows = parsed.take(2)
    if len(rows) != 1:
        raise InputError(f"{name} must be exactly one model file that is not empty.")
    if rows[0].status != "ok":
        raise InputError(f"The model {name} is rejected as {rows[0].status}.")
    model = rows[0].asDict(True)
    for centroid in model["centroids"]:
        centroid["mbti"] = (placeholders or {}).get(centroid["mbti"], centroid["mbti"])
    local_df = create_local_table(files.sparkSession, [model], _PARSED_SCHEMA)
    return explode_centroids(local_df, features).drop("file_name")


def read_model(
    spark: SparkSession, path: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read and validate one model file, whose feature columns must be exactly ``features``."""
    files = read_files(spark, path, include_empty=False)
    return parse_single_model(
        files, path, features, _read_label_placeholders(FileSystem(spark, path), path)
    )


def read_models(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read all valid model files in a folder into one DataFrame with a ``file_name`` column."""
    return load_valid_models(read_files(spark, folder), features)


def write_model(model: DataFrame, path: str) -> None:
    """Write a model as a single file sorted by label, overwriting any existing file."""
    require_extension(path, MODEL_EXTENSION, "model")
    features = [name for name in model.columns if name not in ("model_order", "mbti")]
    cells = rf"array_join(CAST({feature_vector(features)} AS array<string>), '\t')"
    means = sorted(model.selectExpr("mbti", cells).collect())
    filesystem = FileSystem(model.sparkSession, path)
    labels = {label for label, _ in means}
    encoded_labels = {label: _encode_label(label, labels) for label in labels}
    # Keep existing placeholders so the previous model still reads correctly if the job stops here.
    existing = _read_label_placeholders(filesystem, path)
    merged = existing | {cell: label for label, cell in encoded_labels.items()}
    if (
        placeholders := {cell: label for cell, label in merged.items() if cell != label}
    ) != existing:
        filesystem.write_text(
            _label_placeholders_path(path), [json.dumps(placeholders)]
        )
    lines = [
        f"{index}\t{encoded_labels[label]}\t{row}\n"
        for index, (label, row) in enumerate(means)
    ]
    filesystem.write_text(path, ["\t".join(("", "mbti", *features)) + "\n", *lines])


def write_tuned_model(model: DataFrame, path: str, **settings) -> None:
    """Publish a model to a folder along with its settings, such as feature scales."""
    with publishing(model.sparkSession, path, **settings) as folder:
        write_model(model, f"{folder}/model{MODEL_EXTENSION}")


def read_tuned_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Read the model and settings written by ``write_tuned_model``."""
    settings = read_published_metadata(spark, path)
    return read_model(spark, f"{path}/model{MODEL_EXTENSION}"), settings


def _encode_label(label: str, labels: set[str]) -> str:
    """Return the label if it is TSV-safe, otherwise a placeholder that is not in ``labels``."""
    if re.fullmatch(r"[^\t\r\n]+", label):
        return label
    placeholder = f"label-{hashlib.sha256(label.encode()).hexdigest()}"
    while placeholder in labels:
        placeholder += "_"
    return placeholder


def _label_placeholders_path(path: str) -> str:
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}_{name}.labels"


def _read_label_placeholders(filesystem: FileSystem, path: str) -> dict[str, str]:
    sidecar_path = _label_placeholders_path(path)
    return (
        json.loads(filesystem.read_text(sidecar_path))
        if filesystem.exists(sidecar_path)
        else {}
    )
