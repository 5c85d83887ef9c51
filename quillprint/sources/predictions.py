"""Read and write predictions as TSV files with a header. Writes run in parallel."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quillprint.sources.files import joining_parts
from quillprint.sources.outputs import read_published_metadata, publishing

PREDICTIONS_EXTENSION = ".tsv"

# Labels must round-trip exactly, so leading and trailing whitespace is preserved.
_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions: DataFrame, path: str, *partition_by: str) -> None:
    """Publish predictions to the folder ``path``."""
    with publishing(
        predictions.sparkSession, path, schema=predictions.schema.toDDL()
    ) as folder:
        writer = predictions.write.options(
            **_TSV_OPTIONS, extension=PREDICTIONS_EXTENSION.lstrip(".")
        )
        writer.partitionBy(*partition_by).csv(folder)


def write_numbered_predictions(predictions: DataFrame, path: str) -> None:
    """Write a single file sorted by ``row_index``, which becomes its unnamed first column."""
    data_columns = [name for name in predictions.columns if name != "row_index"]
    sorted_df = predictions.select("row_index", *data_columns).orderBy("row_index")
    with joining_parts(
        predictions.sparkSession, path, "\t".join(["", *data_columns]) + "\n"
    ) as staging_dir:
        sorted_df.write.options(**_TSV_OPTIONS | {"header": False}).csv(staging_dir)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions published at ``path``."""
    # Unquoted empty cells are always null; a unique nullValue sentinel preserves quoted empty labels.
    reader = spark.read.options(
        **_TSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(read_published_metadata(spark, path)["schema"]).csv(path)
