"""Read and write predictions as CSV with a header, and archive them partitioned by run."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.frames import create_local_df
from visitcast.core.storage import join_path, exists, escape_path_segment, write_table
from visitcast.schemas import PREDICTIONS

# Use RFC 4180 quoting and no trimming, so any session ID round-trips unchanged.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null is written as an empty field and an empty ID as "". The reader distinguishes them only if
# nullValue is not the empty string.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}


def write_predictions(predictions: DataFrame, folder: str) -> None:
    """Overwrite the predictions in ``folder``, writing one CSV file per task."""
    write_table(predictions, folder, "csv", **_WRITE_OPTIONS)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read predictions written by ``write_predictions``."""
    return spark.read.schema(PREDICTIONS).options(**_READ_OPTIONS).csv(folder)


def get_run_folder(archive_path: str, run_id: str) -> str:
    """Return the path of a run's partition in the archive."""
    return join_path(archive_path, f"run_id={escape_path_segment(run_id)}")


def archive_runs(predictions: DataFrame, archive_path: str) -> None:
    """Archive predictions partitioned by ``run_id``, overwriting only the partitions present in the input."""
    write_table(
        predictions,
        archive_path,
        "csv",
        ["run_id"],
        partitionOverwriteMode="dynamic",
        **_WRITE_OPTIONS,
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived predictions with their ``run_id``. Filtering on it prunes partitions."""
    schema = f"run_id string, {PREDICTIONS}"
    if not exists(spark, archive_path):
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(archive_path)
    return df.select("run_id", "session_id", "proba", "y_hat")
