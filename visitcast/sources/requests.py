"""Read scoring requests from files."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions import sql
from visitcast.schemas import REQUESTS


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines request log with ``request_id``, ``received_at``, ``url_mode`` and the body as a string."""
    return spark.read.schema(REQUESTS).json(path, mode="FAILFAST")


def read_request_bodies(spark: SparkSession, path: str, mode: str) -> DataFrame:
    """Read each file as one request body, using the file path as the request ID."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS request_id",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
        f"{sql.string(mode)} AS url_mode",
        "value AS body_json",
    )
