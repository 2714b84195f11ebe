"""Read feature CSV files as uploads and write scored uploads back to CSV."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.cumulative import add_running_totals
from visitcast.core.frames import union_all
from visitcast.core.storage import write_text_partitions
from visitcast.functions import sql
from visitcast.operators.uploads import with_header
from visitcast.sources.exports import read_numbered_lines

# Split large uploads into parts so that no single task has to write an entire upload.
ROWS_PER_PART = 100_000


def read_upload_files(
    spark: SparkSession, path: str, threshold_mode: str
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or a directory of CSV files and return the uploads and their data lines.

    Each file has its own header. ``upload_id`` is the header's global line number across all files.
    """
    lines = read_numbered_lines(spark, path).selectExpr(
        "*", "line_no - row_no + 1 AS upload_id"
    )
    uploads = lines.filter("row_no = 1").selectExpr(
        "upload_id",
        "file_name",
        f"{sql.string(threshold_mode)} AS threshold_mode",
        "line_text AS header_line",
    )
    return uploads, lines.filter("row_no > 1").selectExpr(
        "upload_id", "row_no - 1 AS row_no", "line_text"
    )


def write_scored_files(
    uploads: DataFrame,
    scored_lines: DataFrame,
    output_dir: str,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write each upload's accepted lines unchanged and in order, with ``proba`` and ``y_hat`` appended.

    Each ``upload_id=<id>/part=<n>`` partition contains one CSV file with a header and up to ``rows_per_part`` lines.
    Lines with missing fields are padded to keep the score columns aligned. An upload with no accepted lines
    produces a header-only file.
    """
    lines = scored_lines.filter("reason IS NULL").selectExpr(
        "upload_id",
        "row_no",
        "concat(line_text, repeat(',', n_short + 1), proba, ',', y_hat) AS value",
    )
    lines = _assign_part_numbers(lines, rows_per_part)
    headers = (
        with_header(uploads)
        .filter("column_names IS NOT NULL")
        .join(lines.select("upload_id", "part").distinct(), "upload_id", "left")
        .selectExpr(
            "upload_id",
            "coalesce(part, 0) AS part",
            "concat(header_text, ',proba,y_hat') AS value",
        )
    )
    # File creation is the bottleneck, so set the partition count explicitly to stop AQE coalescing small partitions.
    num_partitions = int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = (
        union_all([lines, headers])
        .repartition(num_partitions, "upload_id", "part")
        .sortWithinPartitions("upload_id", "part", "row_no")
    )
    write_text_partitions(
        sorted_lines.drop("row_no"), output_dir, ["upload_id", "part"]
    )


def _assign_part_numbers(lines: DataFrame, rows_per_part: int) -> DataFrame:
    """Add a ``part`` column from each line's rank within its upload. Skip ranking if every upload fits in one part."""
    if lines.groupBy("upload_id").count().filter(f"count > {rows_per_part}").isEmpty():
        return lines.selectExpr("*", "0L AS part")
    ranked_lines = add_running_totals(
        lines.selectExpr("*", "1 AS line"), ["upload_id"], "row_no", ["line"]
    )
    return ranked_lines.selectExpr(
        *lines.columns, f"(line_running - 1) DIV {rows_per_part} AS part"
    )
