"""Read CSV exports and load them into landing tables."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.frames import create_local_df
from visitcast.core.joins import join_lookup
from visitcast.core.storage import join_path, exists, materialize, write_table
from visitcast.functions import sql
from visitcast.operators.exports import LANDED, QUARANTINED, ExportError, parse_lines

_PARTS_FOLDER_PREFIX = "file_name="


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text file source."""
    return text_df.selectExpr(_file_name_sql(), "value AS line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as ``file_name`` and ``line_text`` rows."""
    return select_file_lines(spark.read.text(path, recursiveFileLookup=True))


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines with 1-based numbers: ``line_no`` across all files in path order, ``row_no`` within each file.

    The lines are never sorted or shuffled. The driver collects only one count per file split, comparable to the
    split list that Spark already keeps for the scan. Without ``line_end``, CR, LF and CRLF each end a line.
    """
    lines = spark.read.text(
        path, recursiveFileLookup=True, lineSep=line_end
    ).selectExpr(
        _file_name_sql(),
        "value AS line_text",
        "struct(_metadata.file_path AS path, _metadata.file_block_start AS start) AS split",
        "monotonically_increasing_id() AS position",
    )
    # Positions depend on how splits are assigned to tasks, so materialize them before they are read twice.
    lines = materialize(lines, "export-lines")
    split_stats = (
        lines.groupBy("split").agg(*sql.columns("count(*)", "max(position)")).collect()
    )

    offsets = []
    total_lines = 0
    lines_per_file = Counter()
    for split, line_count, last_position in sorted(split_stats):
        total_lines += line_count
        lines_per_file[split.path] += line_count
        offsets.append(
            (
                split.asDict(),
                total_lines - last_position,
                lines_per_file[split.path] - last_position,
            )
        )
    schema = "split struct<path: string, start: bigint>, line_offset bigint, row_offset bigint"
    return join_lookup(
        lines, create_local_df(spark, offsets, schema), "split", skewed=False
    ).selectExpr(
        "position + line_offset AS line_no",
        "position + row_offset AS row_no",
        "file_name",
        "line_text",
    )


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table of sessions or hits. For a ``Landing`` folder, read only the landed rows.

    If ``line_no`` is missing, it is derived from the storage order.
    """
    df = spark.read.parquet(path)
    if "line_no" not in df.columns:
        df = df.selectExpr(
            "*", "struct(_metadata.file_path, _metadata.row_index) AS line_no"
        )
    partitions = (
        join_path(path, f"status={status}") for status in (LANDED, QUARANTINED)
    )
    if "status" in df.columns and any(
        exists(spark, partition) for partition in partitions
    ):
        return df.filter(f"status = '{LANDED}'").drop("status", "line_text", "reason")
    return df


@dataclass(frozen=True)
class Landing:
    """Parquet landing and quarantine tables for an export with a fixed schema and one record per line.

    They are stored as the ``status=landed`` and ``status=quarantined`` partitions of one folder, so a single
    pass over the raw text writes both, and they always come from the same load.
    """

    spark: SparkSession
    folder: str
    layout: Mapping[str, str]
    origin: Mapping[str, str]

    @classmethod
    def of_sessions(cls, spark: SparkSession, folder: str) -> "Landing":
        """Return the sessions landing table, which keeps ``line_no`` as the deduplication tiebreaker."""
        return cls(
            spark,
            folder,
            schemas.SESSION_EXPORT,
            {"line_no": "bigint", "file_name": "string"},
        )

    @classmethod
    def of_hits(cls, spark: SparkSession, folder: str) -> "Landing":
        """Return the hits landing table. Hits are unordered, so it has no ``line_no``."""
        return cls(spark, folder, schemas.HIT_EXPORT, {"file_name": "string"})

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse export lines into the storage schema."""
        return parse_lines(lines.select(*self.origin, "line_text"), self.layout)

    def replace(self, lines: DataFrame) -> None:
        """Parse export lines and overwrite the landing and quarantine tables."""
        write_table(self.parse(lines), self.folder, partition_by=["status"])

    def require_usable(self, lines: DataFrame) -> DataFrame:
        """Return ``lines``, or raise if it has records and all are rejected. Usually reads only the first few."""
        parsed = self.parse(lines)
        if parsed.filter(f"status = '{LANDED}'").isEmpty() and (
            rejected := parsed.first()
        ):
            raise ExportError(
                f"no line of the export can be landed; one of {rejected.file_name} has {rejected.reason}"
            )
        return lines

    def rows(self) -> DataFrame:
        """Return the landed rows with their lineage columns."""
        return self._read(LANDED).selectExpr(*self.origin, *self.layout)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their lineage columns and ``reason``."""
        return self._read(QUARANTINED).selectExpr(*self.origin, "line_text", "reason")

    def _read(self, status: str) -> DataFrame:
        columns = {
            **self.origin,
            **self.layout,
            "line_text": "string",
            "reason": "string",
            "status": "string",
        }
        return (
            self.spark.read.schema(schemas.to_ddl(columns))
            .parquet(self.folder)
            .filter(f"status = '{status}'")
        )


def _file_name_sql() -> str:
    """Build SQL for the source file name. A large file may arrive as part files in a ``file_name=<name>`` folder."""

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    path = "_metadata.file_path"
    name = "_metadata.file_name"
    folder = f"substring_index(substring_index({path}, '/{_PARTS_FOLDER_PREFIX}', -1), '/', 1)"
    # Paths are URI-encoded and folder names are escaped on top of that, so decode those twice.
    return f"""IF(
        contains({path}, '/{_PARTS_FOLDER_PREFIX}'),
        IF(contains({path}, '%'), {url_decode_sql(url_decode_sql(folder))}, {folder}),
        IF(contains({name}, '%'), {url_decode_sql(name)}, {name})
    ) AS file_name"""
