"""I/O for small files on Hadoop file systems and intermediate tables in the cluster's shared directory."""

import json
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Characters that Spark escapes in partition directory names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Non-partition entries that Spark writes to an output directory: part files, checksums and markers.
_TABLE_ENTRY = re.compile(r"\.?(part-|_)|\.spark-staging")

# Scratch directory for each application ID, created by this module and deleted on exit.
_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()


def join_path(directory: str, *segments: str) -> str:
    """Append path segments to a directory path."""
    return "/".join([str(directory).rstrip("/"), *segments])


def escape_path_segment(value: str) -> str:
    """Escape a string for use as a single path segment, the way Spark escapes partition values."""
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder; empty if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because one Py4J call per name is slower than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """The content of a settings or model file; None if it does not exist."""
    fs, hadoop_path = _resolve_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file as UTF-8, stripping any byte order mark. Return None if it does not exist."""
    content = read_bytes(spark, path)
    return None if content is None else content.decode("utf-8-sig", errors="replace")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directory if necessary."""
    fs, hadoop_path = _resolve_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write one JSON document as a small file."""
    write_bytes(spark, path, (json.dumps(document, indent=indent) + "\n").encode())


def concatenate_parts(
    spark: SparkSession, parts_dir: str, path: str, footer: bytes = b""
) -> None:
    """Stream a directory's Spark part files, in order, into a single file and append ``footer``."""
    fs, hadoop_path = _resolve_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as target:
        for name in list_names(spark, parts_dir):
            if name.startswith("part-"):
                part_fs, part_path = _locate(spark, join_path(parts_dir, name))
                with closing(part_fs.open(part_path)) as source:
                    source.transferTo(target)
        target.write(footer)


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Overwrite the table at ``path``, raising ``FileExistsError`` if the path contains anything else.

    Without this check, a mistyped path would let Spark's overwrite mode wipe an unrelated directory.
    """
    for name in list_names(df.sparkSession, path):
        if not _TABLE_ENTRY.match(name) and name.partition("=")[0] not in partition_by:
            raise FileExistsError(
                f"{path} is not an earlier version of this table: it holds {name}"
            )
    writer = df.write.option("partitionOverwriteMode", "static").options(**options)
    writer.save(path, file_format, "overwrite", list(partition_by) or None)


def write_text_partitions(
    lines_df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write ``value`` as one text file per partition. Like ``write_table``, but for very many partitions.

    ``lines_df`` must be partitioned and sorted by ``partition_by``. On a mounted file system, Hadoop without its
    native library spawns a process per file and directory, and the driver then moves the partitions sequentially.
    To avoid this, tasks write directly to such file systems. In both cases, ``_SUCCESS`` marks the table as complete.
    """
    fs, hadoop_path = _locate(lines_df.sparkSession, path)
    if fs.getUri().getScheme() != "file":
        write_table(lines_df, path, "text", partition_by)
        return
    root = fs.makeQualified(hadoop_path).toUri().getPath()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_numpy(False) for column in batch.columns))
            for batch in batches
        )
        for partition, partition_rows in groupby(rows, itemgetter(0)):
            partition_dir = os.path.join(root, partition)
            os.makedirs(partition_dir, exist_ok=True)
            # Readers ignore the hidden temp file, and the atomic rename makes task retries idempotent.
            with open(
                os.path.join(partition_dir, f".part-{uuid.uuid4().hex}"), "wb"
            ) as temp_file:
                temp_file.writelines(line for _, line in partition_rows)
            os.replace(temp_file.name, os.path.join(partition_dir, "part-00000.txt"))
        yield from ()

    segment_exprs = (
        f"'{key}=' || coalesce(nullif(replace(url_encode({key}), '+', '%20'), ''), '__HIVE_DEFAULT_PARTITION__')"
        for key in partition_by
    )
    output_df = lines_df.selectExpr(
        f"concat_ws('/', {', '.join(segment_exprs)})",
        r"binary(coalesce(value, '') || '\n')",
    )
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    write_table(lines_df.limit(0), path, "text", partition_by, **no_marker_options)
    output_df.mapInArrow(write_files, "nothing int").write.save(
        format="noop", mode="append"
    )
    write_bytes(lines_df.sparkSession, join_path(path, "_SUCCESS"), b"")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session in local mode may do without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitcast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_folder(spark), "visitcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path like ``new_shared_path``, for data that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = new_shared_path(spark, "scratch")
            fs, hadoop_path = _locate(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[app_id] = root
    return join_path(_scratch_roots[app_id], f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it as Parquet to a ``new_scratch_path`` and reading it back.

    Unlike a cache, the table survives executor loss, lets each reader prune columns, and gives the
    optimiser accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_without_checksums(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Resolve a path, bypassing local checksum files, which would make a hand-edited file unreadable."""
    fs, hadoop_path = _locate(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path
