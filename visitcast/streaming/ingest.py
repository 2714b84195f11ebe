"""Streaming ingestion of hit export files into the landing table."""

from pyspark.sql.streaming import StreamingQuery

from visitcast.sources.exports import Landing, select_file_lines
from visitcast.streaming.job import (
    FILES_PER_BATCH,
    MAX_FILE_AGE_DAYS,
    StreamJob,
    read_stream,
)


class HitIngest(StreamJob):
    """Appends each new CSV file to the hits landing table and its quarantine, exactly once."""

    @property
    def landing(self) -> Landing:
        """The landing table of ingested hits and quarantined lines."""
        return Landing.of_hits(self.spark, self.output_dir)

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        remember_days: int = MAX_FILE_AGE_DAYS,
    ) -> StreamingQuery:
        """Start ingesting files from ``input_dir``. ``remember_days`` sets ``maxFileAge``; see ``read_stream``."""
        lines = select_file_lines(
            read_stream(
                self.spark,
                input_dir,
                "value string",
                "text",
                files_per_batch,
                remember_days,
            )
        )
        writer = (
            self.landing.parse(lines)
            .writeStream.format("parquet")
            .partitionBy("status")
        )
        return self._start(writer.option("path", self.output_dir))
