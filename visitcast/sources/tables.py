"""Read input tables from a data folder, where each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.session import apply_defaults
from visitcast.core.storage import join_path, get_size_bytes
from visitcast.model.members import CalibrationCurve
from visitcast.model.release import Encoder, Release, ReleaseError
from visitcast.sources import releases

LIVE_VERSION = "v4"

TABLE_SCHEMAS = {
    "web_sessions": schemas.SESSIONS,
    "web_hits": schemas.HITS,
    "session_csv": schemas.EXPORT_LINES,
    "hit_csv": schemas.EXPORT_LINES,
    "uploads": schemas.UPLOADS,
    "upload_lines": schemas.UPLOAD_LINES,
    "api_requests": schemas.REQUESTS,
    "form_entries": schemas.FORM_ENTRIES,
    "validation_scores": schemas.VALIDATION_SCORES,
    "model_releases": schemas.RELEASES,
    "tree_nodes": schemas.TREE_NODES,
    "calibration_knots": schemas.CALIBRATION_KNOTS,
    "model_files": schemas.MODEL_FILES,
}

# Rows in these tables are small on disk but expensive to parse. In this size range, a table is slow to
# process on one core yet yields too few scan tasks to use the others, so it is rebalanced first.
_PARSE_HEAVY_TABLES = ("upload_lines", "form_entries")
SPREAD_SIZES = range(1 << 20, 64 << 20)


class Tables:
    """Reads the tables of a data folder with their declared schemas: ``tables["web_hits"]``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        if (
            table in _PARSE_HEAVY_TABLES
            and get_size_bytes(self.spark, self.path(table)) in SPREAD_SIZES
        ):
            return df.hint("rebalance")
        return df

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return join_path(self.data_dir, f"{table}.parquet")

    def releases(self, version: str | None = None) -> list[Release]:
        """Load all model releases, optionally filtered by version."""
        return releases.from_tables(
            self["model_releases"],
            self["tree_nodes"],
            self["calibration_knots"],
            version,
        )

    def release(self, version: str = LIVE_VERSION) -> Release:
        """One model release; raises ``ReleaseError`` if it does not exist or has no member."""
        matches = self.releases(version)
        if not matches:
            raise ReleaseError(f"there is no release {version!r}")
        return matches[0]

    def encoder(self, version: str = LIVE_VERSION) -> Encoder:
        """Return a release's encoder without loading its members."""
        return releases.encoder_from_table(self["model_releases"], version)

    def curves(self, version: str = LIVE_VERSION) -> dict[str, CalibrationCurve]:
        """Return a release's calibration curves, keyed by member, without loading its trees."""
        return releases.curves_from_table(self["calibration_knots"], version)
