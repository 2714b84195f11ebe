"""Parse, validate and score client inputs: uploaded files, JSON requests and form entries."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.storage import join_path, new_shared_path
from visitcast.operators import encoding, forms, requests, scoring, uploads
from visitcast.plans import serving
from visitcast.schemas import FEATURES
from visitcast.sources.tables import Tables


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into the 28 features as strings, with an ``accepted`` flag."""
    parsed_df = uploads.parse(*_load_uploads(Tables(spark, data_dir)))
    return parsed_df.selectExpr(
        "upload_id", "row_no", "reason IS NULL AS accepted", *FEATURES
    )


def encode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid uploaded line as numeric features for the live release."""
    tables = Tables(spark, data_dir)
    encoder = tables.encoder()
    encoded_df = encoding.encode(
        uploads.get_valid_lines(*_load_uploads(tables), encoder.features), encoder
    )
    feature_exprs = (
        f"{output} AS {name}" for output, name in zip(encoder.outputs, encoder.features)
    )
    return encoded_df.selectExpr("upload_id", "row_no", *feature_exprs)


def member_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live member's uncalibrated score for every valid uploaded line."""
    tables = Tables(spark, data_dir)
    release = tables.release()
    valid_df = uploads.get_valid_lines(*_load_uploads(tables), release.encoder.features)
    return scoring.raw_scores_by_member(valid_df, release, "upload_id", "row_no")


def score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all uploads, write the CSV results and audit records, and return the scored lines."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "uploads")
    return serving.serve_uploads(
        *_load_uploads(tables),
        tables.release(),
        output_dir,
        join_path(output_dir, "logs"),
    )


def preview_scored_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 scored rows of each upload."""
    tables = Tables(spark, data_dir)
    return uploads.preview(*_load_uploads(tables), tables.release())


def upload_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one audit record per upload to the log, and return these records."""
    tables = Tables(spark, data_dir)
    return serving.audit_uploads(
        *_load_uploads(tables),
        tables.release(),
        output_dir or new_shared_path(spark, "logs"),
    )


def upload_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or extra columns, missing or non-numeric values and unknown categories per upload and column."""
    tables = Tables(spark, data_dir)
    return uploads.column_profile(*_load_uploads(tables), tables.encoder())


def feature_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines in each upload that violate the feature engineering rules used in training."""
    return uploads.consistency_report(*_load_uploads(Tables(spark, data_dir)))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid request as a feature vector for the live release."""
    tables = Tables(spark, data_dir)
    encoder = tables.encoder()
    encoded_df = encoding.encode(
        requests.get_valid_requests(tables["api_requests"], encoder), encoder
    )
    return encoded_df.selectExpr(
        "request_id", f"{encoding.feature_vector_expr(encoder)} AS features"
    )


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request using its threshold mode, log it, and return the responses."""
    tables = Tables(spark, data_dir)
    return serving.serve_requests(
        tables["api_requests"],
        tables.release(),
        output_dir or new_shared_path(spark, "logs"),
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each valid request's score by ensemble member."""
    tables = Tables(spark, data_dir)
    return requests.explain(tables["api_requests"], tables.release())


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in requests that are missing from the live encoder's vocabulary."""
    tables = Tables(spark, data_dir)
    return requests.unseen_categories(tables["api_requests"], tables.encoder())


def top_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often requests use the live release's ten most frequent categories per feature."""
    tables = Tables(spark, data_dir)
    return requests.top_category_usage(tables["api_requests"], tables.encoder())


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of omitting each feature by rescoring all requests without it."""
    tables = Tables(spark, data_dir)
    return requests.missing_feature_impact(tables["api_requests"], tables.release())


def merge_form_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each form entry's JSON overrides into its manually entered field values."""
    return forms.merged_fields(Tables(spark, data_dir)["form_entries"])


def form_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each form entry's missing, extra, overridden and non-numeric fields."""
    return forms.diagnostics(Tables(spark, data_dir)["form_entries"])


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each form entry's probability and class with the live release."""
    tables = Tables(spark, data_dir)
    return forms.score(tables["form_entries"], tables.release())


def _load_uploads(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables["uploads"], tables["upload_lines"]
