"""Schemas for the raw exports, stored tables and model input."""

from collections.abc import Mapping

# Fields of the two CSV exports, in file order.
SESSION_EXPORT = {
    "session_id": "string",
    "client_id": "string",
    "visit_date": "string",
    "visit_time": "string",
    "visit_number": "int",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "utm_adcontent": "string",
    "utm_keyword": "string",
    "device_category": "string",
    "device_os": "string",
    "device_brand": "string",
    "device_model": "string",
    "device_screen_resolution": "string",
    "device_browser": "string",
    "geo_country": "string",
    "geo_city": "string",
}
HIT_EXPORT = {
    "session_id": "string",
    "hit_date": "string",
    "hit_time": "string",
    "hit_number": "string",
    "hit_type": "string",
    "hit_referer": "string",
    "hit_page_path": "string",
    "event_category": "string",
    "event_action": "string",
    "event_label": "string",
    "event_value": "string",
}

# The model's 28 input features, in feature vector order.
NUMERIC_FEATURES = (
    "visit_number",
    "visit_hour",
    "visit_dow",
    "is_weekend",
    "is_organic",
    "is_paid",
    "is_social",
    "is_email",
    "is_push",
    "is_sms",
    "is_perf",
    "events_in_session",
    "unique_event_types",
    "n_brands",
    "n_models",
    "any_car_detail",
    "is_big_city",
    "is_top_brand",
    "has_model",
    "is_returning_user",
)
CATEGORICAL_FEATURES = (
    "utm_medium",
    "device_category",
    "geo_country",
    "geo_city",
    "traffic_group",
    "car_brand",
    "car_model",
    "brand_model",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Hour and weekday are bounded, so they have no outliers to clip.
UNCLIPPED_FEATURES = ("visit_hour", "visit_dow")

# Ensemble members, in the order in which they are listed and summed.
MEMBERS = ("cat", "xgb", "lgb")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{column} {data_type}" for column, data_type in columns.items())


SESSIONS = f"line_no bigint, {to_ddl(SESSION_EXPORT)}, loaded_at timestamp_ntz"
HITS = f"{to_ddl(HIT_EXPORT)}, loaded_at timestamp_ntz"
EXPORT_LINES = "line_no bigint, file_name string, line_text string"
UPLOADS = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, threshold_mode string, header_line string"
UPLOAD_LINES = "upload_id bigint, row_no bigint, line_text string"
REQUESTS = (
    "request_id string, received_at timestamp_ntz, url_mode string, body_json string"
)
FORM_ENTRIES = (
    "entry_id bigint, form_fields array<struct<field_name: string, typed: string>>, "
    "extra_json string, form_mode string, allow_override boolean"
)
VALIDATION_SCORES = (
    "session_id string, member_name string, raw_score double, converted int, "
    "visit_date date, device_category string"
)
RELEASES = "model_version string, prep_params string, freq_maps string, weights_json string, thresholds_json string"
TREE_NODES = (
    "model_version string, member_name string, tree_no bigint, node_no bigint, feature_no bigint, "
    "split_value double, below_node bigint, other_node bigint, leaf_value double"
)
CALIBRATION_KNOTS = (
    "model_version string, member_name string, raw_score double, calibrated double"
)
MODEL_FILES = "file_id bigint, folder string, file_name string, member_name string, file_role string, content string"
PREDICTIONS = "session_id string, proba double, y_hat int"
