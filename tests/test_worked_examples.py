"""Tests that example records encode to known feature vectors under realistic encoder settings."""

import json

from tests.support import frame
from visitcast import schemas
from visitcast.model.categories import InlineMap
from visitcast.model.release import Encoder
from visitcast.operators import encoding, requests, uploads

# Non-zero medians, clipping bounds other than (0, 1), and the category frequencies used in the examples.
MEDIANS = {
    "visit_number": 1,
    "visit_hour": 14,
    "visit_dow": 3,
    "is_paid": 1,
    "events_in_session": 3,
    "unique_event_types": 2,
    "is_big_city": 1,
}
BOUNDS = {
    "visit_number": (1, 38),
    "is_push": (0, 0),
    "is_sms": (0, 0),
    "events_in_session": (0, 79),
    "unique_event_types": (0, 18),
    "n_brands": (0, 6),
    "n_models": (0, 3),
}
SHARES = {
    "utm_medium": {"cpc": 0.26814763595362334, "social": 7.818044568066067e-06},
    "device_category": {
        "mobile": 0.7664776147667226,
        "desktop": 0.22253542660028858,
        "tablet": 0.010986958632988847,
    },
    "geo_country": {"Russia": 0.9649899277525815},
    "geo_city": {"Moscow": 0.4520706091038523, "other_city": 0.2957244851600484},
    "traffic_group": {
        "performance": 0.39359771643604885,
        "organic": 0.3320375648354779,
        "social": 0.02191919095400123,
    },
    "car_brand": {"other_brand": 0.9234795857826253},
    "car_model": {"other_model": 0.9222530214570577},
    "brand_model": {"other_brand_other_model": 0.9182206478031729},
}
FLAG_BOUNDS = {
    name: (0, 1)
    for name in schemas.NUMERIC_FEATURES
    if name not in schemas.UNCLIPPED_FEATURES
}
ENCODER = Encoder(MEDIANS, FLAG_BOUNDS | BOUNDS, InlineMap(SHARES))

POOLED_CAR = ("other_brand", "other_model", "other_brand_other_model")


def shares(*categories):
    """Frequency-encode categories given in feature order, using 0 for None and for omitted trailing features."""
    category_by_feature = dict(zip(schemas.CATEGORICAL_FEATURES, categories))
    return [
        SHARES[name][category_by_feature[name]] if category_by_feature.get(name) else 0
        for name in schemas.CATEGORICAL_FEATURES
    ]


def collect_feature_vectors(df, sort_column):
    vectors_df = encoding.encode(df, ENCODER).selectExpr(
        sort_column, encoding.feature_vector_expr(ENCODER)
    )
    return [vector for _, vector in sorted(vectors_df.collect())]


def test_encodes_uploads_with_complete_partial_and_extra_columns(spark):
    headers = [
        ",".join(schemas.FEATURES),
        "utm_source,utm_medium,visit_number,is_push,n_brands,hour_sin",
    ]
    lines = [
        (
            0,
            "4,20,3,0,0,1,0,0,0,0,1,140,20,6,10,1,1,1,1,1,cpc,desktop,Russia,Moscow,performance,Toyota,Camry,x",
        ),
        (
            0,
            "1,12,2,0,1,0,0,0,0,0,0,5,3,1,1,0,0,0,0,0,,mobile,,,organic,"
            + ",".join(POOLED_CAR),
        ),
        (1, ",cpc,20,1,10,-0.5"),
    ]
    valid_df = uploads.get_valid_lines(
        frame(
            spark,
            schemas.UPLOADS,
            ({"upload_id": n, "header_line": text} for n, text in enumerate(headers)),
        ),
        frame(
            spark,
            schemas.UPLOAD_LINES,
            (
                {"upload_id": key, "row_no": n, "line_text": text}
                for n, (key, text) in enumerate(lines)
            ),
        ),
    )
    assert collect_feature_vectors(valid_df, "row_no") == [
        [4, 20, 3, 0, 0, 1, 0, 0, 0, 0, 1, 79, 18, 6, 3, 1, 1, 1, 1, 1]
        + shares("cpc", "desktop", "Russia", "Moscow", "performance"),
        [1, 12, 2, 0, 1, 0, 0, 0, 0, 0, 0, 5, 3, 1, 1, 0, 0, 0, 0, 0]
        + shares(None, "mobile", None, None, "organic", *POOLED_CAR),
        [20, 14, 3, 0, 0, 1, 0, 0, 0, 0, 0, 3, 2, 6, 0, 0, 1, 0, 0, 0] + shares("cpc"),
    ]


def test_partial_request_imputes_medians_even_if_inconsistent_with_provided_features(
    spark,
):
    features = {
        "visit_hour": 2,
        "visit_dow": 6,
        "is_weekend": 1,
        "is_social": 1,
        "unique_event_types": 1,
    }
    features |= {
        "utm_medium": "social",
        "device_category": "tablet",
        "geo_city": "other_city",
    }
    body = json.dumps(
        {"features": features | {"traffic_group": "social"}, "mode": "hi-recall"}
    )
    valid_df = requests.get_valid_requests(
        frame(spark, schemas.REQUESTS, [{"request_id": "r", "body_json": body}]),
        ENCODER,
    )
    assert collect_feature_vectors(valid_df, "request_id") == [
        [1, 2, 6, 1, 0, 1, 1, 0, 0, 0, 0, 3, 1, 0, 0, 0, 1, 0, 0, 0]
        + shares("social", "tablet", None, "other_city", "social")
    ]
