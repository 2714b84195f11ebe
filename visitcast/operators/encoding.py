"""Encode feature columns as numeric inputs for the ensemble members."""

from pyspark.sql import DataFrame

from visitcast.functions import models, parsing, sql
from visitcast.model.release import Encoder


def numeric_value_exprs(df: DataFrame, features: tuple[str, ...]) -> dict[str, str]:
    """Return SQL that casts each numeric feature to double; null if missing, NaN or a non-numeric string."""
    dtypes = dict(df.dtypes)

    def to_double_expr(feature: str) -> str:
        if feature not in dtypes:
            return "double(NULL)"
        if dtypes[feature] == "string":
            return parsing.parse_feature_number(sql.column(feature))
        if dtypes[feature] in ("float", "double"):
            return f"nanvl(double({sql.column(feature)}), NULL)"
        return f"double({sql.column(feature)})"

    return {feature: to_double_expr(feature) for feature in features}


def impute_and_clip_expr(value_expr: str, feature: str, encoder: Encoder) -> str:
    """Return SQL that imputes nulls with the median and clips the result if the feature has bounds."""
    imputed_expr = (
        f"coalesce({value_expr}, {sql.double(encoder.medians.get(feature, 0.0))})"
    )
    return (
        models.clamp(imputed_expr, *encoder.bounds[feature])
        if feature in encoder.bounds
        else imputed_expr
    )


def encode(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the ``encoder.outputs`` columns, which are never null or NaN.

    ``df`` may contain any subset of the features, typed or as strings, plus any other columns. Categories are
    frequency-encoded as their fraction of the training rows, or 0 if missing or unseen.
    """
    input_cols = df.columns
    numeric_exprs = numeric_value_exprs(df, encoder.numeric)
    lookup_keys = {
        name: f"string({sql.column(name)})"
        for name in encoder.categorical
        if name in input_cols
    }
    enriched_df, frequency_exprs = encoder.shares.look_up(df, lookup_keys)
    encoded_exprs = [
        *(
            impute_and_clip_expr(numeric_exprs[name], name, encoder)
            for name in encoder.numeric
        ),
        *(
            f"coalesce({frequency_exprs.get(name, 'NULL')}, 0D)"
            for name in encoder.categorical
        ),
    ]
    encoded_df = enriched_df.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in zip(encoder.outputs, encoded_exprs)),
    )
    return encoded_df.drop(*set(enriched_df.columns) - set(input_cols))


def feature_vector_expr(encoder: Encoder) -> str:
    """Return SQL that assembles the encoded columns into an array, in model input order."""
    return f"array({', '.join(encoder.outputs)})"
