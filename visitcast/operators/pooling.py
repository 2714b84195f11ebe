"""Collapse rare geo and car categories to reduce cardinality and give each category enough sessions."""

from pyspark.sql import DataFrame

from visitcast.core.frames import top_n_per_group
from visitcast.functions import sql
from visitcast.model.categories import CategoryMap, category_map_from_df

# Maps each pooled column to the fallback label that replaces its rare values.
OTHER_LABELS = {
    "geo_country": "other_country",
    "geo_city": "other_city",
    "car_brand": "other_brand",
    "car_model": "other_model",
}

# Cities that set is_big_city, unless they are collapsed as rare.
BIG_CITIES = ("Moscow", "Saint Petersburg", "Novosibirsk", "Yekaterinburg", "Kazan")

GEO_FEATURES = ("geo_country", "geo_city", "is_big_city")
CAR_FEATURES = ("car_brand", "car_model", "brand_model", "is_top_brand", "has_model")

# Normalisation applied before counting. Unknown cities are ranked under the fallback label, and a car name
# containing a digit is assumed to be an offer id.
_CATEGORY_EXPRS = {
    "geo_country": "geo_country",
    "geo_city": "IF(geo_city = '(not set)', 'other_city', geo_city)",
    "car_brand": "IF(car_brand RLIKE '[0-9]', NULL, car_brand)",
    "car_model": "IF(car_model RLIKE '[0-9]', NULL, car_model)",
}


def fit_frequent_categories(
    visits: DataFrame,
    top: int = 10,
    min_model_sessions: int = 100,
    per: str | None = None,
) -> CategoryMap:
    """Return the frequent categories and their session counts for each pooled column in ``visits``.

    Keeps the ``top`` countries, cities and brands (ties broken by ascending name) and all car models with at
    least ``min_model_sessions`` sessions. If ``per`` names a batch column, each batch is fitted separately.
    """
    batch_expr = f"{per or 'NULL'} AS batch"
    counts = (
        visits.selectExpr(
            batch_expr,
            sql.unpivot(_lookup_key_exprs(visits, per), "feature", "category"),
        )
        .filter("category IS NOT NULL")
        .groupBy("batch", "feature", "category")
        .agg(*sql.columns("count(*) AS value"))
        .filter(f"feature != 'car_model' OR value >= {min_model_sessions}")
    )
    # Rank each car model in its own group to exempt it from the top-N limit.
    group_keys = ["batch", "feature", "IF(feature = 'car_model', category, NULL)"]
    return category_map_from_df(
        top_n_per_group(counts, group_keys, "value DESC, category", top)
    )


def collapse_rare_categories(
    visits: DataFrame, frequent_categories: CategoryMap, per: str | None = None
) -> DataFrame:
    """Replace null and rare values with the fallback label, then add the features derived from the pooled columns."""
    df, count_exprs = frequent_categories.look_up(
        visits, _lookup_key_exprs(visits, per)
    )
    pooled = {
        name: f"IF({n} IS NULL, '{OTHER_LABELS[name]}', {_CATEGORY_EXPRS[name]})"
        for name, n in count_exprs.items()
    }
    derived = {}
    if "geo_city" in pooled:
        derived["is_big_city"] = sql.flag(sql.is_in("geo_city", BIG_CITIES))
    if "car_brand" in pooled:
        derived["brand_model"] = "concat(car_brand, '_', car_model)"
        derived["is_top_brand"] = sql.flag("car_brand != 'other_brand'")
        derived["has_model"] = sql.flag("car_model != 'other_model'")
    temp_cols = set(df.columns) - set(visits.columns)
    return (
        df.withColumns(sql.to_named_columns(pooled))
        .withColumns(sql.to_named_columns(derived))
        .drop(*temp_cols)
    )


def _lookup_key_exprs(visits: DataFrame, per: str | None) -> dict[str, str]:
    """Build the lookup key expression for each pooled column, prefixed with the batch if ``per`` is set."""
    key_exprs = {
        name: expr for name, expr in _CATEGORY_EXPRS.items() if name in visits.columns
    }
    if per is None:
        return key_exprs
    return {
        name: f"concat(url_encode({per}), '/', {expr})"
        for name, expr in key_exprs.items()
    }
