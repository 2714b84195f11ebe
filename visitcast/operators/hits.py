"""Hit-level features: time attributes and the car brand and model parsed from the page path."""

from pyspark.sql import DataFrame

from visitcast.functions import calendar, pages, parsing, sql

# Hit times and hit numbers above this magnitude are treated as tracking errors.
MAX_MAGNITUDE = 1e9


def with_integer_columns(hits_df: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as integers, rounding half to even. Unparseable or out-of-range values become null."""
    cast_template = "IF(abs({0}) <= {1}, bigint(rint({0})), NULL)"
    return hits_df.withColumns(
        sql.to_named_columns({name: parsing.parse_decimal(name) for name in columns})
    ).withColumns(
        sql.to_named_columns(
            {
                name: cast_template.format(name, sql.double(MAX_MAGNITUDE))
                for name in columns
            }
        )
    )


def hit_time_features(hits_df: DataFrame) -> DataFrame:
    """Derive each hit's timestamp, hour, weekday and weekend flag.

    ``hit_time`` is an offset in seconds from midnight of ``hit_date`` and may be negative or exceed one
    day. It and ``hit_number`` are rounded half to even; an unparseable time defaults to midnight.
    """
    integer_cols = ("hit_number", "hit_time")
    timestamp_expr = calendar.timestamp_from_day_seconds(
        calendar.parse_iso_date("hit_date"), "coalesce(hit_time, 0)"
    )
    return (
        with_integer_columns(hits_df, *integer_cols)
        .withColumns(sql.to_named_columns({"hit_datetime": timestamp_expr}))
        .selectExpr(
            "session_id",
            *integer_cols,
            f"floor(hit_time / {calendar.SECONDS_PER_DAY}) AS hit_day_offset",
            f"pmod(hit_time, {calendar.SECONDS_PER_DAY}) AS hit_sec_in_day",
            "hit_datetime",
            "hour(hit_datetime) AS hit_hour",
            "weekday(hit_datetime) AS hit_dow",
            f"{calendar.weekend_flag('hit_datetime')} AS is_weekend_hit",
        )
    )


def with_page_path(hits_df: DataFrame) -> DataFrame:
    """Add ``page_path``: the hit's URL in lowercase, without its query string."""
    return hits_df.selectExpr("*", f"{pages.page_path('hit_page_path')} AS page_path")


def with_car(df: DataFrame) -> DataFrame:
    """Add ``car_brand`` and ``car_model`` parsed from ``page_path``; null if absent from the path."""
    return (
        df.withColumns(
            sql.to_named_columns({"_car": pages.catalogue_path("page_path")})
        )
        .withColumns(sql.to_named_columns({"_car": pages.car_slug("_car")}))
        .withColumns(sql.to_named_columns({"_car": pages.collapse_hyphens("_car")}))
        .withColumns(
            sql.to_named_columns(
                {
                    "car_brand": pages.slug_brand("_car"),
                    "car_model": pages.slug_model("_car"),
                }
            )
        )
        .drop("_car")
    )


def cars_by_page(hits_df: DataFrame) -> DataFrame:
    """Return the car and hit count for each distinct page, aggregating first so each path is parsed only once."""
    page_counts_df = (
        with_page_path(hits_df.filter("hit_page_path IS NOT NULL"))
        .groupBy("page_path")
        .agg(*sql.columns("count(*) AS n_hits"))
    )
    return with_car(page_counts_df).select(
        "page_path", "car_brand", "car_model", "n_hits"
    )
