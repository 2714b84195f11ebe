-- Patterns and word lists that several relations share.
SELECT
    '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*' AS csv_record,
    ',("(?:[^"]|"")*"|[^",]*)' AS csv_field,
    ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_number,
    ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *' AS feature_number,
    ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'] AS missing_markers,
    ['visit_number', 'visit_hour', 'visit_dow', 'is_weekend', 'is_organic', 'is_paid', 'is_social',
     'is_email', 'is_push', 'is_sms', 'is_perf', 'events_in_session', 'unique_event_types', 'n_brands',
     'n_models', 'any_car_detail', 'is_big_city', 'is_top_brand', 'has_model', 'is_returning_user']
        AS numeric_features,
    ['utm_medium', 'device_category', 'geo_country', 'geo_city', 'traffic_group', 'car_brand',
     'car_model', 'brand_model'] AS categorical_features
