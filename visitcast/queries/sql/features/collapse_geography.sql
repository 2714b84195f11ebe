SELECT session_id, geo_country, geo_city, is_big_city FROM pooled_visits WHERE basis = 'all'
