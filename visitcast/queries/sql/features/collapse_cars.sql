SELECT session_id, car_brand, car_model, brand_model, is_top_brand, has_model
FROM pooled_visits WHERE basis = 'all'
