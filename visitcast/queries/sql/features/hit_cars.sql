-- Every identified hit with the car of its page.
SELECT session_id, loaded_at, car_brand, car_model
FROM web_hits LEFT JOIN page_path_cars ON page_path = lower(split_part(hit_page_path, '?', 1))
WHERE session_id IS NOT NULL
