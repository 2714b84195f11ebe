WITH pages AS (
    SELECT lower(split_part(hit_page_path, '?', 1)) AS page_path, count(*) AS n_hits
    FROM web_hits WHERE hit_page_path IS NOT NULL GROUP BY 1
), matched AS (
    SELECT *,
        coalesce(
            nullif(regexp_extract(page_path, '/cars/(?:all/)?([a-z0-9-]+)/([a-z0-9-]+)', 1), ''),
            regexp_extract(page_path, '/cars/(?:all/)?([a-z0-9-]+)/?$', 1)
        ) AS brand,
        regexp_extract(page_path, '/cars/(?:all/)?([a-z0-9-]+)/([a-z0-9-]+)', 2) AS model
    FROM pages
)
SELECT page_path,
    nullif(trim(regexp_replace(brand, '-+', '-', 'g'), '-'), '') AS car_brand,
    nullif(trim(regexp_replace(model, '-+', '-', 'g'), '-'), '') AS car_model,
    n_hits
FROM matched
