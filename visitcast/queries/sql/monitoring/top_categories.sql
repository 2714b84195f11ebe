SELECT model_version, feature,
    (row_number() OVER (PARTITION BY model_version, feature ORDER BY share DESC, category))::INTEGER AS place,
    category, share
FROM release_shares
QUALIFY place <= 10
