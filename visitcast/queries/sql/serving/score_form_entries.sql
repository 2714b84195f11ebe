-- records: form_records
WITH modes AS (
    SELECT entry_id,
        CASE WHEN allow_override THEN lower(replace(try_cast(extra_json AS JSON) ->> '$.mode', '-', '_')) END AS asked,
        CASE WHEN asked IN ('bestf1', 'best_f1') THEN 'bestF1' WHEN asked = 'hi_recall' THEN asked ELSE form_mode END
            AS threshold_mode
    FROM form_entries
), scored AS (
    SELECT *,
        CASE WHEN lower(replace(threshold_mode, '-', '_')) = 'hi_recall' THEN high_recall ELSE best_f1 END
            AS threshold_used
    FROM modes JOIN record_scores ON record_id = entry_id
)
SELECT entry_id, proba, (proba >= threshold_used)::INTEGER AS y_hat, threshold_used, threshold_mode FROM scored
