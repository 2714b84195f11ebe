WITH verdicts AS (
    SELECT upload_id,
        numbers[6] = 1 - numbers[5] AS paid_flag,
        numbers[4] = (numbers[3] IN (5, 6))::INTEGER AS weekend_flag,
        numbers[13] <= numbers[12] AS event_counts,
        categories[5] = CASE
            WHEN categories[1] IN ('organic', 'referral', '(none)') THEN 'organic'
            WHEN categories[1] IN ('cpc', 'cpm', 'cpv', 'cpa') THEN 'performance'
            WHEN categories[1] IN ('smm', 'fb_smm', 'vk_smm', 'ok_smm', 'tg', 'stories', 'blogger_channel',
                'blogger_stories', 'blogger_header', 'social') THEN 'social'
            WHEN categories[1] IN ('email', 'push', 'sms', 'banner') THEN categories[1]
            WHEN categories[1] IS NOT NULL THEN 'other'
        END AS traffic_group,
        categories[8] = categories[6] || '_' || categories[7] AS brand_model
    FROM upload_records
)
SELECT upload_id, rule_name, count(*) AS n_checked, count(*) FILTER (NOT holds) AS n_broken
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE upload_id) INTO NAME rule_name VALUE holds)
GROUP BY ALL
