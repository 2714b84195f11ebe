SELECT line_no, utm_medium,
    CASE
        WHEN utm_medium IN ('organic', 'referral', '(none)') THEN 'organic'
        WHEN utm_medium IN ('cpc', 'cpm', 'cpv', 'cpa') THEN 'performance'
        WHEN utm_medium IN ('smm', 'fb_smm', 'vk_smm', 'ok_smm', 'tg', 'stories', 'blogger_channel',
            'blogger_stories', 'blogger_header', 'social') THEN 'social'
        WHEN utm_medium IN ('email', 'push', 'sms', 'banner') THEN utm_medium
        ELSE 'other'
    END AS traffic_group,
    (traffic_group = 'organic')::INTEGER AS is_organic,
    1 - is_organic AS is_paid,
    (traffic_group = 'social')::INTEGER AS is_social,
    (traffic_group = 'email')::INTEGER AS is_email,
    (traffic_group = 'push')::INTEGER AS is_push,
    (traffic_group = 'sms')::INTEGER AS is_sms,
    (traffic_group = 'performance')::INTEGER AS is_perf,
    CASE
        WHEN utm_medium IN ('cpc', 'yandex_cpc', 'google_cpc') THEN 'cpc'
        WHEN utm_medium IN ('cpv', 'cpm', 'CPM', 'cpa') THEN 'cpm'
        WHEN utm_medium = 'smartbanner' THEN 'banner'
        ELSE traffic_group
    END AS utm_medium_norm
FROM web_sessions
