WITH cutoffs AS (
    SELECT member_name, top_percent, ceil(count(*) * top_percent / 100)::BIGINT AS k,
        list(raw_score ORDER BY raw_score DESC)[k] AS cutoff,
        nullif(sum(converted), 0) AS conversions, nullif(avg(converted), 0) AS rate
    FROM usable_scores, (VALUES (1), (5), (10), (20)) AS percents(top_percent)
    GROUP BY member_name, top_percent
)
SELECT member_name, top_percent, k, cutoff, count(*) AS n_selected, sum(converted)::BIGINT AS n_converted,
    avg(converted) AS precision, n_converted / conversions AS recall, avg(converted) / rate AS lift
FROM cutoffs JOIN usable_scores USING (member_name)
WHERE raw_score >= cutoff
GROUP BY member_name, top_percent, k, cutoff, conversions, rate
