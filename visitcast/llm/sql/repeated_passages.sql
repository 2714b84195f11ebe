WITH contents AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(strings, 1) AS place, unnest(strings) AS string
    FROM (SELECT doc_id, [bytes[i + 1 : i + 50] FOR i IN range(octet_length(bytes))] AS strings FROM contents)
),
judged AS (
    SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats FROM windows
),
covered AS (
    SELECT doc_id, place, string[1:1] AS byte,
        bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
        bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM contents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
