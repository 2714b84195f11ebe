SELECT source, file_name, count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'bad_quoting') AS n_bad_quoting,
    count(*) FILTER (outcome = 'too_many') AS n_too_many,
    count(*) FILTER (outcome = 'padded') AS n_padded,
    count(*) FILTER (outcome = 'complete') AS n_complete
FROM export_lines
GROUP BY ALL
