WITH RECURSIVE walk AS (
    SELECT model_version, record_id, vector, member_name, tree_no, 0::BIGINT AS node_no
    FROM (SELECT model_version, record_id, list(encoded ORDER BY feature_no) AS vector FROM encoded_values GROUP BY ALL)
    JOIN (SELECT DISTINCT model_version, member_name, tree_no FROM tree_nodes) USING (model_version)
    UNION ALL
    SELECT model_version, record_id, vector, member_name, tree_no,
        CASE WHEN vector[feature_no + 1] < split_value THEN below_node ELSE other_node END
    FROM walk JOIN tree_nodes USING (model_version, member_name, tree_no, node_no)
    WHERE feature_no != -1
)
SELECT model_version, record_id, member_name, 1 / (1 + exp(-fsum(leaf_value))) AS raw_score
FROM walk JOIN tree_nodes USING (model_version, member_name, tree_no, node_no)
WHERE feature_no = -1
GROUP BY ALL
