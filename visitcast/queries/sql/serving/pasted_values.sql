-- The values that the pasted JSON of each form entry gives.
WITH documents AS (
    SELECT entry_id, try_cast(extra_json AS JSON) AS document, coalesce(document -> '$.features', document) AS pasted
    FROM form_entries
)
SELECT entry_id, item.key AS field_name,
    CASE WHEN item.type IN ('BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN item.value::DOUBLE END AS number_value,
    CASE WHEN item.type = 'VARCHAR' THEN item.value ->> '$' END AS text_value
FROM documents, json_each(pasted) AS item
WHERE json_type(pasted) = 'OBJECT'
QUALIFY item.id = max(item.id) OVER (PARTITION BY entry_id, item.key) AND item.type != 'NULL'
