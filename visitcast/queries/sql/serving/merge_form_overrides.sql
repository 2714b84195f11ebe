SELECT entry_id, field_name, 'json' AS source, number_value, text_value FROM pasted_values
UNION ALL
SELECT entry_id, field_name, 'form', number_value, text_value
FROM typed_values ANTI JOIN pasted_values USING (entry_id, field_name)
