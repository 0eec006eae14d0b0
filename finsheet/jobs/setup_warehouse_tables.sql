WITH speaking AS (
    SELECT s.target_table, f.target_column, f.field_no, replace(lower(f.dtype), ' ', '') AS dtype, s.load_mode
    FROM feed_fields f
    JOIN feed_sheets s USING (feed)
    QUALIFY row_number() OVER (PARTITION BY s.target_table, f.target_column ORDER BY f.field_no) = 1
)
SELECT target_table, target_column,
       (row_number() OVER (PARTITION BY target_table ORDER BY field_no))::INTEGER AS column_no,
       CASE WHEN dtype = 'text' OR dtype LIKE 'varchar%' THEN 'string'
            WHEN dtype = 'integer' THEN 'int'
            WHEN dtype = 'float' THEN 'double'
            ELSE replace(dtype, 'numeric', 'decimal') END AS column_type,
       CASE WHEN dtype LIKE 'varchar(%' THEN regexp_extract(dtype, '[0-9]+')::INTEGER END AS max_length,
       load_mode
FROM speaking
