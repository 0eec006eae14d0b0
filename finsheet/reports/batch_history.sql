SELECT company_id, feed,
       (row_number() OVER (PARTITION BY company_id, feed ORDER BY created_at DESC, batch_id DESC))::INTEGER
           AS history_no,
       batch_id, file_date, status, created_at
FROM batch_registry
QUALIFY history_no <= 20
