WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, feed ORDER BY created_at DESC, batch_id DESC) AS version_no
    FROM batch_registry
)
SELECT batch_id, company_id, feed, raw_path, version_no::INTEGER AS version_no,
       version_no > 12 AS purged,
       version_no > 12 AND raw_path NOT IN (SELECT raw_path FROM ranked WHERE version_no <= 12) AS delete_file
FROM ranked
