WITH latest AS (
    SELECT batch_id, sheet_label, CASE WHEN status = 'success' THEN 'loaded' ELSE 'failed' END AS status,
           rows_loaded, finished_at AS updated_at, true AS from_log
    FROM load_log
    QUALIFY row_number() OVER (PARTITION BY batch_id, sheet_label ORDER BY finished_at DESC, log_id DESC) = 1
),
candidates AS (
    SELECT * FROM latest
    UNION ALL
    SELECT batch_id, sheet_label, status, rows_loaded, updated_at, false FROM batch_sheets
),
merged AS (
    SELECT batch_id, sheet_label, status, rows_loaded, updated_at,
           CASE WHEN NOT from_log THEN 'kept'
                WHEN count(*) OVER (PARTITION BY batch_id, sheet_label) = 1 THEN 'inserted'
                ELSE 'updated' END AS change_kind
    FROM candidates
    WHERE batch_id IN (SELECT batch_id FROM batch_registry)
    QUALIFY row_number() OVER (PARTITION BY batch_id, sheet_label ORDER BY updated_at DESC, from_log) = 1
)
SELECT *, CASE WHEN bool_or(status = 'failed') OVER (PARTITION BY batch_id) THEN 'failed' ELSE 'loaded' END
          AS batch_status
FROM merged
