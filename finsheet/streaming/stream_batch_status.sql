WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, sheet_label ORDER BY finished_at DESC, log_id DESC) = 1
              AS is_latest
    FROM load_log
)
SELECT batch_id,
       CASE WHEN bool_and(status = 'success') FILTER (WHERE is_latest) THEN 'loaded' ELSE 'failed' END AS batch_status,
       count(*) FILTER (WHERE is_latest) AS sheet_count,
       coalesce(sum(rows_loaded) FILTER (WHERE is_latest), 0)::BIGINT AS rows_loaded,
       count(*) AS attempt_count,
       max(finished_at) AS updated_at
FROM entries
GROUP BY batch_id
