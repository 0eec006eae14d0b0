WITH latest AS (
    SELECT * FROM load_log
    QUALIFY row_number() OVER (PARTITION BY batch_id, sheet_label ORDER BY finished_at DESC, log_id DESC) = 1
),
tried AS (
    SELECT batch_id, bool_and(status = 'success') AS succeeded, sum(rows_loaded) AS rows_loaded
    FROM latest
    GROUP BY batch_id
)
SELECT company_id, created_at::DATE AS run_date,
       count(*) AS batch_count,
       count(*) FILTER (WHERE succeeded) AS success_count,
       count(*) FILTER (WHERE NOT succeeded) AS failed_count,
       count(*) FILTER (WHERE succeeded IS NULL) AS untried_count,
       coalesce(sum(rows_loaded) FILTER (WHERE succeeded), 0)::BIGINT AS total_rows
FROM batch_registry
LEFT JOIN tried USING (batch_id)
GROUP BY company_id, run_date
