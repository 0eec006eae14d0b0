WITH gaps AS (
    SELECT *, finished_at - lag(finished_at) OVER (PARTITION BY company_id ORDER BY finished_at, log_id) AS gap
    FROM load_log
),
runs AS (
    SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY company_id ORDER BY finished_at, log_id) AS run_no
    FROM gaps
)
SELECT company_id, min(finished_at) AS first_at, max(finished_at) AS last_at,
       count(*) AS attempt_count,
       count(*) FILTER (WHERE status <> 'success') AS error_count,
       coalesce(sum(rows_loaded) FILTER (WHERE status = 'success'), 0)::BIGINT AS rows_loaded
FROM runs
GROUP BY company_id, run_no
