SELECT feed, finished_at::DATE AS load_date,
       count(*) AS attempt_count,
       count(*) FILTER (WHERE status <> 'success') AS error_count,
       coalesce(sum(rows_loaded) FILTER (WHERE status = 'success'), 0)::BIGINT AS rows_loaded
FROM load_log
GROUP BY feed, load_date
