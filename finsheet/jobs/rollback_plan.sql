WITH chosen AS (
    SELECT DISTINCT r.request_id, s.feed, r.company_id, r.target_date
    FROM run_requests r
    JOIN feed_sheets s
      ON (r.report_group IS NULL AND coalesce(len(r.feeds), 0) = 0)
      OR s.report_group = r.report_group
      OR list_contains(r.feeds, s.feed)
    WHERE r.request_kind = 'rollback'
)
SELECT c.request_id, c.feed, c.company_id, c.target_date,
       CASE WHEN b.batch_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       b.batch_id, b.file_date, b.raw_path
FROM chosen c
LEFT JOIN batch_registry b
  ON b.company_id = c.company_id AND b.feed = c.feed AND b.status <> 'failed' AND b.file_date <= c.target_date
QUALIFY row_number() OVER (
    PARTITION BY c.request_id, c.feed ORDER BY b.file_date DESC, b.created_at DESC, b.batch_id DESC) = 1
