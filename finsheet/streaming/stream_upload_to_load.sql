SELECT b.batch_id, b.company_id, b.feed, b.created_at,
       min(l.finished_at) AS first_loaded_at,
       (epoch_us(min(l.finished_at)) - epoch_us(b.created_at)) // 1000000 AS wait_seconds,
       min(l.finished_at) IS NULL AS overdue
FROM batch_registry b
LEFT JOIN load_log l
  ON l.batch_id = b.batch_id AND l.status = 'success'
 AND l.finished_at BETWEEN b.created_at AND b.created_at + INTERVAL 1 HOUR
GROUP BY b.batch_id, b.company_id, b.feed, b.created_at
