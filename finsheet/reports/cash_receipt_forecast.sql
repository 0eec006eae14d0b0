WITH receipts AS (
    SELECT company_id, posting_date, sum(debit_amount)::DOUBLE AS received
    FROM stored_ledger
    WHERE posting_date IS NOT NULL
    GROUP BY company_id, posting_date
),
spans AS (
    SELECT company_id, min(posting_date) AS first_date, max(posting_date) AS last_date,
           (max(posting_date) - min(posting_date) + 1)::INTEGER AS day_count
    FROM receipts
    GROUP BY company_id
),
days AS (
    SELECT *, unnest(range(day_count))::INTEGER AS x FROM spans WHERE day_count >= 14
),
trends AS (
    SELECT d.company_id, last_date, day_count,
           regr_intercept(coalesce(received, 0), x) AS intercept, regr_slope(coalesce(received, 0), x) AS slope
    FROM days d
    LEFT JOIN receipts r ON r.company_id = d.company_id AND r.posting_date = d.first_date + d.x
    GROUP BY d.company_id, last_date, day_count
)
SELECT *, 30 * intercept + slope * list_sum(range(day_count, day_count + 30))::DOUBLE AS forecast_30_days
FROM trends
