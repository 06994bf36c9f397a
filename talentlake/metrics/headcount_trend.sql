-- Month-end active headcount with the change from the month before.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), dates AS (
  SELECT last_day((DATE '2021-01-01' + to_months(range::INT))::DATE) AS d FROM range(0, 60)
), heads AS (
  SELECT dates.d, count(p.employee_id)::BIGINT AS headcount
  FROM dates LEFT JOIN people p
    ON p.hire_date <= dates.d AND (p.exit_date IS NULL OR date_trunc('month', p.exit_date) > date_trunc('month', dates.d))
  GROUP BY dates.d
), lagged AS (
  SELECT *, lag(headcount) OVER (ORDER BY d) AS prev FROM heads
)
SELECT d AS snapshot_date, headcount, (headcount - prev)::BIGINT AS change,
       CASE WHEN prev <> 0 THEN (headcount - prev) * 100.0 / prev END AS growth_percent
FROM lagged
