-- Mean tenure on each month end, brute force over every person and date.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), dates AS (
  SELECT last_day((DATE '2021-01-01' + to_months(range::INT))::DATE) AS as_of_date FROM range(0, 60)
)
SELECT d.as_of_date, count(p.employee_id)::BIGINT AS employees,
       avg((least(coalesce(p.exit_date, d.as_of_date), d.as_of_date) - p.hire_date)::DOUBLE) AS avg_tenure_days
FROM dates d LEFT JOIN people p ON p.hire_date <= d.as_of_date
GROUP BY d.as_of_date
