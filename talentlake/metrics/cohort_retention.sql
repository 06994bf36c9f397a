-- Share of each quarterly hire cohort still employed after 3, 6, 12 and 24 months.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), horizons AS (
  SELECT unnest([3, 6, 12, 24]) AS h
), reached AS (
  SELECT p.*, h, (p.hire_date + to_months(h))::DATE AS reach
  FROM people p JOIN horizons ON TRUE
  WHERE p.hire_date >= DATE '2021-01-01'
)
SELECT date_trunc('quarter', hire_date)::DATE AS cohort_start, h::INT AS horizon_months,
       count(*)::BIGINT AS hired,
       count(*) FILTER (WHERE exit_date IS NULL OR exit_date > reach)::BIGINT AS retained,
       count(*) FILTER (WHERE exit_date IS NULL OR exit_date > reach) * 100.0 / count(*) AS retention_percent
FROM reached WHERE reach <= DATE '2025-12-31'
GROUP BY 1, 2
