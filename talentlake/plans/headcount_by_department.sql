-- Active headcount, hires and terminations per month end and department
-- since 2024-01-01, brute force: every employee on every month end, the
-- latest event by that day, and the department record holding that day.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), dates AS (
  SELECT last_day((DATE '2024-01-01' + to_months(range::INT))::DATE) AS d FROM range(0, 24)
), rows AS (
  SELECT dates.d, p.* FROM dates JOIN people p
    ON p.hire_date <= dates.d AND (p.exit_date IS NULL OR p.exit_date >= date_trunc('month', dates.d))
), states AS (
  SELECT r.*, e.department_id,
         row_number() OVER (PARTITION BY r.employee_id, r.d
                            ORDER BY e.effective_date DESC, e.recorded_at DESC, e.event_id DESC) AS rn
  FROM rows r JOIN events e ON e.employee_id = r.employee_id AND e.effective_date <= r.d
), org AS (
  SELECT *, row_number() OVER (PARTITION BY department_id, effective_date ORDER BY recorded_at DESC) AS rn
  FROM org_units
), named AS (
  SELECT s.*, o.department_name, o.division,
         row_number() OVER (PARTITION BY s.employee_id, s.d ORDER BY o.effective_date DESC) AS on_day
  FROM states s JOIN org o ON o.rn = 1 AND o.department_id = s.department_id AND o.effective_date <= s.d
  WHERE s.rn = 1
), flagged AS (
  SELECT *,
         coalesce(date_trunc('month', exit_date) = date_trunc('month', d), FALSE) AS is_term,
         date_trunc('month', hire_date) = date_trunc('month', d) AS hired_in_month
  FROM named WHERE on_day = 1
)
SELECT year(d)::INT AS year_number, month(d)::INT AS month_number, d AS full_date, department_name, division,
       count(*) FILTER (WHERE NOT is_term)::BIGINT AS active_headcount,
       count(*) FILTER (WHERE hired_in_month AND NOT is_term)::BIGINT AS new_hires,
       count(*) FILTER (WHERE is_term)::BIGINT AS terminations
FROM flagged
GROUP BY 1, 2, 3, 4, 5
