-- Managers among active employees on each month end, by the employee
-- record holding on that day.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), dates AS (
  SELECT last_day((DATE '2021-01-01' + to_months(range::INT))::DATE) AS d FROM range(0, 60)
), active AS (
  SELECT dates.d, p.employee_id FROM dates JOIN people p
    ON p.hire_date <= dates.d AND (p.exit_date IS NULL OR date_trunc('month', p.exit_date) > date_trunc('month', dates.d))
), extracts AS (
  SELECT DISTINCT ON (record_id) * FROM hris_employees WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
), records AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY extracted_at DESC, record_id DESC) AS rn
  FROM extracts
), holding AS (
  SELECT a.d, a.employee_id, r.is_manager,
         row_number() OVER (PARTITION BY a.employee_id, a.d ORDER BY r.effective_date DESC) AS pick
  FROM active a LEFT JOIN records r ON r.rn = 1 AND r.employee_id = a.employee_id AND r.effective_date <= a.d
), counted AS (
  SELECT d, count(*) AS employees, count(*) FILTER (WHERE is_manager) AS managers FROM holding WHERE pick = 1 GROUP BY d
)
SELECT d AS snapshot_date, employees::BIGINT AS employees, managers::BIGINT AS managers,
       CASE WHEN employees > 0 THEN ((managers * 20000 + employees) // (2 * employees))::DECIMAL(18,0) / 100 END::DECIMAL(5,2)
         AS manager_ratio_percent
FROM counted
