-- Share of each gender in every department's active headcount on
-- 2025-12-31, gender from the employee record holding that day.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), active AS (
  SELECT employee_id FROM people
  WHERE hire_date <= DATE '2025-12-31' AND (exit_date IS NULL OR exit_date >= DATE '2026-01-01')
), states AS (
  SELECT a.employee_id, e.department_id,
         row_number() OVER (PARTITION BY a.employee_id ORDER BY e.effective_date DESC, e.recorded_at DESC, e.event_id DESC) AS rn
  FROM active a JOIN events e ON e.employee_id = a.employee_id AND e.effective_date <= DATE '2025-12-31'
), extracts AS (
  SELECT DISTINCT ON (record_id) * FROM hris_employees WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
), records AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY extracted_at DESC, record_id DESC) AS rn
  FROM extracts
), genders AS (
  SELECT s.employee_id, s.department_id,
         CASE lower(regexp_replace(r.gender, '^\s+|\s+$', '', 'g'))
           WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'f' THEN 'Female' WHEN 'female' THEN 'Female'
           WHEN 'o' THEN 'Other' WHEN 'other' THEN 'Other' END AS gender,
         row_number() OVER (PARTITION BY s.employee_id ORDER BY r.effective_date DESC) AS pick
  FROM states s LEFT JOIN records r ON r.rn = 1 AND r.employee_id = s.employee_id AND r.effective_date <= DATE '2025-12-31'
  WHERE s.rn = 1
), counted AS (
  SELECT department_id, coalesce(gender, 'Unknown') AS gender, count(*) AS headcount FROM genders WHERE pick = 1 GROUP BY ALL
)
SELECT department_id, gender, headcount::BIGINT AS headcount,
       headcount * 100.0 / sum(headcount) OVER (PARTITION BY department_id) AS share_percent
FROM counted
