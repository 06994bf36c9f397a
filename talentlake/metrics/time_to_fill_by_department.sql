-- Mean days to fill per department and company-wide.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC) AS rn FROM requisitions
), filled AS (
  SELECT department_id, (hire_date - posted_date) AS days FROM latest WHERE rn = 1 AND hire_date IS NOT NULL
)
SELECT 'department' AS level, department_id, count(*)::BIGINT AS filled, avg(days::DOUBLE) AS avg_time_to_fill_days
FROM filled GROUP BY department_id
UNION ALL
SELECT 'all', NULL, count(*)::BIGINT, avg(days::DOUBLE) FROM filled
