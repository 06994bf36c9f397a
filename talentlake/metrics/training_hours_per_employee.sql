-- Completed training hours per month over the month-end active headcount.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), months AS (
  SELECT (DATE '2021-01-01' + to_months(range::INT))::DATE AS month_start FROM range(0, 60)
), heads AS (
  SELECT m.month_start, count(p.employee_id) AS hc
  FROM months m LEFT JOIN people p
    ON p.hire_date <= last_day(m.month_start)
   AND (p.exit_date IS NULL OR date_trunc('month', p.exit_date) > m.month_start)
  GROUP BY m.month_start
), enrolments AS (
  SELECT DISTINCT ON (enrolment_id) * FROM training_enrolments
), done AS (
  SELECT date_trunc('month', completion_date)::DATE AS month_start, sum(training_hours) AS hours
  FROM enrolments
  WHERE (training_hours IS NULL OR training_hours >= 0)
    AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'completed'
  GROUP BY 1
)
SELECT h.month_start, coalesce(d.hours, 0)::DECIMAL(16,2) AS training_hours, h.hc::BIGINT AS headcount,
       CASE WHEN h.hc <> 0 THEN coalesce(d.hours, 0)::DOUBLE / h.hc END AS hours_per_employee
FROM heads h LEFT JOIN done d USING (month_start)
