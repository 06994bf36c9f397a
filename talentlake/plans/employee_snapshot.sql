-- The month-end employee snapshot, brute force: every employee on every
-- month end from 2021-01-31 to 2025-12-31 with the latest event by that
-- day, the current birth date and the latest valid rating by that day.
-- Rounding half up is done in integers.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), dates AS (
  SELECT last_day((DATE '2021-01-01' + to_months(range::INT))::DATE) AS d FROM range(0, 60)
), rows AS (
  SELECT dates.d, p.* FROM dates JOIN people p
    ON p.hire_date <= dates.d AND (p.exit_date IS NULL OR p.exit_date >= date_trunc('month', dates.d))
), states AS (
  SELECT r.*, e.department_id, e.position_id, e.location_id, e.base_salary, e.total_compensation,
         row_number() OVER (PARTITION BY r.employee_id, r.d
                            ORDER BY e.effective_date DESC, e.recorded_at DESC, e.event_id DESC) AS rn
  FROM rows r JOIN events e ON e.employee_id = r.employee_id AND e.effective_date <= r.d
), extracts AS (
  SELECT DISTINCT ON (record_id) * FROM hris_employees
  WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
), births AS (
  SELECT employee_id,
         try_strptime(date_of_birth, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d', '%d %b %Y'])::DATE AS dob,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY effective_date DESC, extracted_at DESC, record_id DESC) AS rn
  FROM extracts
), reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), rated AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND overall_rating BETWEEN 1 AND 5 AND NOT coalesce(period_start > period_end, FALSE)
), scored AS (
  SELECT s.*, b.dob, rt.overall_rating,
         row_number() OVER (PARTITION BY s.employee_id, s.d ORDER BY rt.review_date DESC, rt.review_id DESC) AS pick
  FROM states s
  LEFT JOIN births b ON b.employee_id = s.employee_id AND b.rn = 1
  LEFT JOIN rated rt ON rt.employee_id = s.employee_id AND rt.review_date <= s.d
  WHERE s.rn = 1
), measured AS (
  SELECT *, (least(d, coalesce(exit_date, d)) - hire_date)::BIGINT AS days,
         coalesce(date_trunc('month', exit_date) = date_trunc('month', d), FALSE) AS is_term
  FROM scored WHERE pick = 1
)
SELECT d AS snapshot_date, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, employee_id,
       department_id, position_id, location_id, base_salary, total_compensation,
       days::INT AS tenure_days,
       (sign(days) * ((abs(days) * 800 + 1461) // 2922))::DECIMAL(18,0) / 100 AS tenure_years,
       floor(((year(d) * 10000 + month(d) * 100 + day(d))
              - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000)::INT AS age_years,
       NOT is_term AS is_active_employee,
       date_trunc('month', hire_date) = date_trunc('month', d) AND NOT is_term AS is_new_hire,
       is_term AS is_termination,
       overall_rating AS performance_score
FROM measured
