-- One row per exit event with tenure, age, last pay, last valid rating and
-- the termination details of the latest extract carrying a termination date.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), hires AS (
  SELECT employee_id, min(effective_date) AS hire_date FROM events WHERE event_type = 'hire' GROUP BY employee_id
), exits AS (
  SELECT e.*, h.hire_date FROM events e LEFT JOIN hires h USING (employee_id) WHERE e.event_type = 'exit'
), terms AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, extracted_at DESC, record_id DESC) AS rn
  FROM hris_employees WHERE employee_id IS NOT NULL AND termination_date IS NOT NULL
), extracts AS (
  SELECT DISTINCT ON (record_id) * FROM hris_employees WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
), births AS (
  SELECT employee_id, try_strptime(date_of_birth, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d', '%d %b %Y'])::DATE AS dob,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY effective_date DESC, extracted_at DESC, record_id DESC) AS rn
  FROM extracts
), reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), rated AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND overall_rating BETWEEN 1 AND 5 AND NOT coalesce(period_start > period_end, FALSE)
), joined AS (
  SELECT x.*, t.termination_type, t.termination_reason, t.last_working_date, t.exit_interview_completed,
         t.rehire_eligible, b.dob, r.overall_rating,
         row_number() OVER (PARTITION BY x.event_id ORDER BY r.review_date DESC, r.review_id DESC) AS pick
  FROM exits x
  LEFT JOIN terms t ON t.employee_id = x.employee_id AND t.rn = 1
  LEFT JOIN births b ON b.employee_id = x.employee_id AND b.rn = 1
  LEFT JOIN rated r ON r.employee_id = x.employee_id AND r.review_date <= x.effective_date
), measured AS (
  SELECT *, (effective_date - hire_date)::BIGINT AS days FROM joined WHERE pick = 1
)
SELECT employee_id, effective_date AS termination_date, last_working_date, department_id, position_id,
       location_id, termination_type, termination_reason, exit_interview_completed, rehire_eligible,
       days::INT AS tenure_at_termination_days,
       (sign(days) * ((abs(days) * 800 + 1461) // 2922))::DECIMAL(18,0) / 100 AS tenure_at_termination_years,
       floor(((year(effective_date) * 10000 + month(effective_date) * 100 + day(effective_date))
              - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000)::INT AS age_at_termination,
       base_salary AS final_salary, overall_rating AS performance_score_last,
       overall_rating >= 4 AS regrettable_loss
FROM measured
