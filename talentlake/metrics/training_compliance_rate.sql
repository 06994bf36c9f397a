-- Mandatory trainings completed by their due date per month due.
WITH enrolments AS (
  SELECT DISTINCT ON (enrolment_id) * FROM training_enrolments
), due AS (
  SELECT due_date, completion_date, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s
  FROM enrolments
  WHERE (training_hours IS NULL OR training_hours >= 0) AND is_mandatory AND due_date IS NOT NULL
)
SELECT date_trunc('month', due_date)::DATE AS month_start, count(*)::BIGINT AS required,
       count(*) FILTER (WHERE s = 'completed' AND completion_date <= due_date)::BIGINT AS compliant,
       count(*) FILTER (WHERE s = 'completed' AND completion_date <= due_date) * 100.0 / count(*) AS compliance_percent
FROM due GROUP BY 1
