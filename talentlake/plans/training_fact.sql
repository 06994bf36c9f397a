-- One row per enrolment (negative hours left out) with canonical status.
WITH enrolments AS (
  SELECT DISTINCT ON (enrolment_id) * FROM training_enrolments
), kept AS (
  SELECT * FROM enrolments WHERE training_hours IS NULL OR training_hours >= 0
)
SELECT enrolment_id, employee_id, program_id, training_category, skill, training_type, provider, is_mandatory,
       start_date AS training_date, due_date, completion_date,
       CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
         WHEN 'completed' THEN 'Completed' WHEN 'in progress' THEN 'In Progress'
         WHEN 'cancelled' THEN 'Cancelled' END AS completion_status,
       training_hours, training_cost, score_after AS assessment_score, satisfaction_score,
       (score_after - score_before)::DECIMAL(4,2) AS skill_improvement
FROM kept
