-- Completed enrolments over all enrolments per month of start.
WITH enrolments AS (
  SELECT DISTINCT ON (enrolment_id) * FROM training_enrolments
), kept AS (
  SELECT start_date, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s
  FROM enrolments WHERE training_hours IS NULL OR training_hours >= 0
)
SELECT date_trunc('month', start_date)::DATE AS month_start, count(*)::BIGINT AS enrolled,
       count(*) FILTER (WHERE s = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE s = 'completed') * 100.0 / count(*) AS completion_percent
FROM kept GROUP BY 1
