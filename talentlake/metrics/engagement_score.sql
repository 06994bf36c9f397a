-- Mean engagement per wave, one (latest) answer per named person.
WITH answers AS (
  SELECT DISTINCT ON (response_id) * FROM engagement_surveys
), counted AS (
  SELECT *, row_number() OVER (
           PARTITION BY survey_id, coalesce(employee_id, '#' || response_id::VARCHAR)
           ORDER BY submitted_at DESC, response_id DESC) AS rn
  FROM answers WHERE factor = 'engagement' AND score BETWEEN 0 AND 10
)
SELECT survey_id, count(*)::BIGINT AS respondents, avg(score::DOUBLE) AS avg_engagement
FROM counted WHERE rn = 1
GROUP BY survey_id
