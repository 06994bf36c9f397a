-- Mean of each named employee's latest engagement answer.
WITH answers AS (
  SELECT DISTINCT ON (response_id) * FROM engagement_surveys
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY submitted_at DESC, response_id DESC) AS rn
  FROM answers
  WHERE factor = 'engagement' AND score BETWEEN 0 AND 10 AND employee_id IS NOT NULL
)
SELECT count(*)::BIGINT AS employees, avg(score::DOUBLE) AS avg_latest_score
FROM latest WHERE rn = 1
