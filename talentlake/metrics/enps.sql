-- Employee net promoter score per survey wave.
WITH answers AS (
  SELECT DISTINCT ON (response_id) * FROM engagement_surveys
), counted AS (
  SELECT * FROM answers WHERE factor = 'enps' AND score BETWEEN 0 AND 10
)
SELECT survey_id,
       count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE score >= 9)::BIGINT AS promoters,
       count(*) FILTER (WHERE score <= 6)::BIGINT AS detractors,
       (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) * 100.0 / count(*) AS enps
FROM counted
GROUP BY survey_id
