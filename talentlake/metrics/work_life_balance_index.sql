-- Weighted work-life balance index per wave (weights 0.5, 0.3, 0.2).
WITH answers AS (
  SELECT DISTINCT ON (response_id) * FROM engagement_surveys
), means AS (
  SELECT survey_id,
         avg(score::DOUBLE) FILTER (WHERE factor = 'work_life_balance') AS wlb,
         avg(score::DOUBLE) FILTER (WHERE factor = 'manager_support') AS ms,
         avg(score::DOUBLE) FILTER (WHERE factor = 'engagement') AS en
  FROM answers
  WHERE score BETWEEN 0 AND 10 AND factor IN ('work_life_balance', 'manager_support', 'engagement')
  GROUP BY survey_id
)
SELECT survey_id, wlb AS work_life_balance_mean, ms AS manager_support_mean, en AS engagement_mean,
       (coalesce(0.5 * wlb, 0) + coalesce(0.3 * ms, 0) + coalesce(0.2 * en, 0))
       / ((CASE WHEN wlb IS NOT NULL THEN 0.5 ELSE 0 END) + (CASE WHEN ms IS NOT NULL THEN 0.3 ELSE 0 END)
          + (CASE WHEN en IS NOT NULL THEN 0.2 ELSE 0 END)) AS composite_index
FROM means
