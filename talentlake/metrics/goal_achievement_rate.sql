-- Goals met over goals set per quarter of review.
WITH reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), kept AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND NOT coalesce(overall_rating < 1 OR overall_rating > 5, FALSE)
    AND NOT coalesce(period_start > period_end, FALSE)
)
SELECT date_trunc('quarter', review_date)::DATE AS quarter_start, sum(goals_set)::BIGINT AS goals_set,
       sum(goals_met)::BIGINT AS goals_met,
       CASE WHEN sum(goals_set) <> 0 THEN sum(goals_met) * 100.0 / sum(goals_set) END AS achievement_percent
FROM kept GROUP BY 1
