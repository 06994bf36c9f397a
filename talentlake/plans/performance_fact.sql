-- Latest submission of each valid review with the department the employee
-- held on the review date.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), valid AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND NOT coalesce(overall_rating < 1 OR overall_rating > 5, FALSE)
    AND NOT coalesce(period_start > period_end, FALSE)
), placed AS (
  SELECT v.*, e.department_id,
         row_number() OVER (PARTITION BY v.review_id
                            ORDER BY e.effective_date DESC, e.recorded_at DESC, e.event_id DESC) AS pick
  FROM valid v LEFT JOIN events e ON e.employee_id = v.employee_id AND e.effective_date <= v.review_date
)
SELECT review_id, employee_id, reviewer_id, department_id, review_type, review_date, period_start, period_end,
       overall_rating, goals_achievement_score, competency_score, leadership_score, goals_set, goals_met,
       potential_rating, promotion_readiness, development_priority
FROM placed WHERE pick = 1
