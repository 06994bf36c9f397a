-- Rules broken by each review's latest submission, in rule order.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), hired AS (
  SELECT DISTINCT employee_id FROM job_events WHERE event_type = 'hire'
), flagged AS (
  SELECT l.review_id, l.employee_id,
         list_filter([
           CASE WHEN l.overall_rating < 1 OR l.overall_rating > 5 THEN 'rating_range' END,
           CASE WHEN l.period_start > l.period_end THEN 'period_order' END,
           CASE WHEN h.employee_id IS NULL THEN 'unknown_employee' END,
           CASE WHEN l.goals_met > l.goals_set THEN 'goals_met_above_set' END], lambda x: x IS NOT NULL) AS violations
  FROM latest l LEFT JOIN hired h ON h.employee_id = l.employee_id
  WHERE l.rn = 1
)
SELECT review_id, employee_id, len(violations) > 0 AS is_quarantined, violations FROM flagged
