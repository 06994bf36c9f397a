-- Candidates reaching each funnel stage per department, with conversion
-- from the previous stage.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC) AS rn FROM requisitions
), sums AS (
  SELECT department_id,
         sum(len(applications)) AS applied,
         sum(len(list_filter(applications, lambda a: a.furthest_stage IN ('interviewed', 'offered', 'accepted')))) AS interviewed,
         sum(len(list_filter(applications, lambda a: a.furthest_stage IN ('offered', 'accepted')))) AS offered,
         sum(len(list_filter(applications, lambda a: a.furthest_stage = 'accepted'))) AS accepted
  FROM latest WHERE rn = 1 GROUP BY department_id
), stages AS (
  SELECT department_id, 'applied' AS stage, 1 AS stage_order, applied AS candidates, NULL AS prev FROM sums
  UNION ALL SELECT department_id, 'interviewed', 2, interviewed, applied FROM sums
  UNION ALL SELECT department_id, 'offered', 3, offered, interviewed FROM sums
  UNION ALL SELECT department_id, 'accepted', 4, accepted, offered FROM sums
)
SELECT department_id, stage, stage_order::INT AS stage_order, coalesce(candidates, 0)::BIGINT AS candidates,
       CASE WHEN prev > 0 THEN candidates * 100.0 / prev END AS conversion_percent
FROM stages
