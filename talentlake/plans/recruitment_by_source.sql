-- The six recruitment measures per raw source channel; the acceptance rate
-- is a half-up mean of per-requisition rates, done in integer micro-units.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC) AS rn FROM requisitions
), fact AS (
  SELECT source_channel, recruiting_cost AS cost_per_hire,
         len(applications) AS applicants,
         len(list_filter(applications, lambda a: a.furthest_stage IN ('interviewed', 'offered', 'accepted'))) AS interviews,
         len(list_filter(applications, lambda a: a.furthest_stage IN ('offered', 'accepted')))::HUGEINT AS offers,
         len(list_filter(applications, lambda a: a.furthest_stage = 'accepted'))::HUGEINT AS accepted
  FROM latest WHERE rn = 1
), rated AS (
  SELECT *, CASE WHEN offers > 0 THEN (accepted * 200000000 + offers) // (2 * offers) END AS micro_rate FROM fact
)
SELECT source_channel, count(*)::BIGINT AS total_requisitions,
       avg(cost_per_hire::DOUBLE) AS avg_cost_per_hire, avg(applicants::DOUBLE) AS avg_applicants,
       avg(interviews::DOUBLE) AS avg_interviews, avg(accepted::DOUBLE) AS avg_offers,
       CASE WHEN count(micro_rate) > 0 THEN
         ((2 * sum(micro_rate) + count(micro_rate) * 10000) // (2 * count(micro_rate) * 10000))::DECIMAL(18,0) / 100
       END::DECIMAL(5,2) AS offer_acceptance_rate
FROM rated GROUP BY source_channel
