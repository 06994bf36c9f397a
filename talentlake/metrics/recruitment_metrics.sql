-- Recruitment measures per posting month.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC) AS rn FROM requisitions
), fact AS (
  SELECT posted_date, hired_employee_id, recruiting_cost AS cost_per_hire,
         (hire_date - posted_date) AS time_to_fill_days,
         len(applications) AS applicants,
         len(list_filter(applications, lambda a: a.furthest_stage IN ('interviewed', 'offered', 'accepted'))) AS interviews,
         len(list_filter(applications, lambda a: a.furthest_stage IN ('offered', 'accepted'))) AS offers,
         len(list_filter(applications, lambda a: a.furthest_stage = 'accepted')) AS accepted
  FROM latest WHERE rn = 1
)
SELECT date_trunc('month', posted_date)::DATE AS month_start,
       count(*)::BIGINT AS requisitions,
       count(hired_employee_id)::BIGINT AS hires,
       avg(time_to_fill_days::DOUBLE) AS avg_time_to_fill_days,
       CASE WHEN count(hired_employee_id) > 0 THEN sum(cost_per_hire)::DOUBLE / count(hired_employee_id) END
         AS cost_per_hire,
       avg(applicants::DOUBLE) AS applications_per_requisition,
       CASE WHEN sum(interviews) <> 0 THEN sum(offers)::DOUBLE / sum(interviews) END AS interview_to_offer_ratio,
       CASE WHEN sum(offers) <> 0 THEN sum(accepted) * 100.0 / sum(offers) END AS offer_acceptance_rate
FROM fact
GROUP BY 1
