-- One row per requisition (latest version) with funnel counts.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC) AS rn FROM requisitions
)
SELECT requisition_id, status, position_id, department_id, location_id, posted_date, hire_date,
       hired_employee_id, source_channel,
       len(applications)::INT AS number_of_applicants,
       len(list_filter(applications, lambda a: a.furthest_stage IN ('interviewed', 'offered', 'accepted')))::INT
         AS number_of_interviews,
       len(list_filter(applications, lambda a: a.furthest_stage IN ('offered', 'accepted')))::INT AS number_of_offers,
       len(list_filter(applications, lambda a: a.furthest_stage = 'accepted'))::INT AS offers_accepted,
       (hire_date - posted_date)::INT AS time_to_fill_days,
       recruiting_cost AS cost_per_hire, recruiter_satisfaction, hiring_manager_satisfaction
FROM latest WHERE rn = 1
