-- Orphan values of every checked reference with the rows holding them.
SELECT 'job_events.department_id' AS reference, department_id AS value, count(*)::BIGINT AS row_count
FROM job_events
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM org_units WHERE department_id IS NOT NULL)
GROUP BY department_id
UNION ALL
SELECT 'job_events.previous_department_id' AS reference, previous_department_id AS value, count(*)::BIGINT AS row_count
FROM job_events
WHERE previous_department_id IS NOT NULL AND previous_department_id NOT IN (SELECT department_id FROM org_units WHERE department_id IS NOT NULL)
GROUP BY previous_department_id
UNION ALL
SELECT 'job_events.position_id' AS reference, position_id AS value, count(*)::BIGINT AS row_count
FROM job_events
WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_positions WHERE position_id IS NOT NULL)
GROUP BY position_id
UNION ALL
SELECT 'job_events.location_id' AS reference, location_id AS value, count(*)::BIGINT AS row_count
FROM job_events
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM work_sites WHERE location_id IS NOT NULL)
GROUP BY location_id
UNION ALL
SELECT 'job_events.manager_id' AS reference, manager_id AS value, count(*)::BIGINT AS row_count
FROM job_events
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY manager_id
UNION ALL
SELECT 'perf_reviews.employee_id' AS reference, employee_id AS value, count(*)::BIGINT AS row_count
FROM perf_reviews
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY employee_id
UNION ALL
SELECT 'perf_reviews.reviewer_id' AS reference, reviewer_id AS value, count(*)::BIGINT AS row_count
FROM perf_reviews
WHERE reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY reviewer_id
UNION ALL
SELECT 'training_enrolments.employee_id' AS reference, employee_id AS value, count(*)::BIGINT AS row_count
FROM training_enrolments
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY employee_id
UNION ALL
SELECT 'requisitions.position_id' AS reference, position_id AS value, count(*)::BIGINT AS row_count
FROM requisitions
WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_positions WHERE position_id IS NOT NULL)
GROUP BY position_id
UNION ALL
SELECT 'requisitions.department_id' AS reference, department_id AS value, count(*)::BIGINT AS row_count
FROM requisitions
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM org_units WHERE department_id IS NOT NULL)
GROUP BY department_id
UNION ALL
SELECT 'requisitions.location_id' AS reference, location_id AS value, count(*)::BIGINT AS row_count
FROM requisitions
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM work_sites WHERE location_id IS NOT NULL)
GROUP BY location_id
UNION ALL
SELECT 'requisitions.hired_employee_id' AS reference, hired_employee_id AS value, count(*)::BIGINT AS row_count
FROM requisitions
WHERE hired_employee_id IS NOT NULL AND hired_employee_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY hired_employee_id
UNION ALL
SELECT 'policy_sales.channel_id' AS reference, channel_id AS value, count(*)::BIGINT AS row_count
FROM policy_sales
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM sales_channels WHERE channel_id IS NOT NULL)
GROUP BY channel_id
UNION ALL
SELECT 'policy_sales.agent_id' AS reference, agent_id AS value, count(*)::BIGINT AS row_count
FROM policy_sales
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY agent_id
UNION ALL
SELECT 'channel_periods.channel_id' AS reference, channel_id AS value, count(*)::BIGINT AS row_count
FROM channel_periods
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM sales_channels WHERE channel_id IS NOT NULL)
GROUP BY channel_id
UNION ALL
SELECT 'org_units.parent_department_id' AS reference, parent_department_id AS value, count(*)::BIGINT AS row_count
FROM org_units
WHERE parent_department_id IS NOT NULL AND parent_department_id NOT IN (SELECT department_id FROM org_units WHERE department_id IS NOT NULL)
GROUP BY parent_department_id
UNION ALL
SELECT 'org_units.head_employee_id' AS reference, head_employee_id AS value, count(*)::BIGINT AS row_count
FROM org_units
WHERE head_employee_id IS NOT NULL AND head_employee_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY head_employee_id
UNION ALL
SELECT 'sales_channels.parent_channel_id' AS reference, parent_channel_id AS value, count(*)::BIGINT AS row_count
FROM sales_channels
WHERE parent_channel_id IS NOT NULL AND parent_channel_id NOT IN (SELECT channel_id FROM sales_channels WHERE channel_id IS NOT NULL)
GROUP BY parent_channel_id
UNION ALL
SELECT 'sales_channels.manager_employee_id' AS reference, manager_employee_id AS value, count(*)::BIGINT AS row_count
FROM sales_channels
WHERE manager_employee_id IS NOT NULL AND manager_employee_id NOT IN (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL)
GROUP BY manager_employee_id
UNION ALL
SELECT 'job_positions.reports_to_position_id' AS reference, reports_to_position_id AS value, count(*)::BIGINT AS row_count
FROM job_positions
WHERE reports_to_position_id IS NOT NULL AND reports_to_position_id NOT IN (SELECT position_id FROM job_positions WHERE position_id IS NOT NULL)
GROUP BY reports_to_position_id
