-- Rows breaking each row-level rule per feed (a rule evaluating to null
-- passes) beside the feed's row count; as of 2025-12-31.
WITH hris AS (
  SELECT *, try_strptime(date_of_birth, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d', '%d %b %Y'])::DATE AS dob
  FROM hris_employees
)
SELECT 'hris_employees' AS table_name, 'termination_after_hire' AS rule,
       count(*) FILTER (WHERE NOT (termination_date >= hire_date))::BIGINT AS failed_rows, count(*)::BIGINT AS checked_rows
FROM hris
UNION ALL SELECT 'hris_employees', 'hired_by_as_of', count(*) FILTER (WHERE NOT (hire_date <= DATE '2025-12-31')), count(*) FROM hris
UNION ALL SELECT 'hris_employees', 'age_16', count(*) FILTER (WHERE NOT (dob <= DATE '2009-12-31')), count(*) FROM hris
UNION ALL SELECT 'job_events', 'salary_not_negative', count(*) FILTER (WHERE NOT (base_salary >= 0)), count(*) FROM job_events
UNION ALL SELECT 'job_events', 'total_at_least_base',
  count(*) FILTER (WHERE NOT (total_compensation >= base_salary)), count(*) FROM job_events
UNION ALL SELECT 'perf_reviews', 'rating_range', count(*) FILTER (WHERE NOT (overall_rating BETWEEN 1 AND 5)), count(*)
  FROM perf_reviews
UNION ALL SELECT 'perf_reviews', 'period_order', count(*) FILTER (WHERE NOT (period_start <= period_end)), count(*)
  FROM perf_reviews
UNION ALL SELECT 'training_enrolments', 'hours_not_negative', count(*) FILTER (WHERE NOT (training_hours >= 0)), count(*)
  FROM training_enrolments
UNION ALL SELECT 'job_positions', 'max_at_least_min', count(*) FILTER (WHERE NOT (max_salary >= min_salary)), count(*)
  FROM job_positions
UNION ALL SELECT 'channel_periods', 'rates_0_100',
  count(*) FILTER (WHERE NOT (conversion_rate BETWEEN 0 AND 100 AND digital_conversion_rate BETWEEN 0 AND 100
                              AND customer_retention_rate BETWEEN 0 AND 100 AND complaint_resolution_rate BETWEEN 0 AND 100
                              AND policy_lapse_rate BETWEEN 0 AND 100)), count(*)
  FROM channel_periods
UNION ALL SELECT 'channel_periods', 'scores_1_5',
  count(*) FILTER (WHERE NOT (customer_satisfaction_score BETWEEN 1 AND 5 AND service_quality_score BETWEEN 1 AND 5)), count(*)
  FROM channel_periods
UNION ALL SELECT 'sales_channels', 'closure_after_launch', count(*) FILTER (WHERE NOT (closure_date >= launch_date)), count(*)
  FROM sales_channels
