-- Completeness of every column of every feed with an alert below 95 percent.
WITH counts AS (
SELECT 'hris_employees' AS table_name, 'record_id' AS column_name, count(*)::BIGINT AS row_count, count(record_id)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'employee_id' AS column_name, count(*)::BIGINT AS row_count, count(employee_id)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'source_system' AS column_name, count(*)::BIGINT AS row_count, count(source_system)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'extracted_at' AS column_name, count(*)::BIGINT AS row_count, count(extracted_at)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'effective_date' AS column_name, count(*)::BIGINT AS row_count, count(effective_date)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'first_name' AS column_name, count(*)::BIGINT AS row_count, count(first_name)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'last_name' AS column_name, count(*)::BIGINT AS row_count, count(last_name)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'email' AS column_name, count(*)::BIGINT AS row_count, count(email)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'phone' AS column_name, count(*)::BIGINT AS row_count, count(phone)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'national_id' AS column_name, count(*)::BIGINT AS row_count, count(national_id)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'date_of_birth' AS column_name, count(*)::BIGINT AS row_count, count(date_of_birth)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'gender' AS column_name, count(*)::BIGINT AS row_count, count(gender)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'ethnicity' AS column_name, count(*)::BIGINT AS row_count, count(ethnicity)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'marital_status' AS column_name, count(*)::BIGINT AS row_count, count(marital_status)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'hire_date' AS column_name, count(*)::BIGINT AS row_count, count(hire_date)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'termination_date' AS column_name, count(*)::BIGINT AS row_count, count(termination_date)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'last_working_date' AS column_name, count(*)::BIGINT AS row_count, count(last_working_date)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'termination_type' AS column_name, count(*)::BIGINT AS row_count, count(termination_type)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'termination_reason' AS column_name, count(*)::BIGINT AS row_count, count(termination_reason)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'exit_interview_completed' AS column_name, count(*)::BIGINT AS row_count, count(exit_interview_completed)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'rehire_eligible' AS column_name, count(*)::BIGINT AS row_count, count(rehire_eligible)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'employment_status' AS column_name, count(*)::BIGINT AS row_count, count(employment_status)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'employment_type' AS column_name, count(*)::BIGINT AS row_count, count(employment_type)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'employee_level' AS column_name, count(*)::BIGINT AS row_count, count(employee_level)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'job_grade' AS column_name, count(*)::BIGINT AS row_count, count(job_grade)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'is_manager' AS column_name, count(*)::BIGINT AS row_count, count(is_manager)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'hris_employees' AS table_name, 'manager_id' AS column_name, count(*)::BIGINT AS row_count, count(manager_id)::BIGINT AS non_null FROM hris_employees
UNION ALL SELECT 'job_events' AS table_name, 'event_id' AS column_name, count(*)::BIGINT AS row_count, count(event_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'recorded_at' AS column_name, count(*)::BIGINT AS row_count, count(recorded_at)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'employee_id' AS column_name, count(*)::BIGINT AS row_count, count(employee_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'event_type' AS column_name, count(*)::BIGINT AS row_count, count(event_type)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'effective_date' AS column_name, count(*)::BIGINT AS row_count, count(effective_date)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'department_id' AS column_name, count(*)::BIGINT AS row_count, count(department_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'previous_department_id' AS column_name, count(*)::BIGINT AS row_count, count(previous_department_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'position_id' AS column_name, count(*)::BIGINT AS row_count, count(position_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'location_id' AS column_name, count(*)::BIGINT AS row_count, count(location_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'manager_id' AS column_name, count(*)::BIGINT AS row_count, count(manager_id)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'pay_grade' AS column_name, count(*)::BIGINT AS row_count, count(pay_grade)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'base_salary' AS column_name, count(*)::BIGINT AS row_count, count(base_salary)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'total_compensation' AS column_name, count(*)::BIGINT AS row_count, count(total_compensation)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'bonus_amount' AS column_name, count(*)::BIGINT AS row_count, count(bonus_amount)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'stock_options_granted' AS column_name, count(*)::BIGINT AS row_count, count(stock_options_granted)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'reason' AS column_name, count(*)::BIGINT AS row_count, count(reason)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'job_events' AS table_name, 'source_system' AS column_name, count(*)::BIGINT AS row_count, count(source_system)::BIGINT AS non_null FROM job_events
UNION ALL SELECT 'requisitions' AS table_name, 'requisition_id' AS column_name, count(*)::BIGINT AS row_count, count(requisition_id)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS row_count, count(updated_at)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'status' AS column_name, count(*)::BIGINT AS row_count, count(status)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'position_id' AS column_name, count(*)::BIGINT AS row_count, count(position_id)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'department_id' AS column_name, count(*)::BIGINT AS row_count, count(department_id)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'location_id' AS column_name, count(*)::BIGINT AS row_count, count(location_id)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'posted_date' AS column_name, count(*)::BIGINT AS row_count, count(posted_date)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'hire_date' AS column_name, count(*)::BIGINT AS row_count, count(hire_date)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'hired_employee_id' AS column_name, count(*)::BIGINT AS row_count, count(hired_employee_id)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'source_channel' AS column_name, count(*)::BIGINT AS row_count, count(source_channel)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'recruiting_cost' AS column_name, count(*)::BIGINT AS row_count, count(recruiting_cost)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'recruiter_satisfaction' AS column_name, count(*)::BIGINT AS row_count, count(recruiter_satisfaction)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'hiring_manager_satisfaction' AS column_name, count(*)::BIGINT AS row_count, count(hiring_manager_satisfaction)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'requisitions' AS table_name, 'applications' AS column_name, count(*)::BIGINT AS row_count, count(applications)::BIGINT AS non_null FROM requisitions
UNION ALL SELECT 'perf_reviews' AS table_name, 'review_id' AS column_name, count(*)::BIGINT AS row_count, count(review_id)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'employee_id' AS column_name, count(*)::BIGINT AS row_count, count(employee_id)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'reviewer_id' AS column_name, count(*)::BIGINT AS row_count, count(reviewer_id)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'review_type' AS column_name, count(*)::BIGINT AS row_count, count(review_type)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'review_date' AS column_name, count(*)::BIGINT AS row_count, count(review_date)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'period_start' AS column_name, count(*)::BIGINT AS row_count, count(period_start)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'period_end' AS column_name, count(*)::BIGINT AS row_count, count(period_end)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'overall_rating' AS column_name, count(*)::BIGINT AS row_count, count(overall_rating)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'goals_achievement_score' AS column_name, count(*)::BIGINT AS row_count, count(goals_achievement_score)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'competency_score' AS column_name, count(*)::BIGINT AS row_count, count(competency_score)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'leadership_score' AS column_name, count(*)::BIGINT AS row_count, count(leadership_score)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'goals_set' AS column_name, count(*)::BIGINT AS row_count, count(goals_set)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'goals_met' AS column_name, count(*)::BIGINT AS row_count, count(goals_met)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'potential_rating' AS column_name, count(*)::BIGINT AS row_count, count(potential_rating)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'promotion_readiness' AS column_name, count(*)::BIGINT AS row_count, count(promotion_readiness)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'development_priority' AS column_name, count(*)::BIGINT AS row_count, count(development_priority)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'perf_reviews' AS table_name, 'submitted_at' AS column_name, count(*)::BIGINT AS row_count, count(submitted_at)::BIGINT AS non_null FROM perf_reviews
UNION ALL SELECT 'training_enrolments' AS table_name, 'enrolment_id' AS column_name, count(*)::BIGINT AS row_count, count(enrolment_id)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'employee_id' AS column_name, count(*)::BIGINT AS row_count, count(employee_id)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'program_id' AS column_name, count(*)::BIGINT AS row_count, count(program_id)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'program_name' AS column_name, count(*)::BIGINT AS row_count, count(program_name)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'training_category' AS column_name, count(*)::BIGINT AS row_count, count(training_category)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'skill' AS column_name, count(*)::BIGINT AS row_count, count(skill)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'training_type' AS column_name, count(*)::BIGINT AS row_count, count(training_type)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'provider' AS column_name, count(*)::BIGINT AS row_count, count(provider)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'is_mandatory' AS column_name, count(*)::BIGINT AS row_count, count(is_mandatory)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'start_date' AS column_name, count(*)::BIGINT AS row_count, count(start_date)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'due_date' AS column_name, count(*)::BIGINT AS row_count, count(due_date)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'completion_date' AS column_name, count(*)::BIGINT AS row_count, count(completion_date)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'status' AS column_name, count(*)::BIGINT AS row_count, count(status)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'training_hours' AS column_name, count(*)::BIGINT AS row_count, count(training_hours)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'training_cost' AS column_name, count(*)::BIGINT AS row_count, count(training_cost)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'score_before' AS column_name, count(*)::BIGINT AS row_count, count(score_before)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'score_after' AS column_name, count(*)::BIGINT AS row_count, count(score_after)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'satisfaction_score' AS column_name, count(*)::BIGINT AS row_count, count(satisfaction_score)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'training_enrolments' AS table_name, 'recorded_at' AS column_name, count(*)::BIGINT AS row_count, count(recorded_at)::BIGINT AS non_null FROM training_enrolments
UNION ALL SELECT 'engagement_surveys' AS table_name, 'response_id' AS column_name, count(*)::BIGINT AS row_count, count(response_id)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'survey_id' AS column_name, count(*)::BIGINT AS row_count, count(survey_id)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'employee_id' AS column_name, count(*)::BIGINT AS row_count, count(employee_id)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'submitted_at' AS column_name, count(*)::BIGINT AS row_count, count(submitted_at)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'factor' AS column_name, count(*)::BIGINT AS row_count, count(factor)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'score' AS column_name, count(*)::BIGINT AS row_count, count(score)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'engagement_surveys' AS table_name, 'comment' AS column_name, count(*)::BIGINT AS row_count, count(comment)::BIGINT AS non_null FROM engagement_surveys
UNION ALL SELECT 'policy_sales' AS table_name, 'sale_id' AS column_name, count(*)::BIGINT AS row_count, count(sale_id)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'policy_number' AS column_name, count(*)::BIGINT AS row_count, count(policy_number)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'sale_date' AS column_name, count(*)::BIGINT AS row_count, count(sale_date)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'booked_at' AS column_name, count(*)::BIGINT AS row_count, count(booked_at)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'channel_id' AS column_name, count(*)::BIGINT AS row_count, count(channel_id)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'agent_id' AS column_name, count(*)::BIGINT AS row_count, count(agent_id)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS row_count, count(product_id)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'product_name' AS column_name, count(*)::BIGINT AS row_count, count(product_name)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'product_category' AS column_name, count(*)::BIGINT AS row_count, count(product_category)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'product_line' AS column_name, count(*)::BIGINT AS row_count, count(product_line)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS row_count, count(customer_id)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'customer_segment' AS column_name, count(*)::BIGINT AS row_count, count(customer_segment)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'sales_amount' AS column_name, count(*)::BIGINT AS row_count, count(sales_amount)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'premium_amount' AS column_name, count(*)::BIGINT AS row_count, count(premium_amount)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'commission_amount' AS column_name, count(*)::BIGINT AS row_count, count(commission_amount)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'policies' AS column_name, count(*)::BIGINT AS row_count, count(policies)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'is_renewal' AS column_name, count(*)::BIGINT AS row_count, count(is_renewal)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'policy_sales' AS table_name, 'is_new_customer' AS column_name, count(*)::BIGINT AS row_count, count(is_new_customer)::BIGINT AS non_null FROM policy_sales
UNION ALL SELECT 'org_units' AS table_name, 'department_id' AS column_name, count(*)::BIGINT AS row_count, count(department_id)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'effective_date' AS column_name, count(*)::BIGINT AS row_count, count(effective_date)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'recorded_at' AS column_name, count(*)::BIGINT AS row_count, count(recorded_at)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'department_name' AS column_name, count(*)::BIGINT AS row_count, count(department_name)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'department_code' AS column_name, count(*)::BIGINT AS row_count, count(department_code)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'division' AS column_name, count(*)::BIGINT AS row_count, count(division)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'business_unit' AS column_name, count(*)::BIGINT AS row_count, count(business_unit)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'cost_center' AS column_name, count(*)::BIGINT AS row_count, count(cost_center)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'parent_department_id' AS column_name, count(*)::BIGINT AS row_count, count(parent_department_id)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'department_level' AS column_name, count(*)::BIGINT AS row_count, count(department_level)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'head_employee_id' AS column_name, count(*)::BIGINT AS row_count, count(head_employee_id)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'org_units' AS table_name, 'is_active' AS column_name, count(*)::BIGINT AS row_count, count(is_active)::BIGINT AS non_null FROM org_units
UNION ALL SELECT 'job_positions' AS table_name, 'position_id' AS column_name, count(*)::BIGINT AS row_count, count(position_id)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'effective_date' AS column_name, count(*)::BIGINT AS row_count, count(effective_date)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'position_code' AS column_name, count(*)::BIGINT AS row_count, count(position_code)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'position_title' AS column_name, count(*)::BIGINT AS row_count, count(position_title)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'job_family' AS column_name, count(*)::BIGINT AS row_count, count(job_family)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'job_function' AS column_name, count(*)::BIGINT AS row_count, count(job_function)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'job_level' AS column_name, count(*)::BIGINT AS row_count, count(job_level)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'job_grade' AS column_name, count(*)::BIGINT AS row_count, count(job_grade)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'reports_to_position_id' AS column_name, count(*)::BIGINT AS row_count, count(reports_to_position_id)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'is_management_role' AS column_name, count(*)::BIGINT AS row_count, count(is_management_role)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'min_salary' AS column_name, count(*)::BIGINT AS row_count, count(min_salary)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'max_salary' AS column_name, count(*)::BIGINT AS row_count, count(max_salary)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'required_skills' AS column_name, count(*)::BIGINT AS row_count, count(required_skills)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'job_positions' AS table_name, 'is_active' AS column_name, count(*)::BIGINT AS row_count, count(is_active)::BIGINT AS non_null FROM job_positions
UNION ALL SELECT 'work_sites' AS table_name, 'location_id' AS column_name, count(*)::BIGINT AS row_count, count(location_id)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS row_count, count(updated_at)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'location_name' AS column_name, count(*)::BIGINT AS row_count, count(location_name)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'address' AS column_name, count(*)::BIGINT AS row_count, count(address)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'city' AS column_name, count(*)::BIGINT AS row_count, count(city)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'state_province' AS column_name, count(*)::BIGINT AS row_count, count(state_province)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count, count(country)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'region' AS column_name, count(*)::BIGINT AS row_count, count(region)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'timezone' AS column_name, count(*)::BIGINT AS row_count, count(timezone)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'office_type' AS column_name, count(*)::BIGINT AS row_count, count(office_type)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'capacity' AS column_name, count(*)::BIGINT AS row_count, count(capacity)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'work_sites' AS table_name, 'is_active' AS column_name, count(*)::BIGINT AS row_count, count(is_active)::BIGINT AS non_null FROM work_sites
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_id' AS column_name, count(*)::BIGINT AS row_count, count(channel_id)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'effective_date' AS column_name, count(*)::BIGINT AS row_count, count(effective_date)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_name' AS column_name, count(*)::BIGINT AS row_count, count(channel_name)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_code' AS column_name, count(*)::BIGINT AS row_count, count(channel_code)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_type' AS column_name, count(*)::BIGINT AS row_count, count(channel_type)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_category' AS column_name, count(*)::BIGINT AS row_count, count(channel_category)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'parent_channel_id' AS column_name, count(*)::BIGINT AS row_count, count(parent_channel_id)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'channel_level' AS column_name, count(*)::BIGINT AS row_count, count(channel_level)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'region' AS column_name, count(*)::BIGINT AS row_count, count(region)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'territory' AS column_name, count(*)::BIGINT AS row_count, count(territory)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'manager_employee_id' AS column_name, count(*)::BIGINT AS row_count, count(manager_employee_id)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'commission_structure' AS column_name, count(*)::BIGINT AS row_count, count(commission_structure)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'target_customer_segment' AS column_name, count(*)::BIGINT AS row_count, count(target_customer_segment)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'is_active' AS column_name, count(*)::BIGINT AS row_count, count(is_active)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'launch_date' AS column_name, count(*)::BIGINT AS row_count, count(launch_date)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'sales_channels' AS table_name, 'closure_date' AS column_name, count(*)::BIGINT AS row_count, count(closure_date)::BIGINT AS non_null FROM sales_channels
UNION ALL SELECT 'channel_periods' AS table_name, 'period_start' AS column_name, count(*)::BIGINT AS row_count, count(period_start)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'aggregation_level' AS column_name, count(*)::BIGINT AS row_count, count(aggregation_level)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'channel_id' AS column_name, count(*)::BIGINT AS row_count, count(channel_id)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS row_count, count(product_id)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'reported_at' AS column_name, count(*)::BIGINT AS row_count, count(reported_at)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'sales_target' AS column_name, count(*)::BIGINT AS row_count, count(sales_target)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'premium_target' AS column_name, count(*)::BIGINT AS row_count, count(premium_target)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'policy_count_target' AS column_name, count(*)::BIGINT AS row_count, count(policy_count_target)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'bonus_earned' AS column_name, count(*)::BIGINT AS row_count, count(bonus_earned)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'number_of_active_agents' AS column_name, count(*)::BIGINT AS row_count, count(number_of_active_agents)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'prospects' AS column_name, count(*)::BIGINT AS row_count, count(prospects)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'website_visits' AS column_name, count(*)::BIGINT AS row_count, count(website_visits)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'online_quote_requests' AS column_name, count(*)::BIGINT AS row_count, count(online_quote_requests)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'mobile_app_downloads' AS column_name, count(*)::BIGINT AS row_count, count(mobile_app_downloads)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'conversion_rate' AS column_name, count(*)::BIGINT AS row_count, count(conversion_rate)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'digital_conversion_rate' AS column_name, count(*)::BIGINT AS row_count, count(digital_conversion_rate)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'customer_acquisition_cost' AS column_name, count(*)::BIGINT AS row_count, count(customer_acquisition_cost)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'customer_lifetime_value' AS column_name, count(*)::BIGINT AS row_count, count(customer_lifetime_value)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'customer_retention_rate' AS column_name, count(*)::BIGINT AS row_count, count(customer_retention_rate)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'customer_satisfaction_score' AS column_name, count(*)::BIGINT AS row_count, count(customer_satisfaction_score)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'service_quality_score' AS column_name, count(*)::BIGINT AS row_count, count(service_quality_score)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'complaint_resolution_rate' AS column_name, count(*)::BIGINT AS row_count, count(complaint_resolution_rate)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'policy_lapse_rate' AS column_name, count(*)::BIGINT AS row_count, count(policy_lapse_rate)::BIGINT AS non_null FROM channel_periods
UNION ALL SELECT 'channel_periods' AS table_name, 'market_sales_amount' AS column_name, count(*)::BIGINT AS row_count, count(market_sales_amount)::BIGINT AS non_null FROM channel_periods
)
SELECT table_name, column_name, row_count, non_null,
       CASE WHEN row_count > 0 THEN non_null * 100.0 / row_count END AS completeness,
       CASE WHEN row_count > 0 THEN non_null * 100.0 / row_count END < 95 AS alert
FROM counts
