"""Declared schemas of the landed feeds (DDL strings)."""

HRIS_EMPLOYEES = (
    "record_id bigint, employee_id string, source_system string, extracted_at timestamp, "
    "effective_date date, first_name string, last_name string, email string, phone string, "
    "national_id string, date_of_birth string, gender string, ethnicity string, marital_status string, "
    "hire_date date, termination_date date, last_working_date date, termination_type string, "
    "termination_reason string, exit_interview_completed boolean, rehire_eligible boolean, "
    "employment_status string, employment_type string, employee_level string, job_grade string, "
    "is_manager boolean, manager_id string")

JOB_EVENTS = (
    "event_id bigint, recorded_at timestamp, employee_id string, event_type string, effective_date date, "
    "department_id string, previous_department_id string, position_id string, location_id string, "
    "manager_id string, pay_grade string, base_salary decimal(12,2), total_compensation decimal(12,2), "
    "bonus_amount decimal(12,2), stock_options_granted int, reason string, source_system string")
